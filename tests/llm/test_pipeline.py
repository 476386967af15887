"""The filtering stages without labels.  All texts are made up."""

import corpus_pipeline


def test_all_documents_stay_if_there_are_no_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some plain words"), (2, ""), (3, None)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor):
        assert {r["doc_id"] for r in stage(spark, docs, str(tmp_path)).collect()} == {1, 2, 3}
