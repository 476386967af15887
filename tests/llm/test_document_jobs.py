"""Jobs over small document tables made up for the test."""

import pytest

from zonekit.llm import document_jobs


@pytest.mark.parametrize("job", [document_jobs.document_toxicity, document_jobs.document_quality])
def test_without_labels_every_document_scores_nothing(spark, tmp_path, job):
    docs = [(1, "some words", "en", "a"), (2, None, None, None), (3, "", "en", "a")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {(r.doc_id, r.score, r.predicted) for r in job(spark, str(tmp_path)).collect()} == {(k, 0.0, 0) for k in (1, 2, 3)}
