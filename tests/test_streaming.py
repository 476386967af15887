"""Streaming jobs end where the batch jobs are, and a restart on the same
folders adds nothing."""

from pyspark.sql import functions as F

from conftest import data_dir
from zonekit.plans import queries
from zonekit.sources.tables import read_table
from zonekit.sources.workspace import new_folder
from zonekit.streaming import streams
from zonekit.streaming.sink import KeyedTable


def _rows(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_call_counts_match_batch_and_survive_restart(spark):
    d = data_dir("odd")
    root = new_folder(spark, "test-stream-calls")
    args = (spark, d, f"{root}/groups", f"{root}/result", f"{root}/checkpoint")
    streams.run_call_counts(*args)
    first = KeyedTable(spark, f"{root}/result", ["objectid"]).read()
    cols = ["sani_call_count", "storm_call_count"]
    want = _rows(queries.work_request_counts(spark, d), "objectid", cols)
    assert _rows(first, "objectid", cols) == want
    streams.run_call_counts(*args)
    again = KeyedTable(spark, f"{root}/result", ["objectid"]).read()
    assert _rows(again, "objectid", cols) == want


def test_inspection_summary_matches_batch(spark):
    d = data_dir("odd")
    cols = ["sani_max_rating", "sani_stale_count", "sani_ii_count", "sani_defect_count"]
    got = _rows(streams.stream_inspection_summary(spark, d), "objectid", cols)
    assert got == _rows(queries.sani_inspection_summary(spark, d), "objectid", cols)


def test_dedup_passes_each_request_once(spark):
    d = data_dir("odd")
    root = new_folder(spark, "test-stream-dedup")
    streams.run_request_dedup(spark, d, f"{root}/out", f"{root}/ck")
    streams.run_request_dedup(spark, d, f"{root}/out", f"{root}/ck")
    out = spark.read.parquet(f"{root}/out")
    src = read_table(spark, d, "work_requests")
    assert out.count() == src.select("request_id").distinct().count()
    assert out.groupBy("request_id").count().where(F.col("count") > 1).count() == 0


def test_daily_counts_match_batch(spark):
    d = data_dir("odd")
    got = streams.stream_daily_call_counts(spark, d)
    src = read_table(spark, d, "work_requests").where(F.col("request_date").isNotNull())
    want = src.groupBy(F.to_date("request_date").alias("day"), F.rtrim("line_of_business").alias("line_of_business")).count()
    def key(r):
        return (r["day"], r["line_of_business"])

    have = sorted(((key(r), r["requests"]) for r in got.collect()), key=repr)
    assert have == sorted(((key(r), r["count"]) for r in want.collect()), key=repr)


def test_keyed_table_replay_and_null_keys(spark):
    root = new_folder(spark, "test-keyed")
    table = KeyedTable(spark, root, ["day", "lob"])
    schema = "day string, lob string, n long"
    table.upsert(spark.createDataFrame([("d1", "a", 1), ("d1", None, 2)], schema), 0)
    table.upsert(spark.createDataFrame([("d1", None, 5), ("d2", "a", 1)], schema), 1)
    # A replayed batch id is already committed and changes nothing.
    table.upsert(spark.createDataFrame([("d1", None, 99)], schema), 1)
    got = {(r.day, r.lob): r.n for r in table.read().collect()}
    assert got == {("d1", "a"): 1, ("d1", None): 5, ("d2", "a"): 1}
    assert table.last_batch() == 1
