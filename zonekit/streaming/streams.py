"""Structured Streaming versions of the call and inspection jobs.

Source tables are read as file streams with their declared schemas, in file
order, and every job keeps its progress and state in a checkpoint folder, so
it can be stopped at any moment and restarted with the same folders without
losing or repeating rows.  ``run_*`` functions take those folders; the
``stream_*`` jobs make fresh ones under the shared checkpoint folder, process
all available rows (``availableNow``) and return the result table.

The spatial joins are stream-static joins against the buffers' spatial index,
built once from the static buffer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RefreshConfig
from ..functions.text import trimmed
from ..operators.spatial_join import SpatialIndex
from ..operators.updates import update_from
from ..plans import staging
from ..plans.refresh import ZONE_KEYS, inspection_aggregates, pool, request_call_counts
from ..sources.schemas import SCHEMAS
from ..sources.tables import check_schema, read_table, table_path
from ..sources.workspace import new_folder
from .sink import KeyedTable


#: Files that one micro-batch takes.
FILES_PER_BATCH = 100


def read_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int) -> DataFrame:
    """A source table as a stream of its files, with its declared schema.

    A table stored as a folder of files streams that folder; a table stored as
    one file streams its parent folder restricted to that file's name.
    """
    path = table_path(data_dir, table)
    static = spark.read.parquet(path)
    check_schema(static.schema, SCHEMAS[table], path)
    files = static.inputFiles()
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _zone_index(spark: SparkSession, data_dir: str, cfg: RefreshConfig) -> SpatialIndex:
    zones = read_table(spark, data_dir, "project_buffers").select(*ZONE_KEYS, "shape")
    return SpatialIndex.build(zones, cfg.grid)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- exactly-once dedup ------------------------------------------------------
def run_request_dedup(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Pass every work request on once: the stream keeps every seen request id
    in its state, so copies are dropped however far apart they arrive.  The
    file sink commits each batch with the checkpoint, so a restart neither
    loses nor repeats rows."""
    src = read_stream(spark, data_dir, "work_requests", files_per_batch).select(
        "request_id", "request_date", "line_of_business", "asset_id", "entered_at"
    )
    q = (
        src.dropDuplicates(["request_id"])
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def stream_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_folder(spark, "stream/request_dedup")
    run_request_dedup(spark, data_dir, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


# ---- request tagging ---------------------------------------------------------
def tagged_requests(
    spark: SparkSession, data_dir: str, cfg: RefreshConfig, index: SpatialIndex, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Streaming pairs of (work request, buffer) that intersect, any date."""
    src = read_stream(spark, data_dir, "work_requests", files_per_batch)
    staged = staging.relabel_srid(src, cfg.target_srid).select(
        "request_id", "request_date", "line_of_business", "entered_at", "shape"
    )
    return index.pairs(staged)


def run_request_zone_tagging(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    cfg = RefreshConfig()
    tagged = tagged_requests(spark, data_dir, cfg, _zone_index(spark, data_dir, cfg), files_per_batch)
    q = (
        tagged.select("request_id", "objectid", "project_id", "entered_at")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def stream_request_zone_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_folder(spark, "stream/request_tagging")
    run_request_zone_tagging(spark, data_dir, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


# ---- running call counts -------------------------------------------------------
def run_call_counts(spark: SparkSession, data_dir: str, groups_root: str, result_root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Recent request pairs counted per project id and line of business in the
    stream's state; every micro-batch upserts the changed groups, then the
    call counts of the buffers of the changed ids, keyed by objectid."""
    cfg = RefreshConfig()
    index = _zone_index(spark, data_dir, cfg)
    zones = read_table(spark, data_dir, "project_buffers").select(*ZONE_KEYS)
    recent = staging.recent_requests(read_stream(spark, data_dir, "work_requests", files_per_batch), cfg)
    staged = staging.relabel_srid(recent, cfg.target_srid).select(
        trimmed(F.col("line_of_business")).alias("lob_key"), "shape"
    )
    counts = (
        index.pairs(staged)
        .where(F.col("project_id").isNotNull())
        .groupBy("project_id", "lob_key")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    groups = KeyedTable(spark, groups_root, ["project_id", "lob_key"])
    result = KeyedTable(spark, result_root, ["objectid"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        groups.upsert(batch, batch_id)
        current = groups.read()
        per = request_call_counts(current)
        touched = batch.select("project_id").distinct()
        affected = zones.join(touched, "project_id", "left_semi").join(per, "project_id", "left")
        rows = affected.select(
            *ZONE_KEYS,
            F.coalesce("sani_call_count", F.lit(0)).cast("long").alias("sani_call_count"),
            F.coalesce("storm_call_count", F.lit(0)).cast("long").alias("storm_call_count"),
        )
        if result.last_batch() is None:
            base = zones.select(*ZONE_KEYS, F.lit(0).cast("long").alias("sani_call_count"), F.lit(0).cast("long").alias("storm_call_count"))
            rows = base.join(rows.select("objectid"), "objectid", "left_anti").unionByName(rows)
        result.upsert(rows, batch_id)
        batch.unpersist()

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def stream_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_folder(spark, "stream/call_counts")
    run_call_counts(spark, data_dir, f"{root}/groups", f"{root}/result", f"{root}/checkpoint")
    table = KeyedTable(spark, f"{root}/result", ["objectid"]).read()
    zones = read_table(spark, data_dir, "project_buffers").select(*ZONE_KEYS)
    if table is None:
        return zones.select(*ZONE_KEYS, F.lit(0).cast("long").alias("sani_call_count"), F.lit(0).cast("long").alias("storm_call_count"))
    return table


# ---- daily call counts ---------------------------------------------------------
def run_daily_call_counts(spark: SparkSession, data_dir: str, result_root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Requests per calendar day of request date and line of business; a late
    row updates its day's count whenever it arrives."""
    src = read_stream(spark, data_dir, "work_requests", files_per_batch).where(F.col("request_date").isNotNull())
    counts = src.groupBy(
        F.to_date("request_date").alias("day"), trimmed(F.col("line_of_business")).alias("line_of_business")
    ).agg(F.count(F.lit(1)).alias("requests"))
    result = KeyedTable(spark, result_root, ["day", "line_of_business"])
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: result.upsert(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def stream_daily_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_folder(spark, "stream/daily_calls")
    run_daily_call_counts(spark, data_dir, f"{root}/result", f"{root}/checkpoint")
    table = KeyedTable(spark, f"{root}/result", ["day", "line_of_business"]).read()
    return spark.createDataFrame([], "day date, line_of_business string, requests long") if table is None else table


# ---- running inspection summary -------------------------------------------------
def run_inspection_summary(spark: SparkSession, data_dir: str, per_zone_root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Per-buffer sanitary inspection figures kept in the stream's state and
    upserted by objectid every micro-batch."""
    cfg = RefreshConfig()
    index = _zone_index(spark, data_dir, cfg)
    staged = staging.sanitary_inspections(read_stream(spark, data_dir, "tv_inspections", files_per_batch), cfg)
    pairs = index.pairs(staged.select("rating", "stale", "infiltration_count", "structural_count", "shape"))
    per_zone = pairs.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("sani_pairs"),
        F.max("rating").alias("sani_max"),
        F.count_if(F.col("stale")).alias("sani_stale"),
        F.sum("infiltration_count").alias("sani_ii"),
        F.sum("structural_count").alias("sani_defect"),
    )
    table = KeyedTable(spark, per_zone_root, ["objectid"])
    q = (
        per_zone.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def stream_inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled sanitary inspection summary from the streamed per-buffer figures."""
    root = new_folder(spark, "stream/inspection_summary")
    run_inspection_summary(spark, data_dir, f"{root}/per_zone", f"{root}/checkpoint")
    per_zone = KeyedTable(spark, f"{root}/per_zone", ["objectid"]).read()
    zones = read_table(spark, data_dir, "project_buffers")
    if per_zone is None:
        per_zone = spark.createDataFrame(
            [], "objectid long, sani_pairs long, sani_max string, sani_stale long, sani_ii long, sani_defect long"
        )
    aggs = {k: v for k, v in inspection_aggregates().items() if k.startswith("sani")}
    pooled = pool(zones.select(*ZONE_KEYS), per_zone, aggs)
    base = zones.select(*ZONE_KEYS, *aggs)
    return update_from(base, pooled, "project_id", {c: c for c in aggs})
