"""Jobs that write: the published refresh, merges, validated loads, and the
reports and analyses read from a refreshed table.

Everything written goes to a fresh folder under the session's shared
checkpoint folder (see ``zonekit.sources.workspace``), so a job never
overwrites a table it reads and a rerun after a stop starts clean.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RefreshConfig
from ..functions.geometry import shape_problem
from ..functions.timeutil import ts_literal
from ..operators.components import connected_components
from ..operators.spatial_join import SpatialIndex
from ..operators.updates import update_from
from ..sources.publish import publish, read_current
from ..sources.schemas import DERIVED_NAMES
from ..sources.tables import read_table
from ..sources.workspace import new_folder
from . import staging
from .refresh import ZoneRefresh


def entry_smoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest end-to-end slice: pooled sanitary structure counts per buffer."""
    return ZoneRefresh(spark, data_dir).sani_structure_count()


# ---- the published refresh -------------------------------------------------
def run_refresh(
    spark: SparkSession,
    data_dir: str,
    target_root: str,
    config: RefreshConfig = RefreshConfig(),
    corrected: bool = False,
) -> str:
    """Compute the refreshed buffer table and publish it once under
    ``target_root``; returns the committed version.  The source table is only
    read, never overwritten."""
    job = ZoneRefresh(spark, data_dir, config, one_join=True)
    expected = job.zones.count()
    version = publish(job.refreshed(corrected), target_root, expected_rows=expected, unique_key="objectid")
    job.release()
    return version


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 28 derived columns of every buffer, published and read back."""
    root = new_folder(spark, "refresh")
    run_refresh(spark, data_dir, root)
    return read_current(spark, root)


def corrected_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh with the corrected ranking, stale and call rules."""
    root = new_folder(spark, "refresh-corrected")
    run_refresh(spark, data_dir, root, corrected=True)
    return read_current(spark, root)


def publish_refreshed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a refreshed buffer table and read the current version back."""
    job = ZoneRefresh(spark, data_dir, one_join=True)
    root = new_folder(spark, "published")
    publish(job.refreshed(), root, expected_rows=job.zones.count(), unique_key="objectid")
    job.release()
    return read_current(spark, root).select("objectid", "project_id", "project_type")


def merge_zone_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a per-project sanitary line count summary into the buffer table:
    matched buffers take the new value (NULL included), the rest keep theirs;
    written to a new folder and read back."""
    job = ZoneRefresh(spark, data_dir)
    summary = job.sani_line_count().where(F.col("project_id").isNotNull()).select(
        "project_id", "sani_line_count"
    ).distinct()
    merged = update_from(
        job.zones.select("objectid", "project_id", "sani_line_count"),
        summary,
        "project_id",
        {"sani_line_count": "sani_line_count"},
    )
    root = new_folder(spark, "merged")
    publish(merged, root, expected_rows=job.zones.count(), unique_key="objectid")
    job.release()
    return read_current(spark, root)


def refresh_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per derived column: buffers whose value a refresh changes (NULL and a
    value differ, two NULLs do not), and how many of those become NULL."""
    job = ZoneRefresh(spark, data_dir, one_join=True)
    old = job.zones.select("objectid", *[F.col(c).alias(f"o_{c}") for c in DERIVED_NAMES])
    new = job.refreshed().select("objectid", *[F.col(c).alias(f"n_{c}") for c in DERIVED_NAMES])
    j = old.join(new, "objectid")
    aggs = []
    for c in DERIVED_NAMES:
        differs = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        aggs.append(F.count_if(differs).alias(f"c_{c}"))
        aggs.append(F.count_if(differs & F.col(f"n_{c}").isNull()).alias(f"z_{c}"))
    wide = j.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"c_{c}").alias("changed"), F.col(f"z_{c}").alias("to_null"))
            for c in DERIVED_NAMES
        ]
    )
    return wide.select(F.inline(rows))


def project_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per project id of the refreshed table, as the detail reports show it."""
    refreshed = ZoneRefresh(spark, data_dir, one_join=True).refreshed()
    per = refreshed.where(F.col("project_id").isNotNull()).groupBy("project_id")

    def any_yes(c: str):
        return F.when(F.max(F.col(c) == "Yes"), F.lit("Yes")).otherwise(F.lit("No"))

    return per.agg(
        F.count(F.lit(1)).alias("buffers"),
        F.max("sani_line_count").alias("sani_line_count"),
        F.max("storm_line_count").alias("storm_line_count"),
        F.max("sani_call_count").alias("sani_call_count"),
        F.max("storm_call_count").alias("storm_call_count"),
        any_yes("has_pump_station").alias("any_pump_station"),
        any_yes("has_force_main").alias("any_force_main"),
    )


# ---- validated loads ---------------------------------------------------------
def load_validated(spark: SparkSession, data_dir: str, table: str, quarantine_root: str) -> DataFrame:
    """Rows of a spatial table whose shapes are usable; every other row is
    written, unaltered and with a reason, to a quarantine table."""
    df = read_table(spark, data_dir, table).withColumn("_reason", shape_problem(F.col("shape")))
    rejected = df.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    publish(rejected, quarantine_root)
    return df.where(F.col("_reason").isNull()).drop("_reason")


def layer_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_validated(spark, data_dir, "sani_lines", new_folder(spark, "quarantine/sani_lines"))


# ---- overlap clusters --------------------------------------------------------
def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the buffer overlap graph: every buffer with a
    usable shape, its cluster (smallest objectid in the component) and size."""
    zones = read_table(spark, data_dir, "project_buffers").select("objectid", "shape")
    cfg = RefreshConfig()
    index = SpatialIndex.build(zones.select(F.col("objectid").alias("a"), "shape"), cfg.grid)
    edges = index.pairs(zones.select(F.col("objectid").alias("b"), "shape")).where(F.col("a") < F.col("b"))
    nodes = index.cells.select(F.col("a").alias("id")).distinct()
    labels = connected_components(nodes, edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("objectid"), F.col("component").alias("cluster"), "size"
    )


# ---- approximate statistics --------------------------------------------------
def _request_pairs(job: ZoneRefresh, cols: list[str]) -> DataFrame:
    staged = staging.staged_requests(job.src["work_requests"], job.cfg)
    return job.index.pairs(staged.select(*cols, "shape"))


def approx_distinct_assets_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer with recent requests: estimated distinct assets named (HyperLogLog++,
    about 1% relative error) and the exact request count."""
    pairs = _request_pairs(ZoneRefresh(spark, data_dir), ["asset_id"])
    return pairs.groupBy("objectid").agg(
        F.approx_count_distinct("asset_id", rsd=0.01).cast("long").alias("assets"),
        F.count(F.lit(1)).alias("requests"),
    )


def approx_request_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project type: recent request pairs and approximate median and 90th
    percentile age in days (rank error within 0.1% of the group)."""
    job = ZoneRefresh(spark, data_dir)
    age = F.timestamp_diff("MICROSECOND", F.col("request_date"), ts_literal(job.cfg.as_of)) / F.lit(86_400_000_000.0)
    staged = staging.staged_requests(job.src["work_requests"], job.cfg).select(age.alias("age_days"), "shape")
    index = SpatialIndex.build(job.zones.select("objectid", "project_type", "shape"), job.cfg.grid)
    pairs = index.pairs(staged)
    q = F.percentile_approx("age_days", [0.5, 0.9], 1000)
    return pairs.groupBy("project_type").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "project_type", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_assets(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Assets named by more than ``share`` of the recent requests that name an asset, with
    estimated counts, from one scan.

    A frequent-items sketch holds a fixed number of counters in every task.  Its counts
    are off by at most a quarter of ``share``, so every asset above ``share`` is found and
    none below half of it.
    """
    wr = read_table(spark, data_dir, "work_requests")
    recent = staging.recent_requests(wr, RefreshConfig()).where(F.col("asset_id").isNotNull())
    most = math.ceil(2 / share)
    # The sketch's error is 3.5 / counters of all rows.
    counters = 1 << math.ceil(math.log2(3.5 * 4 / share))
    top = F.expr(f"approx_top_k(asset_id, {most}, {counters})")
    found = recent.agg(top.alias("top"), F.count("*").alias("n")).select("n", F.inline("top"))
    return found.where(F.col("count") > F.col("n") * (0.75 * share)).select(
        F.col("item").alias("asset_id"), F.col("count").alias("calls")
    )
