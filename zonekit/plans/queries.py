"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a
DataFrame.  ``data_dir`` holds one ``<table>.parquet`` per source table.

These are the entry points a scheduler calls; the logic lives in
``refresh``, ``staging``, ``summaries`` and the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SANITARY, RefreshConfig
from .refresh import ZoneRefresh


def _job(spark: SparkSession, data_dir: str, config: RefreshConfig | None = None) -> ZoneRefresh:
    return ZoneRefresh(spark, data_dir, config or RefreshConfig())


# ---- the refresh stages ---------------------------------------------------
def sync_county_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and anticipated starts from the county list onto county-type buffers."""
    return _job(spark, data_dir).sync_county_projects()


def sync_storm_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project names from the priority storm list onto priority-storm buffers."""
    return _job(spark, data_dir).sync_storm_projects()


def sani_inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst sanitary rating, stale count and observation sums, pooled per project id."""
    return _job(spark, data_dir).sani_inspection_summary()


def storm_inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst storm rating and stale count, pooled per project id."""
    return _job(spark, data_dir).storm_inspection_summary()


def sani_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).sani_line_count()


def sani_structure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).sani_structure_count()


def storm_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).storm_line_count()


def storm_structure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).storm_structure_count()


def capital_project_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).capital_project_count()


def work_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).work_request_counts()


def work_request_counts_named_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).work_request_counts(named_only=True)


def priority_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).priority_line_counts()


def sani_primary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).primary_attributes("sani")


def storm_primary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).primary_attributes("storm")


def _corrected_single(spark: SparkSession, data_dir: str, network: str, which: str) -> DataFrame:
    out = _job(spark, data_dir).primary_attributes(network, corrected=True)
    return out.select("objectid", "project_id", f"{network}_primary_{which}")


def sani_primary_maintainer_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corrected_single(spark, data_dir, "sani", "maintainer")


def sani_primary_material_by_total_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corrected_single(spark, data_dir, "sani", "material")


def storm_primary_maintainer_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corrected_single(spark, data_dir, "storm", "maintainer")


def storm_primary_material_by_total_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corrected_single(spark, data_dir, "storm", "material")


def sani_stale_count_matched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).stale_counts_matched_only()


def has_pump_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).has_pump_station()


def has_force_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).has_force_main()


def detail_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).detail_report_links()


def refreshed_buffers(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """The refreshed buffer table (not yet published)."""
    return ZoneRefresh(spark, data_dir, one_join=True).refreshed(corrected=corrected)


def zone_keyed_inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sanitary inspection summary of each buffer's own inspections, not pooled."""
    job = _job(spark, data_dir)
    stats = job.network_inspection_stats(SANITARY).drop("project_id")
    j = job.zones.select("objectid").join(stats, "objectid", "left")

    def zero(c):
        return F.coalesce(c, F.lit(0)).cast("long")

    return j.select(
        "objectid",
        F.coalesce(F.col("sani_max"), F.lit("0000")).alias("max_rating"),
        (zero(F.col("sani_stale")) + F.when(zero(F.col("sani_pairs")) == 0, 1).otherwise(0)).cast("long").alias("stale_count"),
        zero(F.col("sani_ii")).alias("ii_count"),
        zero(F.col("sani_defect")).alias("defect_count"),
    )
