"""What each year's refresh would have reported, from the rows that were entered by then.

Pipe condition and calls are reported by refreshes, but a refresh keeps only its own
result.  The source tables say when each row was entered, so earlier runs can be rebuilt
and compared, without the rows that nobody had at the time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, SANITARY, STORM, RefreshConfig
from ..functions.text import text_equals
from ..functions.timeutil import cutoff, is_recent, is_stale, ts_literal
from ..operators.spatial_join import SpatialIndex
from ..sources.tables import read_table
from .refresh import inspection_aggregates, request_call_counts
from .staging import relabel_srid
from .summaries import ZONE_KEYS

RUNS = tuple(DEFAULT_AS_OF.replace(year=year) for year in range(2015, DEFAULT_AS_OF.year + 1))


def _runs(runs: Sequence[datetime], of_run: Callable[[datetime], list[Column]]) -> Column:
    """An array with ``of_run(as_of)`` for each run, whose fields are columns."""
    return F.array(*(F.struct(ts_literal(run).alias("as_of"), *of_run(run)) for run in runs))


def _inspection_figures(
    index: SpatialIndex, inspections: DataFrame, runs: Sequence[datetime], cfg: RefreshConfig
) -> DataFrame:
    """Per buffer and run: figures of the inspections known to the run."""
    right = relabel_srid(inspections, cfg.target_srid).select(
        "network", "rating", "inspection_date", "infiltration_count", "structural_count", "entered_at", "shape"
    )

    def of_run(run):
        return [is_stale(F.col("inspection_date"), cutoff(run, cfg.inspection_years)).alias("stale")]

    known = index.pairs(right).select("*", F.inline(_runs(runs, of_run))).where("entered_at <= as_of")
    sani, storm = (text_equals(F.col("network"), name) for name in (SANITARY, STORM))
    return known.groupBy("objectid", "as_of").agg(
        F.count_if(sani).alias("sani_pairs"),
        F.max(F.when(sani, F.col("rating"))).alias("sani_max"),
        F.count_if(sani & F.col("stale")).alias("sani_stale"),
        F.sum(F.when(sani, F.col("infiltration_count"))).alias("sani_ii"),
        F.sum(F.when(sani, F.col("structural_count"))).alias("sani_defect"),
        F.count_if(storm).alias("storm_pairs"),
        F.max(F.when(storm, F.col("rating"))).alias("storm_max"),
        F.count_if(storm & F.col("stale")).alias("storm_stale"),
    )


def _call_groups(index: SpatialIndex, requests: DataFrame, runs: Sequence[datetime], cfg: RefreshConfig) -> DataFrame:
    """Per project id, run and line of business: pairs of recent requests known to the run."""
    right = relabel_srid(requests, cfg.target_srid).select(
        F.rtrim("line_of_business").alias("lob_key"), "request_date", "entered_at", "shape"
    )

    def of_run(run):
        return [is_recent(F.col("request_date"), cutoff(run, cfg.request_years)).alias("recent")]

    known = index.pairs(right).select("*", F.inline(_runs(runs, of_run))).where("entered_at <= as_of and recent")
    return known.where("project_id is not null").groupBy("project_id", "as_of", "lob_key").agg(F.count("*").alias("pairs"))


def zone_history(
    zones: DataFrame,
    inspections: DataFrame,
    requests: DataFrame,
    runs: Sequence[datetime] = RUNS,
    cfg: RefreshConfig = RefreshConfig(),
) -> DataFrame:
    """One row per buffer and run with the inspection summaries and call counts that a
    refresh as of then gives, from the rows entered by then and the buffers as they are now.

    Buffers without a project id have no inspection summary (NULL) and no calls (0).
    Each layer is joined with the buffers once, for all runs; a run's figures depend on
    no other run.
    """
    index = SpatialIndex.build(zones.select(*ZONE_KEYS, "shape"), cfg.grid)
    every = zones.select(*ZONE_KEYS, F.explode(F.array(*map(ts_literal, runs))).alias("as_of"))
    figures = _inspection_figures(index, inspections, runs, cfg)
    aggregates = inspection_aggregates()
    pooled = (
        every.where("project_id is not null")
        .join(figures, ["objectid", "as_of"], "left")
        .groupBy("project_id", "as_of")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
    )
    calls = request_call_counts(_call_groups(index, requests, runs, cfg), by=("project_id", "as_of"))
    return (
        every.join(pooled, ["project_id", "as_of"], "left")
        .join(calls, ["project_id", "as_of"], "left")
        .select(
            "objectid",
            "as_of",
            "project_id",
            "sani_max_rating",
            "sani_stale_count",
            "sani_ii_count",
            "sani_defect_count",
            "storm_max_rating",
            "storm_stale_count",
            F.coalesce("sani_call_count", F.lit(0)).cast("long").alias("sani_call_count"),
            F.coalesce("storm_call_count", F.lit(0)).cast("long").alias("storm_call_count"),
        )
    )


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``zone_history`` of the runs of 1 July, from 2015 on."""
    tables = (read_table(spark, data_dir, name) for name in ("project_buffers", "tv_inspections", "work_requests"))
    return zone_history(*tables)
