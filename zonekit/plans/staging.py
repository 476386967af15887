"""Staged layers: the source tables filtered, relabelled and pruned to what the
refresh reads.  Everything here is a narrow transformation that Catalyst fuses
into the scan (filters reach the Parquet reader as pushed filters)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FORCE_MAIN, PUMP_STATION, SANITARY, STORM, RefreshConfig
from ..functions.geometry import line_length, with_srid
from ..functions.text import text_equals
from ..functions.timeutil import cutoff, is_recent, is_stale


def relabel_srid(df: DataFrame, srid: int, shape: str = "shape") -> DataFrame:
    """Stamp ``srid`` on every shape of a staged layer without moving a coordinate."""
    return df.withColumn(shape, with_srid(F.col(shape), srid))


def inspections(tv: DataFrame, cfg: RefreshConfig, network: str | None = None) -> DataFrame:
    """Camera inspections relabelled to the target SRID, with their stale mark;
    optionally only one network ('Sanitary' or 'Storm')."""
    df = tv if network is None else tv.where(text_equals(F.col("network"), network))
    limit = cutoff(cfg.as_of, cfg.inspection_years)
    df = df.select(
        "inspection_id",
        "network",
        "asset_id",
        "rating",
        "inspection_date",
        "infiltration_count",
        "structural_count",
        is_stale(F.col("inspection_date"), limit).alias("stale"),
        "shape",
    )
    return relabel_srid(df, cfg.target_srid)


def sanitary_inspections(tv: DataFrame, cfg: RefreshConfig) -> DataFrame:
    return inspections(tv, cfg, SANITARY)


def storm_inspections(tv: DataFrame, cfg: RefreshConfig) -> DataFrame:
    return inspections(tv, cfg, STORM)


def recent_requests(requests: DataFrame, cfg: RefreshConfig) -> DataFrame:
    """Work requests dated strictly after the look-back cutoff (undated ones
    dropped, future ones kept), all columns unchanged."""
    return requests.where(is_recent(F.col("request_date"), cutoff(cfg.as_of, cfg.request_years)))


def staged_requests(requests: DataFrame, cfg: RefreshConfig) -> DataFrame:
    """Recent requests relabelled to the target SRID."""
    return relabel_srid(recent_requests(requests, cfg), cfg.target_srid)


def capital_boundaries(boundaries: DataFrame, registry: DataFrame, cfg: RefreshConfig) -> DataFrame:
    """Project boundaries of capital projects: an inner join to the registry on
    ``project_ref`` keeping rows flagged 'Y'; several boundaries of one project
    stay several rows, boundaries without a registry row drop out."""
    capital = registry.where(text_equals(F.col("is_capital"), "Y")).select("project_ref")
    joined = boundaries.join(capital, "project_ref", "inner")
    return relabel_srid(joined, cfg.target_srid)


def priority_lines(lines: DataFrame, cfg: RefreshConfig) -> DataFrame:
    return relabel_srid(lines, cfg.target_srid)


def pump_stations(structures: DataFrame) -> DataFrame:
    """Sanitary structures whose type is 'Pump Station' (trailing spaces ignored)."""
    return structures.where(text_equals(F.col("structure_type"), PUMP_STATION))


def force_mains(lines: DataFrame) -> DataFrame:
    return lines.where(text_equals(F.col("line_type"), FORCE_MAIN))


def with_length(lines: DataFrame, out: str = "length_ft") -> DataFrame:
    """Adds the planar length of every feature."""
    return lines.withColumn(out, line_length(F.col("shape")))
