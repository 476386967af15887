"""What lies behind a buffer's summary: the pipes and structures of each project, and the
pipes that crews must still inspect before construction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SANITARY, STORM, RefreshConfig
from ..functions.geometry import line_length
from ..functions.text import text_equals
from ..functions.timeutil import cutoff, ts_literal
from ..operators.spatial_join import SpatialIndex
from ..sources.publish import publish, read_current
from ..sources.tables import read_table
from ..sources.workspace import new_folder, written
from .refresh import ZoneRefresh

_ATTRIBUTES = {
    "maintainer": "string", "material": "string", "line_type": "string", "diameter_in": "long", "install_year": "long",
    "length_ft": "double", "structure_type": "string", "rim_elev_ft": "double",
}
_REPORTS = {
    "SaniLineDetail": "sani_lines",
    "SaniStructureDetail": "sani_structures",
    "StormLineDetail": "storm_lines",
    "StormStructureDetail": "storm_structures",
}
_PIPES = ((SANITARY, "sani_lines"), (STORM, "storm_lines"))


def write_detail_reports(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Publish the four detail reports, each as a table of its own under ``root``; returns
    their roots by report name.

    A report has one row per project id, project type and feature that one of their
    buffers meets, with the feature's own values.  ``pairs`` counts the buffer rows and
    feature rows that meet.  Buffers without an id or type have no reports.
    """
    zones = read_table(spark, data_dir, "project_buffers").select(
        "project_id", F.rtrim("project_type").alias("project_type"), "shape"
    )
    index = SpatialIndex.build(zones.dropna(subset=["project_id", "project_type"]), RefreshConfig().grid)
    layers = None
    for report, table in _REPORTS.items():
        layer = read_table(spark, data_dir, table)
        ids = layer.select(F.lit(report).alias("report"), "facility_id", "shape")
        layers = ids if layers is None else layers.unionByName(ids)
    # One spatial join serves all reports; the features' values are looked up afterwards.
    keys = ["report", "project_id", "project_type", "facility_id"]
    met = written(index.pairs(layers).groupBy(*keys).agg(F.count("*").alias("pairs")), "report-pairs")
    index.release()
    roots = {}
    for report, table in _REPORTS.items():
        layer = read_table(spark, data_dir, table).withColumn("length_ft", line_length(F.col("shape")))
        own = [c for c in _ATTRIBUTES if c in layer.columns and (c != "length_ft" or table.endswith("lines"))]
        # Rows that repeat an id are copies.
        values = layer.select("facility_id", *own).dropDuplicates(["facility_id"])
        rows = met.where(F.col("report") == report).join(values, "facility_id")
        columns = [F.col(c) if c in own else F.lit(None).cast(kind).alias(c) for c, kind in _ATTRIBUTES.items()]
        roots[report] = f"{root}/{report}"
        publish(rows.select(*keys, "pairs", *columns), roots[report])
    return roots


def detail_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all four detail reports, read back from their tables."""
    tables = None
    for root in write_detail_reports(spark, data_dir, new_folder(spark, "detail-reports")).values():
        table = read_current(spark, root)
        tables = table if tables is None else tables.unionByName(table)
    return tables


def inspection_worklist(spark: SparkSession, data_dir: str, config: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Pipes under planned construction without a recent camera inspection:
    ``(network, facility_id, inspect_by, buffers, last_inspected)``.

    Construction is planned in buffers whose start, taken from the county list, is later
    than ``as_of``.  ``inspect_by`` is the earliest start among the ``buffers`` that the pipe
    meets.  An inspection names its pipe; where it was drawn does not matter, and an
    undated one does not count.
    """
    job = ZoneRefresh(spark, data_dir, config)
    starts = job.sync_county_projects().where(F.col("construction_start") > ts_literal(config.as_of))
    planned = job.zones.select("objectid", "shape").join(starts.select("objectid", "construction_start"), "objectid")
    index = SpatialIndex.build(planned, config.grid)
    pipes = None
    for network, table in _PIPES:
        layer = read_table(spark, data_dir, table).select(F.lit(network).alias("network"), "facility_id", "shape")
        pipes = layer if pipes is None else pipes.unionByName(layer)
    met = index.pairs(pipes.dropDuplicates(["network", "facility_id"]))
    pipes = met.groupBy("network", "facility_id").agg(
        F.min("construction_start").alias("inspect_by"), F.count("*").alias("buffers")
    )
    tv = read_table(spark, data_dir, "tv_inspections")
    tv = tv.where(text_equals(F.col("network"), SANITARY) | text_equals(F.col("network"), STORM))
    last = tv.groupBy(F.rtrim("network").alias("network"), F.col("asset_id").alias("facility_id")).agg(
        F.max("inspection_date").alias("last_inspected")
    )
    recent = F.col("last_inspected") >= cutoff(config.as_of, config.inspection_years)
    return (
        pipes.join(last, ["network", "facility_id"], "left")
        .where(~F.coalesce(recent, F.lit(False)))
        .select("network", "facility_id", "inspect_by", "buffers", "last_inspected")
    )
