"""Checks and reports on the source tables that need no spatial join: staged
selections, data-quality counts, duplicate and conflict lists, and call
statistics.  Where SQL can state a report's result, the DuckDB text of it sits
beside the code as ``*_SQL`` and the tests compare the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import COUNTY_PROJECT_TYPE, SANITARY, STORM, STORM_PROJECT_TYPE, TARGET_SRID, RefreshConfig
from ..functions.geometry import intersects, is_empty, line_length
from ..operators.spatial_join import prepare
from ..functions.text import text_equals
from ..sources.schemas import ASSET_LAYERS, SPATIAL_TABLES
from ..sources.tables import read_table
from . import staging
from .refresh import choose_list_rows

_CFG = RefreshConfig()


# ---- staged selections ----------------------------------------------------
def recent_work_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests dated strictly after the five-year cutoff."""
    wr = read_table(spark, data_dir, "work_requests")
    return staging.recent_requests(wr, _CFG).select("request_id", "request_date", "line_of_business", "asset_id")


RECENT_WORK_REQUESTS_SQL = """
SELECT request_id, request_date, line_of_business, asset_id
FROM work_requests
WHERE request_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 5 YEAR
"""


def stale_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inspection with its stale mark (undated or before the cutoff)."""
    staged = staging.inspections(read_table(spark, data_dir, "tv_inspections"), _CFG)
    return staged.select("inspection_id", "network", "stale")


STALE_INSPECTIONS_SQL = """
SELECT inspection_id, network,
       coalesce(inspection_date < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 5 YEAR, true) AS stale
FROM tv_inspections
"""


def pump_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.pump_stations(read_table(spark, data_dir, "sani_structures")).select(
        "facility_id", "structure_type"
    )


PUMP_STATIONS_SQL = """
SELECT facility_id, structure_type FROM sani_structures
WHERE rtrim(structure_type, ' ') = 'Pump Station'
"""


def relabel_srid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work requests with every shape stamped SRID 2913, coordinates untouched."""
    staged = staging.relabel_srid(read_table(spark, data_dir, "work_requests"), TARGET_SRID)
    return staged.select(
        "request_id", F.col("shape.srid").alias("srid"), F.col("shape.xmin").alias("xmin"), F.col("shape.ymin").alias("ymin")
    )


RELABEL_SRID_SQL = """
SELECT request_id, CASE WHEN shape IS NOT NULL THEN 2913 END AS srid,
       shape.xmin AS xmin, shape.ymin AS ymin
FROM work_requests
"""


def capital_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staging.capital_boundaries(
        read_table(spark, data_dir, "project_boundaries"), read_table(spark, data_dir, "project_registry"), _CFG
    )
    return staged.select("project_ref", "phase", F.col("shape.srid").alias("srid"))


CAPITAL_BOUNDARIES_SQL = """
SELECT b.project_ref, b.phase, CASE WHEN b.shape IS NOT NULL THEN 2913 END AS srid
FROM project_boundaries b JOIN project_registry r ON b.project_ref = r.project_ref
WHERE rtrim(r.is_capital, ' ') = 'Y'
"""


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar length of every sanitary line row."""
    lines = read_table(spark, data_dir, "sani_lines")
    return lines.select("facility_id", line_length(F.col("shape")).alias("length_ft"))


# ---- loaders --------------------------------------------------------------
def project_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county project list exactly as exported, read with its declared
    schema; a column stored with another type fails the read."""
    return read_table(spark, data_dir, "county_projects")


PROJECT_LIST_LOAD_SQL = """
SELECT project_id, project_name, design_start, construction_start, modified_at FROM county_projects
"""


# ---- data quality ---------------------------------------------------------
def _quality_row(df: DataFrame, layer: str) -> DataFrame:
    # Distinct rows with their multiplicity, then every count weighted by it:
    # one pass and two combinable aggregates.
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    shape, n = F.col("shape"), F.col("_n")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    srid_other = shape.isNotNull() & F.coalesce(shape["srid"] != F.lit(TARGET_SRID), F.lit(True))
    stats = variants.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        weighted(shape.isNull()).alias("null_shape"),
        weighted(is_empty(shape)).alias("empty_shape"),
        weighted(srid_other).alias("srid_other"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return stats.select(
        F.lit(layer).alias("layer"),
        "rows",
        "null_shape",
        "empty_shape",
        "srid_other",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def layer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spatial table: rows, NULL shapes, empty shapes, shapes whose stored
    SRID is not 2913, and rows that repeat another row exactly."""
    out = None
    for layer in SPATIAL_TABLES:
        row = _quality_row(read_table(spark, data_dir, layer), layer)
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset features stored on more than one row: copies per (layer,
    facility_id), and whether all copies are equal in every column."""
    out = None
    for layer in ASSET_LAYERS:
        df = read_table(spark, data_dir, layer)
        # Distinct rows with their multiplicity first, then per id: both are
        # map-side-combinable aggregates, so a heavily repeated id is cheap.
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per = variants.groupBy("facility_id").agg(
            F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("_variants")
        )
        rep = per.where(F.col("copies") > 1).select(
            F.lit(layer).alias("layer"), "facility_id", "copies", (F.col("_variants") == 1).alias("identical")
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def shared_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ids on two or more buffers, with the distinct types they carry."""
    z = read_table(spark, data_dir, "project_buffers").where(F.col("project_id").isNotNull())
    per = z.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("buffers"), F.count_distinct("project_type").alias("types")
    )
    return per.where(F.col("buffers") >= 2)


SHARED_PROJECT_IDS_SQL = """
SELECT project_id, count(*) AS buffers, count(DISTINCT project_type) AS types
FROM project_buffers WHERE project_id IS NOT NULL
GROUP BY project_id HAVING count(*) >= 2
"""


def project_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once in the county or storm list, with the name the
    sync will take."""
    out = None
    for name, table in (("county", "county_projects"), ("storm", "storm_projects")):
        lst = read_table(spark, data_dir, table)
        per = lst.groupBy("project_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("project_name").alias("names")
        ).where(F.col("rows") > 1)
        chosen = choose_list_rows(lst, ["project_name"]).withColumnRenamed("project_name", "chosen_name")
        rep = per.join(chosen, "project_id", "left").select(
            F.lit(name).alias("list"), "project_id", "rows", "names", "chosen_name"
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def unmatched_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffers no project sync updates, and why: a NULL id, a type that matches
    only when case or inner spaces are ignored, an id missing from the list,
    or another type."""
    z = read_table(spark, data_dir, "project_buffers").select("objectid", "project_id", "project_type")
    county = read_table(spark, data_dir, "county_projects").select("project_id").distinct().withColumn("_in_c", F.lit(True))
    storm = read_table(spark, data_dir, "storm_projects").select("project_id").distinct().withColumn("_in_s", F.lit(True))
    j = z.join(county, "project_id", "left").join(storm, "project_id", "left")
    ptype = F.col("project_type")
    is_county = F.coalesce(text_equals(ptype, COUNTY_PROJECT_TYPE), F.lit(False))
    is_storm = F.coalesce(text_equals(ptype, STORM_PROJECT_TYPE), F.lit(False))
    in_c = F.coalesce(F.col("_in_c"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    updated = (is_county & in_c) | (is_storm & in_s)

    def loose(value: str) -> Column:
        squeezed = F.lower(F.replace(F.rtrim(ptype), F.lit(" "), F.lit("")))
        return F.coalesce(squeezed == F.lit(value.lower().replace(" ", "")), F.lit(False))

    loose_match = (loose(COUNTY_PROJECT_TYPE) & ~is_county) | (loose(STORM_PROJECT_TYPE) & ~is_storm)
    reason = (
        F.when(F.col("project_id").isNull(), F.lit("null_id"))
        .when(loose_match, F.lit("type_mismatch"))
        .when(is_county | is_storm, F.lit("not_in_list"))
        .otherwise(F.lit("other_type"))
    )
    return j.where(~updated).select("objectid", "project_id", "project_type", reason.alias("reason"))


# ---- call statistics ------------------------------------------------------
def _recent_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    wr = read_table(spark, data_dir, "work_requests")
    return staging.recent_requests(wr, _CFG).where(F.col("asset_id").isNotNull()).select("asset_id")


def top_assets_by_calls(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` assets with the most recent requests (ties by smaller id)."""
    per = _recent_assets(spark, data_dir).groupBy("asset_id").agg(F.count(F.lit(1)).alias("calls"))
    top = per.orderBy(F.desc("calls"), F.asc("asset_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("calls"), F.asc("asset_id")))
    return top.select(rank.cast("int").alias("rank"), "asset_id", "calls")


TOP_ASSETS_BY_CALLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY calls DESC, asset_id) AS INTEGER) AS rank, asset_id, calls
FROM (SELECT asset_id, count(*) AS calls FROM work_requests
      WHERE request_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 5 YEAR AND asset_id IS NOT NULL
      GROUP BY asset_id)
ORDER BY calls DESC, asset_id LIMIT 25
"""


def late_request_report(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Per month of entry: requests entered, and those entered more than
    ``lag_days`` after their request date."""
    wr = read_table(spark, data_dir, "work_requests")
    e = F.col("entered_at")
    month = F.make_timestamp_ntz(F.year(e), F.month(e), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    lag = F.timestamp_diff("MICROSECOND", F.col("request_date"), e)
    late = F.col("request_date").isNotNull() & (lag > F.lit(lag_days * 86_400_000_000))
    return wr.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("entered"), F.count_if(late).alias("late")
    )


LATE_REQUEST_REPORT_SQL = """
SELECT CAST(date_trunc('month', entered_at) AS TIMESTAMP) AS month, count(*) AS entered,
       count(*) FILTER (WHERE request_date IS NOT NULL AND entered_at - request_date > INTERVAL 30 DAY) AS late
FROM work_requests GROUP BY 1
"""


# ---- inspections against the pipes they name -------------------------------
def inspection_asset_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose named pipe is missing, or whose shape does not meet
    that pipe's shape.  A key join on the asset id, then the exact test on
    each pair; no spatial index is needed."""
    tv = staging.inspections(read_table(spark, data_dir, "tv_inspections"), _CFG).where(
        F.col("asset_id").isNotNull()
    )
    scale = _CFG.grid.scale
    pipes = None
    for network, layer in ((SANITARY, "sani_lines"), (STORM, "storm_lines")):
        p = read_table(spark, data_dir, layer).select(F.lit(network).alias("_pipe_net"), "facility_id", "shape")
        pipes = p if pipes is None else pipes.unionByName(p)
    # Rows with one facility_id are copies; keep one.  Shapes are prepared in
    # their own projections, once per row, before the key join.
    pipes = prepare(
        pipes.dropDuplicates(["_pipe_net", "facility_id"]), "shape", ["_pipe_net", "facility_id"], scale, "_b", False
    ).withColumn("_found", F.lit(True))
    tv = prepare(
        tv.select("inspection_id", "asset_id", F.rtrim("network").alias("_net"), "shape"),
        "shape",
        ["inspection_id", "asset_id", "_net"],
        scale,
        "_a",
        False,
    )
    j = tv.join(pipes, (F.col("_net") == F.col("_pipe_net")) & (F.col("asset_id") == F.col("facility_id")), "left")
    issue = F.when(F.col("_found").isNull(), F.lit("missing_asset")).when(
        ~intersects(F.col("_a"), F.col("_b")), F.lit("no_contact")
    )
    return j.select("inspection_id", "asset_id", issue.alias("issue")).where(F.col("issue").isNotNull())

