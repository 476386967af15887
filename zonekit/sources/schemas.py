"""Declared schemas of the source tables.

Reads enforce these: a file whose column types differ fails the load instead
of being coerced, so a changed export is caught before it reaches a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# kind is point | line | polygon; a point has one part of one vertex, a line
# one path per part, a polygon one closed ring per part.  The box bounds all
# vertices.
SHAPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(POINT))),
    ]
)

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ) for name, typ in cols])


# The 28 columns a refresh derives, in table order.
DERIVED_COLUMNS = (
    ("project_name", _S),
    ("design_start", _TS),
    ("construction_start", _TS),
    ("sani_max_rating", _S),
    ("sani_stale_count", _L),
    ("sani_ii_count", _L),
    ("sani_defect_count", _L),
    ("storm_max_rating", _S),
    ("storm_stale_count", _L),
    ("sani_line_count", _L),
    ("sani_structure_count", _L),
    ("storm_line_count", _L),
    ("storm_structure_count", _L),
    ("cip_project_count", _L),
    ("sani_call_count", _L),
    ("storm_call_count", _L),
    ("hi_priority_line_count", _L),
    ("lo_priority_line_count", _L),
    ("sani_primary_maintainer", _S),
    ("sani_primary_material", _S),
    ("storm_primary_maintainer", _S),
    ("storm_primary_material", _S),
    ("has_pump_station", _S),
    ("has_force_main", _S),
    ("sani_line_report", _S),
    ("sani_structure_report", _S),
    ("storm_line_report", _S),
    ("storm_structure_report", _S),
)
DERIVED_NAMES = tuple(name for name, _ in DERIVED_COLUMNS)

SCHEMAS: dict[str, T.StructType] = {
    "project_buffers": _schema(
        ("objectid", _L),
        ("project_id", _L),
        ("project_type", _S),
        ("shape", SHAPE),
        *DERIVED_COLUMNS,
        ("last_edited", _TS),
    ),
    "county_projects": _schema(
        ("project_id", _L),
        ("project_name", _S),
        ("design_start", _TS),
        ("construction_start", _TS),
        ("modified_at", _TS),
    ),
    "storm_projects": _schema(("project_id", _L), ("project_name", _S), ("modified_at", _TS)),
    "tv_inspections": _schema(
        ("inspection_id", _L),
        ("network", _S),
        ("asset_id", _L),
        ("rating", _S),
        ("inspection_date", _TS),
        ("infiltration_count", _L),
        ("structural_count", _L),
        ("entered_at", _TS),
        ("shape", SHAPE),
    ),
    "sani_lines": _schema(
        ("facility_id", _L),
        ("maintainer", _S),
        ("material", _S),
        ("line_type", _S),
        ("diameter_in", _L),
        ("install_year", _L),
        ("shape", SHAPE),
    ),
    "storm_lines": _schema(
        ("facility_id", _L),
        ("maintainer", _S),
        ("material", _S),
        ("diameter_in", _L),
        ("install_year", _L),
        ("shape", SHAPE),
    ),
    "sani_structures": _schema(
        ("facility_id", _L), ("structure_type", _S), ("rim_elev_ft", _D), ("shape", SHAPE)
    ),
    "storm_structures": _schema(
        ("facility_id", _L), ("structure_type", _S), ("rim_elev_ft", _D), ("shape", SHAPE)
    ),
    "project_boundaries": _schema(("project_ref", _L), ("phase", _S), ("shape", SHAPE)),
    "project_registry": _schema(
        ("project_ref", _L),
        ("is_capital", _S),
        ("project_title", _S),
        ("status", _S),
        ("budget_usd", _D),
    ),
    "work_requests": _schema(
        ("request_id", _L),
        ("request_date", _TS),
        ("line_of_business", _S),
        ("asset_id", _L),
        ("address", _S),
        ("description", _S),
        ("entered_at", _TS),
        ("shape", SHAPE),
    ),
    "priority_lines": _schema(
        ("conduit_id", _L), ("priority", _S), ("model_run", _S), ("shape", SHAPE)
    ),
}

SPATIAL_TABLES = tuple(name for name, s in SCHEMAS.items() if "shape" in s.fieldNames())
ASSET_LAYERS = ("sani_lines", "storm_lines", "sani_structures", "storm_structures")

#: The log of changes to the tables above: ``source`` names the table, whose columns hold
#: the changed row; a column that several tables have stands there once.
CHANGE_LOG = T.StructType(
    [
        T.StructField("change_id", _L),
        T.StructField("source", _S),
        T.StructField("deleted", T.BooleanType()),
        *{f.name: f for s in SCHEMAS.values() for f in s.fields}.values(),
    ]
)
