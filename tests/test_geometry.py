"""Exact intersection on hand-built shapes, the spatial join against brute
force, and the shape of the physical plan."""

import pytest
from pyspark.sql import functions as F

import brute_geometry as bg
import rule_model as ref
from conftest import data_dir
from zonekit.config import GridSpec
from zonekit.functions.geometry import line_length, shape_problem
from zonekit.operators.spatial_join import SpatialIndex
from zonekit.sources.schemas import SHAPE
from zonekit.sources.tables import read_table


def pts(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def shape(kind, parts, srid=2913):
    vs = [p for part in parts for p in part]
    if not vs:
        return {"kind": kind, "srid": srid, "xmin": None, "ymin": None, "xmax": None, "ymax": None, "parts": parts}
    return {
        "kind": kind,
        "srid": srid,
        "xmin": min(p["x"] for p in vs),
        "ymin": min(p["y"] for p in vs),
        "xmax": max(p["x"] for p in vs),
        "ymax": max(p["y"] for p in vs),
        "parts": parts,
    }


# Square 0..10 with a square hole 4..6 (outer counter-clockwise, hole clockwise).
HOLED = shape("polygon", [pts((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), pts((4, 4), (4, 6), (6, 6), (6, 4), (4, 4))])
# Concave "U": the notch 4..6 x 3..10 is outside.
CONCAVE = shape("polygon", [pts((0, 0), (10, 0), (10, 10), (6, 10), (6, 3), (4, 3), (4, 10), (0, 10), (0, 0))])

CASES = [
    ("point inside", HOLED, shape("point", [pts((2, 2))]), True),
    ("point in hole", HOLED, shape("point", [pts((5, 5))]), False),
    ("point on hole rim", HOLED, shape("point", [pts((4, 5))]), True),
    ("point on outer edge", HOLED, shape("point", [pts((10, 3))]), True),
    ("point on vertex", HOLED, shape("point", [pts((0, 0))]), True),
    ("point outside", HOLED, shape("point", [pts((11, 3))]), False),
    ("point in concave notch", CONCAVE, shape("point", [pts((5, 8))]), False),
    ("line crossing, ends outside", HOLED, shape("line", [pts((-5, 2), (15, 2))]), True),
    ("line inside hole", HOLED, shape("line", [pts((4.5, 4.5), (5.5, 5.5))]), False),
    ("line touching edge", HOLED, shape("line", [pts((10, 5), (20, 5))]), True),
    ("collinear overlap", HOLED, shape("line", [pts((-5, 0), (5, 0))]), True),
    ("collinear apart", HOLED, shape("line", [pts((11, 0), (15, 0))]), False),
    ("line across notch", CONCAVE, shape("line", [pts((4.5, 9), (5.5, 9))]), False),
    ("polygon inside", HOLED, shape("polygon", [pts((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))]), True),
    ("polygon containing", shape("polygon", [pts((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))]), HOLED, True),
    ("polygons touching corners", HOLED, shape("polygon", [pts((10, 10), (12, 10), (12, 12), (10, 12), (10, 10))]), True),
    ("second part inside", HOLED, shape("line", [pts((20, 20), (30, 30)), pts((1, 1), (2, 1))]), True),
    ("empty shape", HOLED, shape("line", []), False),
    ("unequal srid", HOLED, shape("point", [pts((2, 2))], srid=0), False),
    ("negative coordinates", shape("polygon", [pts((-10, -10), (-1, -10), (-1, -1), (-10, -1), (-10, -10))]), shape("point", [pts((-5, -5))]), True),
    ("decimal touch", shape("polygon", [pts((0, 0), (0.003, 0), (0.003, 0.003), (0, 0.003), (0, 0))]), shape("point", [pts((0.003, 0.001))]), True),
]


@pytest.mark.parametrize("name,a,b,expected", CASES, ids=[c[0] for c in CASES])
def test_hand_cases(spark, name, a, b, expected):
    assert bg.intersects(a, b) == expected
    left = spark.createDataFrame([(1, a)], f"zid long, shape {SHAPE.simpleString()}")
    right = spark.createDataFrame([(7, b), (8, None)], f"fid long, shape {SHAPE.simpleString()}")
    for grid in (GridSpec(cell_size=0.5, max_cells=4, broadcast_bytes=0, cell_rows=3),):
        got = SpatialIndex.build(left, grid).pairs(right).collect()
        assert [(r.zid, r.fid) for r in got] == ([(1, 7)] if expected else [])


def _brute_pairs(zones, feats, zkey, fkey):
    z = [{"id": r[zkey], "shape": r["shape"].asDict(recursive=True) if r["shape"] else None} for r in zones]
    f = [{"id": r[fkey], "shape": r["shape"].asDict(recursive=True) if r["shape"] else None} for r in feats]
    return sorted((a["id"], b["id"]) for a, b in ref.pairs(z, f))


@pytest.mark.parametrize("layer,key", [("sani_lines", "facility_id"), ("sani_structures", "facility_id")])
def test_join_matches_brute_force_any_grid(spark, layer, key):
    d = data_dir("odd")
    zones = read_table(spark, d, "project_buffers").select("objectid", "shape")
    feats = read_table(spark, d, layer).select(key, "shape")
    want = _brute_pairs(zones.collect(), feats.collect(), "objectid", key)
    grids = [GridSpec(), GridSpec(cell_size=200.0, max_cells=4, coarsen=4, broadcast_bytes=0, cell_rows=5)]
    for grid in grids:
        got = sorted((r[0], r[1]) for r in SpatialIndex.build(zones, grid).pairs(feats).collect())
        assert got == want


def test_plan_has_no_nested_loop_or_python(spark):
    d = data_dir("sf0.001")
    zones = read_table(spark, d, "project_buffers").select("objectid", "shape")
    for grid in (GridSpec(), GridSpec(broadcast_bytes=0)):
        pairs = SpatialIndex.build(zones, grid).pairs(read_table(spark, d, "sani_lines").select("facility_id", "shape"))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan
        assert "PushedFilters" in plan or "FileScan" in plan


def test_line_length_and_problems(spark):
    rows = [
        (1, shape("line", [pts((0, 0), (3, 4)), pts((10, 10), (10, 12))])),
        (2, shape("line", [])),
        (3, None),
        (4, dict(shape("polygon", [pts((0, 0), (1, 0), (1, 1))]))),
        (5, dict(shape("point", [pts((1, 1))]), xmin=0.0)),
    ]
    df = spark.createDataFrame(rows, f"id long, shape {SHAPE.simpleString()}")
    got = {r.id: (r.len, r.why) for r in df.select("id", line_length(F.col("shape")).alias("len"), shape_problem(F.col("shape")).alias("why")).collect()}
    assert got[1] == (7.0, None)
    assert got[2] == (0.0, "no_parts")
    assert got[3] == (None, "null_shape")
    assert got[4][1] == "ring_not_closed"
    assert got[5][1] == "box_mismatch"


@pytest.mark.parametrize("layer,key", [("project_buffers", "objectid"), ("project_boundaries", "project_ref")])
def test_both_sides_on_several_levels(spark, layer, key):
    d = data_dir("odd")
    zones = read_table(spark, d, "project_buffers").select("objectid", "shape")
    feats = read_table(spark, d, layer).select(F.col(key).alias("fid"), "shape")
    if layer == "project_boundaries":
        feats = feats.withColumn("shape", F.when(F.col("shape").isNotNull(), F.col("shape").withField("srid", F.lit(2913))))
    want = _brute_pairs(zones.collect(), feats.collect(), "objectid", "fid")
    # Cells far smaller than the shapes push both sides onto coarser levels.
    for grid in (
        GridSpec(cell_size=60.0, max_cells=4, coarsen=3, levels=4),
        GridSpec(cell_size=60.0, max_cells=4, coarsen=3, levels=4, broadcast_bytes=0, cell_rows=3),
    ):
        index = SpatialIndex.build(zones, grid)
        assert len(index.levels) > 1
        got = sorted((r[0], r[1]) for r in index.pairs(feats).collect())
        assert got == want


def test_hot_cell_is_split_across_partitions(spark):
    # Made up for the test: one buffer and 4,000 points packed into one cell.
    zone = shape("polygon", [pts((0, 0), (900, 0), (900, 900), (0, 900), (0, 0))])
    left = spark.createDataFrame([(1, zone)], f"zid long, shape {SHAPE.simpleString()}")
    right = spark.range(4000).select(
        F.col("id").alias("fid"),
        F.struct(
            F.lit("point").alias("kind"),
            F.lit(2913).alias("srid"),
            (F.col("id") % 800 + 1).cast("double").alias("xmin"),
            (F.col("id") % 7 + 1).cast("double").alias("ymin"),
            (F.col("id") % 800 + 1).cast("double").alias("xmax"),
            (F.col("id") % 7 + 1).cast("double").alias("ymax"),
            F.array(F.array(F.struct((F.col("id") % 800 + 1).cast("double").alias("x"), (F.col("id") % 7 + 1).cast("double").alias("y")))).alias("parts"),
        ).alias("shape"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = SpatialIndex.build(left, GridSpec(broadcast_bytes=0, cell_rows=500))
        pairs = index.pairs(right)
        assert pairs.count() == 4000
        spread = pairs.select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_unusable_and_huge_shapes_leave_other_pairs_alone(spark):
    # Made up for the test: a grid of buffers, a line that ends at 1e9 feet and lines with
    # corrupted coordinates.
    square = lambda x, y: shape("polygon", [pts((x, y), (x + 60, y), (x + 60, y + 60), (x, y + 60), (x, y))])
    zones = [(10 * i + j, square(100.0 * i, 100.0 * j)) for i in range(10) for j in range(10)]
    short = (1, shape("line", [pts((10, 10), (250, 10))]))
    odd = [
        (2, shape("line", [pts((30, 30), (1e9, 1e9))])),
        (3, shape("line", [pts((0, 0), (float("nan"), 50))])),
        (4, shape("line", [pts((0, 0), (float("inf"), 50))])),
        (5, shape("line", [pts((0, 0), (1e300, 50))])),
        (6, dict(short[1], parts=[[{"x": None, "y": 1.0}]])),
    ]
    left = spark.createDataFrame(zones, f"zid long, shape {SHAPE.simpleString()}")
    right = spark.createDataFrame([short, *odd], f"fid long, shape {SHAPE.simpleString()}")
    want = [(z, 1) for z in (0, 10, 20)] + [(11 * i, 2) for i in range(10)]
    for grid in (GridSpec(), GridSpec(broadcast_bytes=0, cell_rows=2)):
        index = SpatialIndex.build(left, grid)
        assert sorted(tuple(r) for r in index.pairs(right).collect()) == sorted(want)
        cells, _ = index._right_cells(right, "shape")
        assert cells.where("fid = 2").count() <= grid.max_cells
