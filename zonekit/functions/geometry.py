"""Column expressions over the ``shape`` struct.

All of these are built from Spark's higher-order array functions, so they run
inside the executors' JVM next to the scan and the join, with no Python
worker.  Intersection is decided on fixed-point integer coordinates
(``scale`` units per coordinate unit): orientation tests are then exact, and
touching, collinear and shared-vertex cases come out the same on every run.

A prepared shape (see :func:`prepare`) is a struct with

* ``srid``  - the shape's SRID,
* ``x0, y0, x1, y1`` - its box in fixed-point units, taken from the vertices,
* ``segs``  - every segment of every part; a one-vertex part is a zero-length
  segment, so points need no special case,
* ``firsts`` - the first vertex of each non-empty part,
* ``poly``  - whether the shape is a polygon (has an inside).

A NULL shape, one without any vertex, and one with a NULL, non-finite or absurdly
large coordinate prepare to NULL and never intersect anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import TARGET_SRID


def _fixed(value: Column, scale: int) -> Column:
    """NULL for values that are not finite or too large for fixed point."""
    return F.round(value * F.lit(float(scale))).try_cast("long")


def _segments_of_part(part: Column) -> Column:
    """Consecutive vertex pairs of one part; a lone vertex is a zero-length segment."""
    n = F.size(part)
    consecutive = F.zip_with(
        F.slice(part, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(part, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
        ),
    )
    lone = F.array(
        F.struct(
            part[0]["x"].alias("ax"),
            part[0]["y"].alias("ay"),
            part[0]["x"].alias("bx"),
            part[0]["y"].alias("by"),
        )
    )
    return F.when(n == 1, lone).otherwise(consecutive)


def fixed_parts(shape: Column, scale: int) -> Column:
    """The shape's parts with every vertex converted to fixed-point longs."""
    return F.transform(
        shape["parts"],
        lambda p: F.transform(
            p, lambda v: F.struct(_fixed(v["x"], scale).alias("x"), _fixed(v["y"], scale).alias("y"))
        ),
    )


def prepare_from_fixed(shape: Column, parts: Column) -> Column:
    """Build the prepared struct from ``shape`` and its already converted parts."""
    verts = F.flatten(parts)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    prepared = F.struct(
        shape["srid"].alias("srid"),
        F.array_min(xs).alias("x0"),
        F.array_min(ys).alias("y0"),
        F.array_max(xs).alias("x1"),
        F.array_max(ys).alias("y1"),
        F.flatten(F.transform(parts, _segments_of_part)).alias("segs"),
        F.transform(F.filter(parts, lambda p: F.size(p) > 0), lambda p: p[0]).alias("firsts"),
        (F.lower(shape["kind"]) == F.lit("polygon")).alias("poly"),
    )
    fixed = F.forall(verts, lambda v: v["x"].isNotNull() & v["y"].isNotNull())
    return F.when(shape.isNotNull() & (F.size(verts) > 0) & fixed, prepared)


def _sign(e: Column) -> Column:
    # One evaluation of ``e``; casting a non-zero long to double never gives
    # zero, so the sign is exact.
    return F.signum(e)


def _cross(ux: Column, uy: Column, vx: Column, vy: Column) -> Column:
    """Cross product of two vectors, exact while it fits a long.  Only shapes some
    thousand miles across exceed that; double precision then still decides all but
    contacts narrower than a unit."""
    exact = F.try_subtract(F.try_multiply(ux, vy), F.try_multiply(uy, vx)).cast("double")
    return F.coalesce(exact, ux.cast("double") * vy - uy.cast("double") * vx)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return _cross(bx - ax, by - ay, cx - ax, cy - ay)


def _seg_box_meets(s: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    # Mostly one end settles each side, so the other is not looked at.
    return (
        ((s["ax"] <= x1) | (s["bx"] <= x1))
        & ((s["ax"] >= x0) | (s["bx"] >= x0))
        & ((s["ay"] <= y1) | (s["by"] <= y1))
        & ((s["ay"] >= y0) | (s["by"] >= y0))
    )


def segments_meet(s: Column, t: Column) -> Column:
    """Closed segments share a point: their boxes overlap and each straddles
    (or touches) the other's supporting line.  Exact on integer coordinates."""
    boxes = _seg_box_meets(
        s,
        F.least(t["ax"], t["bx"]),
        F.least(t["ay"], t["by"]),
        F.greatest(t["ax"], t["bx"]),
        F.greatest(t["ay"], t["by"]),
    )
    o1 = _sign(_orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"]))
    o2 = _sign(_orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"]))
    o3 = _sign(_orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"]))
    o4 = _sign(_orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"]))
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def point_inside(p: Column, g: Column) -> Column:
    """Even-odd test of vertex ``p`` against the rings of prepared polygon ``g``.

    A point on ``g``'s boundary may come out either way; the shapes then share that
    point, which the test of their edges finds.  The crossing side is decided with a cross
    product instead of a division.
    """
    in_box = (p["x"] >= g["x0"]) & (p["x"] <= g["x1"]) & (p["y"] >= g["y0"]) & (p["y"] <= g["y1"])

    def crosses(s: Column) -> Column:
        straddles = (s["ay"] > p["y"]) != (s["by"] > p["y"])
        t = _cross(s["bx"] - s["ax"], s["by"] - s["ay"], p["x"] - s["ax"], p["y"] - s["ay"])
        # The crossing lies right of p when t and the edge's rise share a sign.
        right = F.signum(t) * F.signum(s["by"] - s["ay"]) > 0
        return straddles & right

    # Parity of the crossings, folded without building an intermediate array.
    odd = F.aggregate(g["segs"], F.lit(False), lambda acc, s: acc != crosses(s))
    return in_box & odd


def intersects(a: Column, b: Column) -> Column:
    """Closed point sets of prepared shapes ``a`` and ``b`` share a point.

    True when some segment of one meets some segment of the other, or when a
    part of one lies inside the other polygon (checked with the first vertex of
    each part, which suffices once no boundaries meet).  Whether ``a`` holds a vertex
    of ``b`` is asked first: it takes least and settles most pairs that meet.  Unequal SRIDs, NULL or
    empty shapes give false.
    """
    boxes = (a["x0"] <= b["x1"]) & (b["x0"] <= a["x1"]) & (a["y0"] <= b["y1"]) & (b["y0"] <= a["y1"])
    edges = F.exists(
        a["segs"],
        lambda s: _seg_box_meets(s, b["x0"], b["y0"], b["x1"], b["y1"])
        & F.exists(b["segs"], lambda t: segments_meet(s, t)),
    )
    b_in_a = a["poly"] & F.exists(b["firsts"], lambda p: point_inside(p, a))
    a_in_b = b["poly"] & F.exists(a["firsts"], lambda p: point_inside(p, b))
    test = (a["srid"] == b["srid"]) & boxes & (b_in_a | edges | a_in_b)
    return F.coalesce(test, F.lit(False))


def with_srid(shape: Column, srid: int = TARGET_SRID) -> Column:
    """Relabel a shape's SRID without moving any coordinate; NULL stays NULL."""
    return F.when(shape.isNotNull(), shape.withField("srid", F.lit(srid).cast("int")))


def line_length(shape: Column) -> Column:
    """Planar length: Euclidean distance between consecutive vertices, summed
    over all parts.  0 for a shape without parts, NULL for a NULL shape."""

    def part_length(p: Column) -> Column:
        n = F.size(p)
        steps = F.zip_with(
            F.slice(p, 1, F.greatest(n - 1, F.lit(0))),
            F.slice(p, 2, F.greatest(n - 1, F.lit(0))),
            lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]),
        )
        return F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d)

    return F.when(
        shape.isNotNull(),
        F.aggregate(
            F.transform(F.coalesce(shape["parts"], F.array()), part_length),
            F.lit(0.0),
            lambda acc, d: acc + d,
        ),
    )


def vertex_count(shape: Column) -> Column:
    return F.coalesce(
        F.aggregate(shape["parts"], F.lit(0), lambda acc, p: acc + F.size(p)), F.lit(0)
    )


def is_empty(shape: Column) -> Column:
    """Shape present but without parts or without any vertex."""
    return shape.isNotNull() & (vertex_count(shape) == 0)


def shape_problem(shape: Column) -> Column:
    """Reason text why a shape is unusable for spatial matching, else NULL.

    Unusable: NULL; no parts or a part with no vertex; an unknown kind or parts
    that do not fit it; a NULL or non-finite coordinate; box fields that differ
    from the vertices' extremes.
    """
    kind = shape["kind"]
    parts = shape["parts"]
    verts = F.flatten(parts)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])

    def bad_coord(v: Column) -> Column:
        return (
            v.isNull()
            | v["x"].isNull()
            | v["y"].isNull()
            | F.isnan(v["x"])
            | F.isnan(v["y"])
            | (F.abs(v["x"]) == F.lit(float("inf")))
            | (F.abs(v["y"]) == F.lit(float("inf")))
        )

    def ring_bad(p: Column) -> Column:
        first, last = p[0], p[F.size(p) - 1]
        return (F.size(p) < 4) | (first["x"] != last["x"]) | (first["y"] != last["y"])

    box_differs = (
        shape["xmin"].isNull()
        | shape["ymin"].isNull()
        | shape["xmax"].isNull()
        | shape["ymax"].isNull()
        | (shape["xmin"] != F.array_min(xs))
        | (shape["ymin"] != F.array_min(ys))
        | (shape["xmax"] != F.array_max(xs))
        | (shape["ymax"] != F.array_max(ys))
    )
    return (
        F.when(shape.isNull(), F.lit("null_shape"))
        .when(parts.isNull() | (F.size(parts) == 0), F.lit("no_parts"))
        .when(F.exists(parts, lambda p: p.isNull() | (F.size(p) == 0)), F.lit("empty_part"))
        .when(kind.isNull() | ~kind.isin("point", "line", "polygon"), F.lit("unknown_kind"))
        .when((kind == "point") & F.exists(parts, lambda p: F.size(p) > 1), F.lit("point_part_not_single"))
        .when((kind == "line") & F.exists(parts, lambda p: F.size(p) < 2), F.lit("line_part_too_short"))
        .when((kind == "polygon") & F.exists(parts, ring_bad), F.lit("ring_not_closed"))
        .when(F.exists(verts, bad_coord), F.lit("bad_coordinate"))
        .when(box_differs, F.lit("box_mismatch"))
    )
