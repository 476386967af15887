"""Distributed nearest-neighbour join of points, exact at any distance.

The points to find are summed up in a pyramid of grids: each level's cells are a few
times as wide as those below and keep the box around what they hold.  The queries'
places are summed up in the same way.  At the few cells of the top level, each query
cell takes all cells with points.  Going down, it passes them on to its own parts, and a
part keeps a cell only if that is no farther than the farthest that the part's best cell
can be.  So a ring just wide enough is left, whether the nearest point is next door or far
from everything.  At the bottom each query cell has the few points that can be nearest
to a query in it, and each query is compared with those.

The way down is taken once for all queries of a cell, and a query itself is only sent to
its own cell.  Points at one place are reduced to the first of them beforehand, and cells
are made small enough for the most crowded one to hold few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import written

#: Feet across a cell of the finest level, and how many of them side by side make one of the next.
CELL_SIZE, BRANCHES = 1000.0, 4
#: Most places in a cell; more make all cells smaller, up to so many times.
CELL_PLACES, MOST_CUTS = 500, 12
#: Most cells of a kind at the top level.
TOP_CELLS = 64

_BOX = ["x0", "y0", "x1", "y1"]


def vertices(df: DataFrame, shape: str, *keep: str | Column) -> DataFrame:
    """``(*keep, x, y)`` for each vertex; NULL and empty shapes and those with a NULL or
    non-finite coordinate give no rows."""
    every = F.flatten(F.col(shape)["parts"])
    usable = lambda v: F.coalesce((F.abs(v["x"]) < float("inf")) & (F.abs(v["y"]) < float("inf")), F.lit(False))
    staged = df.select(*keep, every.alias("_vertices")).where(F.forall("_vertices", usable))
    return staged.select(*[c for c in staged.columns if c != "_vertices"], F.inline("_vertices"))


def _in_reach(items: Column, near: Callable, far: Callable, slack: float) -> Column:
    """The ``items`` that may be nearest: their ``near`` is not above the smallest ``far``."""
    best = F.array_min(F.transform(items, far))
    # As an element of an array, the smallest one is worked out once and not for every item.
    return F.transform(F.array(best), lambda b: F.filter(items, lambda c: near(c) <= b + slack))[0]


def _boxes_in_reach(items: str, slack: float) -> Column:
    """The boxes that may hold the nearest point to some place in the row's own box."""
    x0, y0, x1, y1 = map(F.col, _BOX)
    zero = F.lit(0.0)
    near = lambda c: F.hypot(F.greatest(c["x0"] - x1, x0 - c["x1"], zero), F.greatest(c["y0"] - y1, y0 - c["y1"], zero))
    far = lambda c: F.hypot(F.greatest(x1 - c["x0"], c["x1"] - x0), F.greatest(y1 - c["y0"], c["y1"] - y0))
    return _in_reach(F.col(items), near, far, slack)


def _boxed(cells: DataFrame) -> DataFrame:
    """``(kind, cx, cy, x0, y0, x1, y1)``: each cell once, with the box around all that it holds."""
    ends = [F.min("x0").alias("x0"), F.min("y0").alias("y0"), F.max("x1").alias("x1"), F.max("y1").alias("y1")]
    return written(cells.groupBy("kind", "cx", "cy").agg(*ends), "cells")


def _above(c: str) -> Column:
    return F.floor(F.col(c) / BRANCHES)


def _passed_on(held: DataFrame, parts: DataFrame, slack: float) -> DataFrame:
    """Each query cell's ``items`` replaced by those of their ``parts(kind, fx, fy, inside)`` that
    are in reach."""
    own = ["kind", "cx", "cy", *_BOX]
    rings = held.select(*own, F.explode(_boxes_in_reach("items", slack)).alias("c"))
    rings = rings.select(*own, F.col("c.cx").alias("fx"), F.col("c.cy").alias("fy"))
    met = rings.join(parts, ["kind", "fx", "fy"]).select(*own, _boxes_in_reach("inside", slack).alias("inside"))
    return met.groupBy(*own).agg(F.flatten(F.collect_list("inside")).alias("items"))


def nearest_points(
    queries: DataFrame, points: DataFrame, names: list[str], cell_size: float = CELL_SIZE, decimals: int = 3
) -> DataFrame:
    """``(query, *names, distance)``: for each query the nearest of ``points(kind, x, y, *names)``.

    ``queries(query, kind, x, y)`` has a row for each place of a query and each kind of
    point that it may find.  Distances are planar and compared at ``decimals``; of
    equally near points the one with the smallest ``names`` is found.  Queries without
    any point of their kinds are missing from the result.
    """
    slack = 2 * 10.0**-decimals
    places = written(points.groupBy("kind", "x", "y").agg(F.min(F.struct(*names)).alias("found")), "places")
    queries = written(queries, "places-asked")

    def in_cells(df: DataFrame) -> DataFrame:
        return df.withColumns({"cx": F.floor(F.col("x") / cell_size), "cy": F.floor(F.col("y") / cell_size)})

    for _ in range(MOST_CUTS):
        held = in_cells(places).groupBy("kind", "cx", "cy").count()
        if (held.agg(F.max("count")).first()[0] or 0) <= CELL_PLACES:
            break
        cell_size /= BRANCHES

    ends = {"x0": F.col("x"), "y0": F.col("y"), "x1": F.col("x"), "y1": F.col("y")}
    places, queries = in_cells(places.withColumns(ends)), in_cells(queries)
    found, asked = [_boxed(places)], [_boxed(queries.withColumns(ends))]
    while (found[-1].groupBy("kind").count().agg(F.max("count")).first()[0] or 0) > TOP_CELLS:
        for levels in (found, asked):
            levels.append(_boxed(levels[-1].withColumns({"cx": _above("cx"), "cy": _above("cy")})))

    box = F.struct("cx", "cy", *_BOX)
    held = asked[-1].join(F.broadcast(found[-1].groupBy("kind").agg(F.collect_list(box).alias("items"))), "kind")
    for cells, own in zip(reversed(found[:-1]), reversed(asked[:-1])):
        parts = cells.groupBy("kind", _above("cx").alias("fx"), _above("cy").alias("fy")).agg(F.collect_list(box).alias("inside"))
        # Written, so that many levels do not add up to one huge plan.
        held = written(_passed_on(held, parts, slack), "cells-in-reach").select("kind", F.col("cx").alias("px"), F.col("cy").alias("py"), "items")
        held = own.withColumns({"px": _above("cx"), "py": _above("cy")}).join(held, ["kind", "px", "py"]).drop("px", "py")
    point = F.struct(*_BOX, "found")
    parts = places.groupBy("kind", F.col("cx").alias("fx"), F.col("cy").alias("fy")).agg(F.collect_list(point).alias("inside"))
    near = _passed_on(held, parts, slack).select("kind", "cx", "cy", _boxes_in_reach("items", slack).alias("items"))

    distance = lambda p: F.hypot(p["x0"] - F.col("x"), p["y0"] - F.col("y"))
    ranked = lambda p: F.struct(F.round(distance(p), decimals).alias("rounded"), p["found"].alias("found"), distance(p).alias("distance"))
    compared = queries.join(near, ["kind", "cx", "cy"]).select(
        "query", F.array_min(F.transform(_in_reach(F.col("items"), distance, distance, slack), ranked)).alias("first")
    )
    return compared.groupBy("query").agg(F.min("first").alias("first")).select("query", "first.found.*", "first.distance")
