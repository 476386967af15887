"""Distributed spatial join on an exact intersection test.

This is a partition-based spatial merge join (Patel and DeWitt, SIGMOD 1996)
with reference-point duplicate removal (Dittrich and Seeger, ICDE 2000),
written as ordinary DataFrame operations:

1. Each side's box is cut into the grid cells it covers (``explode`` of a
   ``sequence``), so the join is an equi-join on ``(srid, level, cell)`` that
   Spark can hash, broadcast or sort-merge; there is no nested-loop join.
2. A pair is kept only in the cell holding the lower-left corner of the two
   boxes' overlap, which removes grid duplicates without a shuffle and keeps
   true duplicate rows.
3. The exact test (:func:`zonekit.functions.geometry.intersects`) runs on the
   surviving candidates.

Shapes of very different sizes (buffers from 40 feet to over a mile, long
pipes, large project boundaries) are each placed on the finest grid level
where they cover at most ``GridSpec.max_cells`` cells, so no shape explodes
into many cells; the last level has one cell for each quarter of the plane, for
shapes of any extent.  A pair must meet at the coarser of its two shapes' levels,
exactly once and without small-by-small candidates at coarse levels:

* role 0: left shapes are cut at their own level; right shapes are cut at
  every level the left side uses that is no finer than their own;
* role 1: left shapes are also cut at every coarser level ("up" cells), and a
  right shape coarser than level 0 is cut once more at its own level to meet
  them.

The role is part of the join key.  The left side is broadcast when its
estimated size is within ``GridSpec.broadcast_bytes``; otherwise both sides
shuffle on the cell.  The right side's rows are counted per cell first.  A dense cell
(a hot spot that holds a large share of all rows) is split into parts for many tasks,
and only the left shapes in such a cell are copied to its parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import GridSpec
from ..functions.geometry import fixed_parts, intersects, prepare_from_fixed
from ..sources.workspace import written

_G = "_g"
_LG, _RG = "_lg", "_rg"


def prepare(
    df: DataFrame, shape: str, keep: list[str], scale: int, out: str = _G, drop_unusable: bool = True
) -> DataFrame:
    """Keep ``keep`` columns and the prepared geometry of ``shape`` as ``out``;
    rows with NULL or empty shapes (which intersect nothing) are dropped unless
    ``drop_unusable`` is false, when their prepared geometry is NULL."""
    staged = df.select(*keep, F.col(shape).alias("_shape"), fixed_parts(F.col(shape), scale).alias("_fx"))
    prepared = staged.select(*keep, prepare_from_fixed(F.col("_shape"), F.col("_fx")).alias(out))
    return prepared.where(F.col(out).isNotNull()) if drop_unusable else prepared


def _cell_count(g: Column, cs: int) -> Column:
    w = F.floor(g["x1"] / F.lit(cs)) - F.floor(g["x0"] / F.lit(cs)) + 1
    h = F.floor(g["y1"] / F.lit(cs)) - F.floor(g["y0"] / F.lit(cs)) + 1
    return w * h


def _own_level(g: Column, grid: GridSpec) -> Column:
    """The finest grid level at which prepared shape ``g`` covers at most
    ``grid.max_cells`` cells (the coarsest level when none does)."""
    level = F.lit(grid.levels - 1)
    for k in reversed(range(grid.levels - 1)):
        level = F.when(_cell_count(g, grid.cell_units(k)) <= grid.max_cells, F.lit(k)).otherwise(level)
    return level


def _level_sizes(grid: GridSpec) -> Column:
    return F.array(*[F.lit(grid.cell_units(k)).cast("long") for k in range(grid.levels)])


def _span(g: Column, grid: GridSpec, level: Column, role: int) -> Column:
    """The first and last columns and rows of grid cells that prepared shape ``g`` covers."""
    cs = F.element_at(_level_sizes(grid), level + 1)
    ends = [F.floor(g[end] / cs).alias(end) for end in ("x0", "x1", "y0", "y1")]
    return F.struct(level.alias("lvl"), F.lit(role).alias("role"), *ends)


def _cut(df: DataFrame, spans: list[Column]) -> DataFrame:
    """A row of ``df`` for each grid cell of its ``spans``, some of which may be NULL."""
    kept = [*df.columns, "_lvl", "_role"]
    spread = df.select("*", F.inline(F.array_compact(F.array(*spans))).alias("_lvl", "_role", "_x0", "_x1", "_y0", "_y1"))
    columns = spread.select(*kept, "_y0", "_y1", F.explode(F.sequence("_x0", "_x1")).alias("_cx"))
    return columns.select(*kept, "_cx", F.explode(F.sequence("_y0", "_y1")).alias("_cy"))


@dataclass
class SpatialIndex:
    """The left side of a spatial join, prepared and cut into grid cells once
    and reused for every right-side layer it is joined with."""

    cells: DataFrame
    columns: list[str]
    levels: list[int]
    broadcast: bool
    grid: GridSpec

    @classmethod
    def build(
        cls, left: DataFrame, grid: GridSpec = GridSpec(), shape: str = "shape", persist: bool = True
    ) -> "SpatialIndex":
        keep = [c for c in left.columns if c != shape]
        prepared = prepare(left, shape, keep, grid.scale, _LG)
        g = F.col(_LG)
        with_level = prepared.withColumn("_own", _own_level(g, grid))

        # Own cells (role 0) at the shape's level, and "up" cells (role 1) at
        # every coarser level, where features too large for the finer levels
        # are cut.  A pair meets exactly once: at the coarser of the two
        # shapes' levels.
        own = F.col("_own")
        up = [F.when(own < k, _span(g, grid, F.lit(k), 1)) for k in range(1, grid.levels)]
        cells = _cut(with_level, [_span(g, grid, own, 0), *up]).drop("_own")

        if persist:
            # The cut left side is as large as the buffer table, not the
            # layers; keeping it saves re-preparing every buffer for each layer
            # joined against it.  Lost blocks are recomputed from the scan.
            cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
        # One small job over the left side: which grid levels hold its own
        # cells and how large the cut side is, to choose whether to broadcast it.
        est_bytes = F.lit(96) + F.size(g["segs"]) * F.lit(48) + F.size(g["firsts"]) * F.lit(24)
        stats = cells.agg(
            F.sum(est_bytes).alias("bytes"),
            F.sort_array(F.collect_set(F.when(F.col("_role") == 0, F.col("_lvl")))).alias("levels"),
        ).first()
        size = stats["bytes"] or 0
        levels = list(stats["levels"] or [0])
        return cls(cells, keep, levels, size <= grid.broadcast_bytes, grid)

    def release(self) -> None:
        """Drop the kept cells once every result built on them is written."""
        self.cells.unpersist()

    def _right_cells(self, right: DataFrame, shape: str) -> tuple[DataFrame, list[str]]:
        keep = [c for c in right.columns if c != shape]
        clash = set(keep) & set(self.columns)
        if clash:
            raise ValueError(f"columns on both sides of the spatial join: {sorted(clash)}")
        grid = self.grid
        g = F.col(_RG)
        # The level is a column of its own so each row computes it once.
        prepared = prepare(right, shape, keep, grid.scale, _RG).withColumn("_rown", _own_level(g, grid))
        own = F.col("_rown")

        # Role 0: meets left shapes whose own level is k, when this shape is no
        # larger (its own level is k or finer).  Role 1: a shape too large for the
        # finer levels meets the "up" cells of finer left shapes at its own level.
        spans = [F.when(own <= k, _span(g, grid, F.lit(k), 0)) for k in self.levels]
        spans.append(F.when(own > 0, _span(g, grid, own, 1)))
        return _cut(prepared, spans).drop("_rown"), keep

    def _dense_cells(self, rcells: DataFrame, keys: list[str]) -> DataFrame:
        """``(*keys, _parts)`` of the cells with more rows than one task should take."""
        counts = rcells.groupBy(*keys).agg(F.ceil(F.count("*") / self.grid.cell_rows).cast("int").alias("_parts"))
        return written(counts.where("_parts > 1"), "dense-cells")

    def pairs(self, right: DataFrame, shape: str = "shape", only: Column | None = None) -> DataFrame:
        """Every (left row, right row) whose shapes intersect and that ``only`` holds for
        (tested before the shapes); duplicate rows on either side give duplicate pairs.  Columns: the left side's, then the
        right side's, without shapes."""
        rcells, rkeep = self._right_cells(right, shape)
        lcells = self.cells
        keys = ["_srid", "_lvl", "_role", "_cx", "_cy"]
        lcells = lcells.withColumn("_srid", F.col(f"{_LG}.srid"))
        rcells = rcells.withColumn("_srid", F.col(f"{_RG}.srid"))
        if self.broadcast:
            lside = F.broadcast(lcells)
        elif rcells.isStreaming:
            # A micro-batch is bounded and can't be counted beforehand.
            lside = lcells
        else:
            dense = self._dense_cells(rcells, keys)
            parts = F.coalesce("_parts", F.lit(1))
            row_hash = F.xxhash64(*[F.col(c) for c in rkeep], F.col(f"{_RG}.x0"), F.col(f"{_RG}.y0"))
            lside = lcells.join(dense, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
            rcells = rcells.join(dense, keys, "left").withColumn("_part", F.pmod(row_hash, parts).cast("int")).drop("_parts")
            keys = keys + ["_part"]
        cs = F.element_at(_level_sizes(self.grid), F.col("_lvl") + 1)
        lg, rg = F.col(_LG), F.col(_RG)
        joined = lside.join(rcells, keys, "inner")
        ref_x = F.floor(F.greatest(lg["x0"], rg["x0"]) / cs)
        ref_y = F.floor(F.greatest(lg["y0"], rg["y0"]) / cs)
        if only is not None:
            joined = joined.where(only)
        hits = joined.where((F.col("_cx") == ref_x) & (F.col("_cy") == ref_y) & intersects(lg, rg))
        return hits.select(*self.columns, *rkeep)

    def left_join(self, left: DataFrame, right: DataFrame, key: str, shape: str = "shape") -> DataFrame:
        """``pairs`` plus every left row that meets nothing, once, with NULL
        right-side columns.  ``key`` must identify left rows uniquely."""
        # Both parts of the result read the pairs, so they are written once.
        hits = written(self.pairs(right, shape), "pairs")
        rcols = [c for c in right.columns if c != shape]
        matched = hits.select(key).distinct()
        lonely = left.select(*self.columns).join(matched, key, "left_anti")
        rtypes = {f.name: f.dataType for f in right.schema.fields}
        lonely = lonely.select(*self.columns, *[F.lit(None).cast(rtypes[c]).alias(c) for c in rcols])
        return hits.unionByName(lonely)


def spatial_pairs(left: DataFrame, right: DataFrame, grid: GridSpec = GridSpec(), shape: str = "shape") -> DataFrame:
    """Inner spatial join of two layers on exact intersection."""
    return SpatialIndex.build(left, grid, shape).pairs(right, shape)


def spatial_left_join(
    left: DataFrame, right: DataFrame, key: str, grid: GridSpec = GridSpec(), shape: str = "shape"
) -> DataFrame:
    """Left outer spatial join: intersecting pairs, and unmatched left rows once."""
    return SpatialIndex.build(left, grid, shape).left_join(left, right, key, shape)
