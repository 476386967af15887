"""Query vectors against all vectors of a table, a block of one against a segment of the other.

A table of vectors is dealt into segments of about ``SEGMENT_ROWS`` rows.  An index is
a table with one row per segment, whose ``body`` holds whatever arrays a search needs.
Queries are dealt into blocks of about ``BLOCK_ROWS``.  Each pair of segment and block
is one group of a shuffle, so the memory of a task is bounded and the work spreads over
the cluster however many there are of either.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import written

SEGMENT_ROWS = 16_384
BLOCK_ROWS = 4_096
#: Most partitions of a search; more groups than this share them.
PARTITIONS = 50_000


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """``(id, vector, *more)`` of the rows that can be compared, written once.

    Left out are rows without an id, NULL and empty vectors, vectors that hold a NULL or
    non-finite entry, and those of another length than most (the longest of equally
    frequent lengths counts)."""
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), *[c.alias(k) for k, c in more.items()])
    rows = written(rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite), "vectors")
    size = F.size("vector").alias("size")
    lengths = rows.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return rows.where(F.size("vector") == lengths[0]["size"]) if lengths else rows


def one_each(rows: DataFrame) -> DataFrame:
    """One row per ``id``: the smallest, if several differ."""
    rest = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.min(F.struct(*rest)).alias("row")).select("id", "row.*")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return np.array(column.combine_chunks().flatten()).reshape(len(column), -1)


def _packed(arrays: Mapping[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(body: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(body)) as arrays:
        return dict(arrays)


def segmented(rows: DataFrame, make: Callable[[pa.Table], Mapping[str, np.ndarray]], kind: Column | None = None) -> DataFrame:
    """The index ``(segment, body)`` of ``rows(id, ...)``: ``make`` turns a segment's rows
    into the arrays that a search reads.  Rows of different ``kind`` never share a
    segment; there should be few kinds."""
    if kind is None:
        n = -(-rows.count() // SEGMENT_ROWS) or 1
        dealt = rows.withColumn("segment", F.pmod(F.xxhash64("id"), F.lit(n)))
    else:
        rows = rows.withColumn("kind", kind)
        before = Window.orderBy("kind").rowsBetween(Window.unboundedPreceding, -1)
        kinds = rows.groupBy("kind").agg(F.ceil(F.count("*") / SEGMENT_ROWS).alias("slices"))
        kinds = written(kinds.withColumn("first", F.coalesce(F.sum("slices").over(before), F.lit(0))), "kinds")
        n = kinds.agg(F.sum("slices")).first()[0] or 1
        segment = F.col("first") + F.pmod(F.xxhash64("id"), "slices")
        dealt = rows.join(F.broadcast(kinds), "kind").withColumn("segment", segment).drop("kind", "slices", "first")

    def index(segment: pa.Table) -> pa.Table:
        return pa.table({"segment": segment["segment"][:1], "body": pa.array([_packed(make(segment))], pa.binary())})

    dealt = dealt.repartition(min(2 * n, PARTITIONS), "segment")
    return written(dealt.groupBy("segment").applyInArrow(index, "segment long, body binary"), "segments")


def searched(
    index: DataFrame, queries: DataFrame, find: Callable[[dict[str, np.ndarray], pa.Table], pa.Table], schema: str
) -> DataFrame:
    """What ``find(arrays, block)`` returns for every segment of ``index`` and every block of
    ``queries(id, ...)``, as rows of ``schema``."""
    segments = (index.agg(F.max("segment")).first()[0] or 0) + 1
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    cell = ["segment", "block"]
    partitions = min(2 * segments * blocks, PARTITIONS)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = index.withColumn("block", every(blocks)).repartition(partitions, *cell)
    right = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("segment", every(segments))
    empty = pa.schema([])

    def pair(segment: pa.Table, block: pa.Table) -> pa.Table:
        if segment.num_rows and block.num_rows:
            return find(_unpacked(segment["body"][0].as_py()), block)
        return empty.empty_table()

    return left.groupBy(*cell).cogroup(right.repartition(partitions, *cell).groupBy(*cell)).applyInArrow(pair, schema)
