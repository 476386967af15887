"""Nearest neighbours by largest inner product, through an index of pivot permutations.

Some vectors of a sample that lie far apart serve as pivots.  A vector is represented
by the order in which its nearest pivots come.  Each pivot has an inverted file with
its place in the order of every vector of a segment.  A query reads the files of its
own nearest pivots and sums how far the places are from its own (Spearman's footrule).
The vectors with the least sums are then compared exactly, in double precision.

The order of pivots depends on a vector's direction alone, so vectors of much different
length are kept in different segments.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import written
from .vector_blocks import matrix, one_each, searched, segmented, whole_vectors

PIVOTS = 256
#: Vectors among which pivots are chosen.
PIVOT_SAMPLE = 4_096
#: How many pivots a vector is posted under, and how many files a query reads.
POSTED, READ = 128, 32
#: The share of a segment that is compared exactly, and the least number of vectors.
COMPARED_SHARE, LEAST_COMPARED = 0.1, 2_000
#: Segments hold vectors whose lengths differ by less than a factor of 2 ** (1 / 4).
LENGTHS_AN_OCTAVE = 4


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> np.ndarray:
    """Directions that lie far from each other, out of at most ``sample`` rows of
    ``vectors(id, vector)``; each next one is farthest from those before it."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    if not len(rows):
        return np.zeros((0, 0))
    near = matrix(rows["vector"])
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    chosen, nearest = [0], near @ near[0]
    while len(chosen) < pivots and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, near @ near[chosen[-1]])
    return near[chosen]


def _order(vectors: np.ndarray, pivots: np.ndarray, most: int) -> np.ndarray:
    """Each vector's nearest pivots, the nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :most]


def _posted(segment: pa.Table, pivots: np.ndarray) -> dict[str, np.ndarray]:
    """The inverted file of each pivot: its place in the order of each vector, or
    ``POSTED`` if it is farther away than that many."""
    vectors = matrix(segment["vector"])
    order = _order(vectors, pivots, POSTED)
    files = np.full((len(pivots), len(vectors)), POSTED, np.int16)
    files[order, np.arange(len(vectors))[:, None]] = np.arange(order.shape[1])
    return {"ids": segment["id"].to_numpy(), "vectors": vectors, "files": files, "pivots": pivots}


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties by smaller id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        enough = np.arange(len(scores))
    return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]


def _found(index: dict[str, np.ndarray], queries: pa.Table, k: int, share: float, least: int) -> pa.Table:
    ids, vectors, files = index["ids"], index["vectors"], index["files"]
    asked = matrix(queries["vector"])
    order = _order(asked, index["pivots"], READ)
    places = np.arange(order.shape[1], dtype=np.int16)[:, None]
    compared = min(len(ids), max(least, int(share * len(ids))))
    out = []
    for own, vector, near in zip(queries["id"].to_numpy(), asked, order):
        apart = np.abs(files[near] - places).sum(axis=0, dtype=np.int32)
        # Equal sums stay together, so equal vectors are compared all or none.
        some = np.flatnonzero(apart <= np.partition(apart, compared - 1)[compared - 1])
        some = some[ids[some] != own]
        # Row sums, unlike a matrix product, give equal vectors equal scores.
        scores = (vectors[some] * vector).sum(axis=1)
        best = _best(scores, ids[some], k)
        out.append((np.full(len(best), own), ids[some[best]], scores[best]))
    query, found, score = map(np.concatenate, zip(*out))
    return pa.table({"query_id": query, "vec_id": found, "score": score})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    compared_share: float = COMPARED_SHARE,
    least_compared: int = LEAST_COMPARED,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the largest inner
    products with each row of ``queries`` (all, if fewer), the row of the same id left
    out.  Equal scores are ranked by id.

    The search is approximate: on random directions in 64 dimensions, the hardest case,
    it finds 99 of 100 true neighbours.  Of each segment, ``compared_share`` of the vectors
    is compared exactly, and at least ``least_compared``.

    NULL, empty and zero vectors, vectors with a NULL or non-finite entry or of another
    length than most, and rows without an id take no part on either side.  Repeated
    rows count once; of different vectors under one id, the smallest counts.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = written(one_each(whole_vectors(vectors, id_col, vector_col)).withColumn("length", length).where("length > 0"), "candidates")
    octave = F.floor(F.log2("length") * LENGTHS_AN_OCTAVE + 0.5)
    index = segmented(rows.select("id", "vector", "length"), partial(_posted, pivots=choose_pivots(rows)), octave)
    asked = one_each(whole_vectors(queries, id_col, vector_col)).where(length > 0)
    find = partial(_found, k=k, share=compared_share, least=least_compared)
    found = searched(index, asked, find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
