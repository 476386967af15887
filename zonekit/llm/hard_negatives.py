"""Hard negatives for training embeddings: the rows of another label that are most like an
anchor, yet clearly less like it than one of its positives.

Likeness is the inner product of whole numbers, so it is exact.  Each segment of the
candidates has a cover tree.  An extra coordinate gives all its vectors the same length
(none of the queries has it, so inner products stay as they are).  Then the angle between a
query and a node's centre, together with the largest angle between the centre and
anything below it, bounds the inner products of the whole node.

A block of queries descends together, best bound first.  Each query asks for its best
scores within a window.  It skips a node whose bounds lie outside its window or below
what it has found.  Rows in the leaves are compared exactly.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import written
from .vector_blocks import matrix, one_each, searched, segmented, whole_vectors

#: Entries are counted in steps of one by this, rounded down.
STEPS = 256
#: The covering angle of the first level, in radians, and how it narrows a level further down.
FIRST_ANGLE, NARROWER = 1.3, 0.6
LEAF_ROWS = 64
#: Scores are below this, so that a score and a place in a segment make one long.
MOST_SCORE = 1 << 44
_PLACES = 1 << 18
_NONE = np.iinfo(np.int64).min
_MARGIN = 1e-6


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def cover_tree(segment: pa.Table) -> dict[str, np.ndarray]:
    """The tree of a segment as arrays: rows in the order of the leaves, and for each node
    its centre, covering angle, rows and children."""
    segment = segment.sort_by("id")
    rows = matrix(segment["vector"]).astype(np.float64)
    squares = (rows * rows).sum(axis=1)
    longest = max(squares.max(), 1)
    if longest >= MOST_SCORE:
        raise ValueError("vectors are too long for exact scores")
    sphere = np.column_stack([rows, np.sqrt(longest - squares)]) / np.sqrt(longest)
    order, nodes = [], []

    def node(members: np.ndarray, centre: int, angle: float) -> int:
        angles = _angle(sphere[members] @ sphere[centre])
        covered, me = angles.max(), len(nodes)
        first = sum(map(len, order))
        nodes.append([centre, covered, first, first + len(members), 0, 0])
        if len(members) <= LEAF_ROWS or covered <= _MARGIN:
            order.append(members)
            return me
        groups = []
        # Greedily: the next centre is a member that no centre covers yet.
        while len(members):
            near = _angle(sphere[members] @ sphere[members[0]]) <= angle
            near[0] = True
            groups.append(members[near])
            members = members[~near]
        children = [node(group, group[0], angle * NARROWER) for group in groups]
        nodes[me][4:] = len(below), len(below) + len(children)
        below.extend(children)
        return me

    below: list[int] = []
    node(np.arange(len(rows)), 0, FIRST_ANGLE)
    order = np.concatenate(order)
    found = np.array(nodes)
    return {
        "ids": segment["id"].to_numpy(),
        "labels": segment["label"].to_numpy()[order],
        "places": order,
        "rows": rows[order],
        "centres": rows[found[:, 0].astype(int)],
        "length": np.sqrt(longest),
        "angles": found[:, 1],
        "spans": found[:, 2:].astype(int),
        "below": np.array(below, int),
    }


def _descend(tree: dict[str, np.ndarray], queries: pa.Table, k: int, same_label: bool) -> pa.Table:
    """Each query's best ``k`` rows of the tree with scores from ``low`` to ``high``."""
    asked = matrix(queries["vector"]).astype(np.float64)
    own, labels = queries["id"].to_numpy(), queries["label"].to_numpy()
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    sizes = np.sqrt((asked * asked).sum(axis=1)) * tree["length"]
    # A key orders by score, then by smaller place; places follow ids.
    best = np.full((len(asked), k), _NONE)

    def bounds(some: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        angle = _angle(asked[some] @ tree["centres"][nodes].T / np.maximum(sizes[some, None], 1))
        reach = tree["angles"][nodes] + _MARGIN
        size = sizes[some, None]
        return size * np.cos(np.minimum(angle + reach, np.pi)) - 1, size * np.cos(np.maximum(angle - reach, 0)) + 1

    def wanted(some: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        worst = best[some, 0]
        enough = np.where(worst == _NONE, low[some], np.maximum(low[some], worst // _PLACES))
        return (most >= enough) & (least <= high[some])

    everyone = np.arange(len(asked))
    least, most = bounds(everyone, np.array([0]))
    queue = [(-most.max(), 0, everyone, least[:, 0], most[:, 0])]
    while queue:
        _, node, some, least, most = heappop(queue)
        still = wanted(some, least, most)
        some = some[still]
        if not len(some):
            continue
        first, last, child, end = tree["spans"][node]
        if end > child:
            nodes = tree["below"][child:end]
            least, most = bounds(some, nodes)
            for k_, down in enumerate(nodes):
                keep = wanted(some, least[:, k_], most[:, k_])
                if keep.any():
                    heappush(queue, (-most[keep, k_].max(), int(down), some[keep], least[keep, k_], most[keep, k_]))
            continue
        scores = np.rint(asked[some] @ tree["rows"][first:last].T).astype(np.int64)
        places = tree["places"][first:last]
        keys = scores * _PLACES + (_PLACES - 1 - places)
        fits = (scores >= low[some, None]) & (scores <= high[some, None]) & (keys > best[some, :1])
        fits &= (labels[some, None] == tree["labels"][first:last]) == same_label
        fits &= own[some, None] != tree["ids"][places]
        better = np.flatnonzero(fits.any(axis=1))
        if len(better):
            both = np.concatenate([best[some[better]], np.where(fits[better], keys[better], _NONE)], axis=1)
            both = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            best[some[better]] = np.sort(both, axis=1)
    query, column = np.nonzero(best != _NONE)
    keys = best[query, column]
    return pa.table(
        {
            "id": own[query],
            "positive_id": queries["positive_id"].to_numpy()[query],
            "found": tree["ids"][_PLACES - 1 - keys % _PLACES],
            "score": keys // _PLACES,
        }
    )


def _ranked(found: DataFrame, k: int, *query: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*query).orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    steps: int = STEPS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` other rows of its label that are most
    like it.  For each of them come the ``negatives`` rows of another label that are most
    like the anchor, among those whose score is from ``percent[0]`` to ``percent[1]`` percent
    of the positive's.  A score is the inner product of the vectors, whose entries
    are first counted in steps of 1 / ``steps``, rounded down.  Equal scores are
    ranked by id.  All results are exact.

    Rows without an id or label take no part, nor do NULL and empty vectors and those
    with a NULL or non-finite entry or of another length than most.  Repeated rows count
    once; of different rows under one id, the smallest counts.  A positive whose score
    is below 0 has no negatives.
    """
    levels = F.transform("vector", lambda x: F.floor(x * steps))
    rows = whole_vectors(vectors, id_col, vector_col, label=F.col(label_col).cast("long"), anchor=is_anchor)
    rows = one_each(rows.where("label is not null").select("id", levels.alias("vector"), "label", "anchor"))
    rows = written(rows, "labelled-vectors")
    trees = segmented(rows.drop("anchor"), cover_tree)
    schema = "id long, positive_id long, found long, score long"
    any_score = [F.lit(s * MOST_SCORE).cast("long").alias(k) for k, s in (("low", -1), ("high", 1))]
    anchors = rows.where("anchor").drop("anchor")
    asked = anchors.select("*", F.col("id").alias("positive_id"), *any_score)
    alike = searched(trees, asked, partial(_descend, k=positives, same_label=True), schema)
    alike = _ranked(alike, positives, "id").select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    alike = written(alike, "positives")
    low, high = percent
    asked = anchors.join(alike, "id").select(
        *anchors.columns,
        "positive_id",
        F.ceil(F.col("positive_score") * low / F.lit(100)).alias("low"),
        F.floor(F.col("positive_score") * high / F.lit(100)).alias("high"),
    )
    unlike = searched(trees, asked.where("low <= high"), partial(_descend, k=negatives, same_label=False), schema)
    return (
        _ranked(unlike, negatives, "id", "positive_id")
        .join(alike, ["id", "positive_id"])
        .select(
            F.col("id").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("found").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
