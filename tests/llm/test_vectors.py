"""Vector operators against brute force on made-up vectors: neighbours, whitening, hard negatives."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonekit.llm import vector_blocks
from zonekit.llm.hard_negatives import hard_negatives
from zonekit.llm.pivot_index import nearest_vectors
from zonekit.llm.whitening import leading_pairs, whitened

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score string"
SIZE = 12


def made_up(seed, n, spread=1.0):
    """Clustered vectors with copies, then rows that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, SIZE))
    rows = centres[rng.integers(0, 8, n)] + spread * rng.normal(size=(n, SIZE))
    rows[n // 2 : n // 2 + n // 5] = rows[0]
    good = {i: (v, int(rng.integers(0, 4))) for i, v in enumerate(rows)}
    bad = [
        (n, None, 1), (n + 1, [], 1), (n + 2, [None] * SIZE, 1), (n + 3, [float("nan")] * SIZE, 2),
        (n + 4, [float("inf")] + [0.0] * (SIZE - 1), 2), (n + 5, [1.0] * (SIZE + 1), 0), (None, [1.0] * SIZE, 0),
    ]
    table = [(i, [float(x) for x in v], label) for i, (v, label) in good.items()] + bad
    return good, [(*row, "x", "y") for row in table + table[:3]]


def neighbours(good, queries, k):
    ids = np.array(list(good))
    rows = np.array([v for v, _ in good.values()])
    out = {}
    for q in queries:
        scores = (rows * good[q][0]).sum(axis=1)
        others = np.flatnonzero(ids != q)
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        out[q] = list(zip(ids[best].tolist(), scores[best].tolist()))
    return out


def test_all_compared_neighbours_are_exact(spark):
    good, rows = made_up(1, 300)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()
    want = neighbours(good, range(0, 300, 20), 7)
    got = {}
    for r in found:
        assert r["rank"] == len(got.setdefault(r["query_id"], [])) + 1
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert got == want


def test_recall_over_several_segments_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "SEGMENT_ROWS", 1000)
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 32)) * rng.choice([1.0, 3.0], (4000, 1))
    good = {i: (v, 0) for i, v in enumerate(vectors)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), 10, compared_share=0.2, least_compared=50)
    got = {(r["query_id"], r["vec_id"]) for r in found.collect()}
    want = {(q, i) for q, best in neighbours(good, range(0, 4000, 20), 10).items() for i, _ in best}
    assert len(got) == len(want)
    assert len(got & want) >= 0.9 * len(want)


def test_leading_pairs_of_a_known_matrix():
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.normal(size=(60, 60)))
    # Two equal and two nearly equal leading values.
    values = np.concatenate([[9, 9, 5, 4.999], np.linspace(4.9, 0, 56)])
    matrix = turn * values @ turn.T
    got, vectors = leading_pairs(lambda x: matrix @ x, 60, 4)
    assert np.allclose(got, values[:4], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-12


def test_whitening_equals_a_dense_decomposition(spark):
    good, rows = made_up(3, 200)
    got = whitened(spark.createDataFrame(rows, SCHEMA)).toPandas().drop_duplicates()
    levels = {i: np.floor(v * 256).astype(int) for i, (v, _) in good.items()}
    fit = np.unique(np.array(list(levels.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(good) and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-10
    for component, rows in got.groupby("component"):
        value, vector = values[-component], vectors[:, -component]
        places = np.array([(levels[i] - sums / n) @ vector / np.sqrt(value) for i in rows["vec_id"]])
        assert np.allclose(np.abs(rows["whitened"]), np.abs(places), atol=1e-9)
        assert np.allclose(rows["explained"], value / values.sum())
        assert [int(d) for d in rows["deviation"]] == [int(((n * levels[i] - sums) ** 2).sum()) for i in rows["vec_id"]]


@pytest.mark.parametrize("spread, segment", [(1.0, 16_384), (0.1, 90)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread, segment):
    monkeypatch.setattr(vector_blocks, "SEGMENT_ROWS", segment)
    good, rows = made_up(4, 400, spread)
    rows.append((401, [1.0] * SIZE, None, "", ""))
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    levels = {i: np.floor(v * 256).astype(int) for i, (v, _) in good.items()}
    want = []
    for a in range(0, 400, 10):
        score = {i: int(x @ levels[a]) for i, x in levels.items()}
        ranked = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if good[i][1] == good[a][1]][:5]:
            inside = [i for i in ranked if good[i][1] != good[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(inside[:10], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    zero = spark.createDataFrame([(1, [0.0, 0.0], 1, "", ""), (2, [0.0, 0.0], 1, "", "")], SCHEMA)
    for table in (empty, zero):
        assert nearest_vectors(table, table, 3).count() == 0
        assert whitened(table).count() == 0
        assert hard_negatives(table, F.lit(True)).count() == 0
