import random

import pytest

from zonekit.operators.components import connected_components


def components(spark, ids, edges):
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    links = spark.createDataFrame(edges, "src long, dst long")
    return {r["id"]: r["component"] for r in connected_components(nodes, links).collect()}


def test_long_chain_is_one_component(spark):
    ids = list(range(5000))
    order = ids[:]
    random.Random(3).shuffle(order)
    assert set(components(spark, ids, list(zip(order, order[1:]))).values()) == {0}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_union_find(spark, seed):
    rng = random.Random(seed)
    ids = list(range(-20, 180))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(110)]
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert components(spark, ids, edges + [(None, 3)]) == {i: find(i) for i in ids}


def test_no_edges_and_no_nodes(spark):
    assert components(spark, [4, 2], []) == {4: 4, 2: 2}
    assert components(spark, [], []) == {}
