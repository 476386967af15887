"""The nearest-neighbour join against all pairs."""

import math
import random

import pytest

import rule_model as ref
from conftest import data_dir
from zonekit.operators import nearest
from zonekit.operators.nearest import nearest_points
from zonekit.plans.asset_links import nearest_request_assets


def _points(shape):
    every = [(v["x"], v["y"]) for part in (shape or {}).get("parts") or [] for v in part]
    return every if all(math.isfinite(c) for v in every for c in v) else []


def test_request_assets_equal_all_pairs(spark):
    d = data_dir("odd")
    structures = []
    for network, table in (("Sanitary", "sani_structures"), ("Storm", "storm_structures")):
        for r in ref.load(d, table):
            if r["shape"] and r["shape"]["srid"] == 2913:
                structures += [(r["facility_id"], network, p) for p in _points(r["shape"])]
    want = {}
    for r in ref.load(d, "work_requests"):
        if r["asset_id"] is None:
            line = (r["line_of_business"] or "").rstrip(" ")
            sought = [s for s in structures if line not in ("Sanitary", "Storm") or s[1] == line]
            every = [(math.dist(p, q), f, n) for p in _points(r["shape"]) for f, n, q in sought]
            want[r["request_id"]] = min(((round(x, 3), f, n) for x, f, n in every), default=None)
    got = nearest_request_assets(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        found = want[r.request_id]
        assert (r.facility_id, r.network) == (found[1:] if found else (None, None))
        assert r.distance_ft is None if found is None else abs(r.distance_ft - found[0]) <= 0.001


def test_lone_crowded_and_far_places(spark):
    rng = random.Random(4)
    points = [("a", rng.gauss(0, 900), rng.gauss(0, 900), i) for i in range(400)]
    points += [("a", 5.0, 5.0, 1000 - i) for i in range(300)]  # many at one place
    points += [("a", 3e9, -4e8, 2000), ("b", 1e6, 1e6, 3000)]
    queries = [(i, "a", rng.gauss(0, 2000), rng.gauss(0, 2000)) for i in range(50)]
    queries += [(90, "a", 4e5, -7e5), (91, "a", 2.9e9, 0.0), (92, "a", 5.0, 5.0), (93, "c", 0.0, 0.0)]
    queries += [(94, "a", 9e5, 9e5), (94, "b", 9e5, 9e5)]
    found = nearest_points(
        spark.createDataFrame(queries, "query long, kind string, x double, y double"),
        spark.createDataFrame(points, "kind string, x double, y double, name long"),
        ["name"],
    )
    want = {}
    for q, kind, x, y in queries:
        near = [(round(math.dist((x, y), p[1:3]), 3), p[3]) for p in points if p[0] == kind]
        if near:
            want[q] = min(near + [want[q]] if q in want else near)
    assert {r["query"]: r["name"] for r in found.collect()} == {q: name for q, (_, name) in want.items()}


def test_nothing_to_find(spark):
    queries = spark.createDataFrame([(1, "a", 0.0, 0.0)], "query long, kind string, x double, y double")
    assert nearest_points(queries, spark.createDataFrame([], "kind string, x double, y double, name long"), ["name"]).count() == 0


@pytest.mark.parametrize("crowd", [0, 600])
def test_queries_of_a_cell_search_together(spark, monkeypatch, crowd):
    rng = random.Random(8)
    points = [("a", rng.uniform(0, 90_000), rng.uniform(0, 90_000), i) for i in range(900)]
    points += [("a", 500 + rng.random(), 500 + rng.random(), i) for i in range(900, 900 + crowd)]
    queries = [(i, "a", 70_001 + rng.random() * 9, 70_001 + rng.random() * 9) for i in range(300)]
    passed, searched = nearest._passed_on, []

    def counted(held, *rest):
        searched.append(held.count())
        return passed(held, *rest)

    monkeypatch.setattr(nearest, "_passed_on", counted)
    found = nearest_points(
        spark.createDataFrame(queries, "query long, kind string, x double, y double"),
        spark.createDataFrame(points, "kind string, x double, y double, name long"),
        ["name"],
    )
    want = {q: min((round(math.dist((x, y), p[1:3]), 3), p[3]) for p in points)[1] for q, _, x, y in queries}
    assert {r["query"]: r["name"] for r in found.collect()} == want
    # A crowded cell makes all cells smaller, so the queries then lie in several.
    assert len(searched) > 1 and (crowd or max(searched) == 1)
