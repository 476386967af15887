"""Pair tables, per-buffer views and planning reports against the plain-Python
model on the copy of the tables with NULLs, repeated rows and repeated keys."""

from collections import Counter, defaultdict
from functools import lru_cache

import pytest

import rule_model as ref
from conftest import data_dir
from zonekit.plans import jobs, queries, reports, zone_queries

DATASET = "odd"


@lru_cache(maxsize=None)
def table(name):
    return ref.load(data_dir(DATASET), name)


@lru_cache(maxsize=None)
def pairs(layer):
    rows = table(layer)
    if layer in ("tv_inspections", "work_requests", "priority_lines"):
        rows = ref.relabel(rows)
    return ref.pairs(table("project_buffers"), rows)


def recent_pairs():
    return [(z, f) for z, f in pairs("work_requests") if f["request_date"] is not None and f["request_date"] > ref.CUTOFF]


def capital_rows():
    caps = {r["project_ref"] for r in table("project_registry") if ref.rt(r["is_capital"]) == "Y"}
    return ref.relabel([b for b in table("project_boundaries") if b["project_ref"] in caps])


def left_join(matches, key):
    zones = table("project_buffers")
    out = Counter((z["objectid"], z["project_id"], f[key]) for z, f in matches)
    met = {z["objectid"] for z, _ in matches}
    for z in zones:
        if z["objectid"] not in met:
            out[(z["objectid"], z["project_id"], None)] += 1
    return out


def collect(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize(
    "query,layer,key",
    [
        ("zone_structure_pairs", "sani_structures", "facility_id"),
        ("zone_line_pairs", "sani_lines", "facility_id"),
    ],
)
def test_left_pairs(spark, query, layer, key):
    got = collect(getattr(zone_queries, query)(spark, data_dir(DATASET)), ["objectid", "project_id", key])
    assert got == left_join(pairs(layer), key)


def test_request_pairs(spark):
    got = collect(zone_queries.zone_request_pairs(spark, data_dir(DATASET)), ["objectid", "project_id", "request_id"])
    assert got == left_join(recent_pairs(), "request_id")


def test_boundary_pairs_and_lists(spark):
    d = data_dir(DATASET)
    matches = ref.pairs(table("project_buffers"), capital_rows())
    got = collect(zone_queries.zone_boundary_pairs(spark, d), ["objectid", "project_id", "project_ref"])
    assert got == left_join(matches, "project_ref")
    refs = defaultdict(set)
    for z, f in matches:
        refs[z["objectid"]].add(f["project_ref"])
    lists = {r.objectid: (list(r.refs), r.projects) for r in zone_queries.capital_projects_per_zone(spark, d).collect()}
    for z in table("project_buffers"):
        want = sorted(refs.get(z["objectid"], set()))
        assert lists[z["objectid"]] == (want, len(want))


def test_inspection_pairs(spark):
    got = collect(
        zone_queries.zone_inspection_pairs(spark, data_dir(DATASET)), ["objectid", "inspection_id", "stale"]
    )
    want = Counter()
    met = set()
    for z, f in pairs("tv_inspections"):
        d = f["inspection_date"]
        want[(z["objectid"], f["inspection_id"], d is None or d < ref.CUTOFF)] += 1
        met.add(z["objectid"])
    for z in table("project_buffers"):
        if z["objectid"] not in met:
            want[(z["objectid"], None, None)] += 1
    assert got == want


def test_keyed_counts_and_without_assets(spark):
    d = data_dir(DATASET)
    layers = ["sani_lines", "storm_lines", "sani_structures", "storm_structures"]
    per = {layer: Counter(z["objectid"] for z, _ in pairs(layer)) for layer in layers}
    got = {r.objectid: tuple(r[c] for c in layers) for r in zone_queries.zone_keyed_feature_counts(spark, d).collect()}
    for z in table("project_buffers"):
        assert got[z["objectid"]] == tuple(per[layer][z["objectid"]] for layer in layers)
    none = {r.objectid for r in zone_queries.zones_without_assets(spark, d).collect()}
    assert none == {z["objectid"] for z in table("project_buffers") if all(per[la][z["objectid"]] == 0 for la in layers)}


def test_overlaps_and_clusters(spark):
    d = data_dir(DATASET)
    zones = table("project_buffers")
    links = [(a, b) for a, b in ref.pairs(zones, zones) if a["objectid"] < b["objectid"]]
    want = Counter(
        (a["objectid"], b["objectid"])
        for a, b in links
        if a["project_id"] is None or b["project_id"] is None or a["project_id"] != b["project_id"]
    )
    got = collect(zone_queries.overlapping_zone_pairs(spark, d), ["objectid_a", "objectid_b"])
    assert got == want
    parent = {z["objectid"]: z["objectid"] for z in zones if ref._box(z["shape"]) is not None}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a["objectid"]), find(b["objectid"])
        parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in parent}
    size = Counter(comp.values())
    got_c = {r.objectid: (r.cluster, r.size) for r in jobs.overlap_clusters(spark, d).collect()}
    assert got_c == {n: (c, size[c]) for n, c in comp.items()}


def test_request_views(spark):
    d = data_dir(DATASET)
    yearly = Counter()
    for z, f in pairs("work_requests"):
        if f["request_date"] is not None:
            yearly[(z["objectid"], f["request_date"].year, ref.rt(f["line_of_business"]))] += 1
    got = {(r.objectid, r.year, r.line_of_business): r.requests for r in zone_queries.yearly_call_counts(spark, d).collect()}
    assert got == dict(yearly)
    calls = Counter(z["objectid"] for z, _ in recent_pairs())
    top = sorted(calls.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got_top = [(r["rank"], r.objectid, r.calls) for r in zone_queries.top_zones_by_recent_calls(spark, d).collect()]
    assert sorted(got_top) == [(i + 1, oid, n) for i, (oid, n) in enumerate(top)]


def test_inspection_views(spark):
    d = data_dir(DATASET)
    san = [(z, f) for z, f in pairs("tv_inspections") if ref.rt(f["network"]) == "Sanitary"]
    grades = Counter((z["objectid"], f["rating"][0] if f["rating"] else None) for z, f in san)
    got = {(r.objectid, r.grade): r.inspections for r in zone_queries.rating_counts_per_zone(spark, d).collect()}
    assert got == dict(grades)
    latest = {}
    for z, f in san:
        if f["inspection_date"] is None:
            continue
        key = (f["inspection_date"], f["rating"] is not None, f["rating"] or "")
        if z["objectid"] not in latest or key > latest[z["objectid"]][0]:
            latest[z["objectid"]] = (key, f["inspection_date"], f["rating"])
    got_l = {r.objectid: (r.last_date, r.last_rating) for r in zone_queries.latest_inspection_per_zone(spark, d).collect()}
    for z in table("project_buffers"):
        want = latest.get(z["objectid"])
        assert got_l[z["objectid"]] == ((want[1], want[2]) if want else (None, None))
    stale = Counter()
    buffers = Counter()
    for z in table("project_buffers"):
        buffers[z["project_type"]] += 1
    for z, f in san:
        if f["inspection_date"] is None or f["inspection_date"] < ref.CUTOFF:
            stale[z["project_type"]] += 1
    got_s = {(r.project_type, r.is_total): (r.buffers, r.stale_pairs) for r in zone_queries.stale_count_by_project_type(spark, d).collect()}
    want_s = {(t, False): (n, stale[t]) for t, n in buffers.items()}
    want_s[(None, True)] = (sum(buffers.values()), sum(stale.values()))
    assert got_s == want_s


def test_coverage_and_mismatch(spark):
    d = data_dir(DATASET)
    covered_ids = {
        f["asset_id"]
        for f in table("tv_inspections")
        if ref.rt(f["network"]) == "Sanitary" and f["inspection_date"] is not None and f["inspection_date"] >= ref.CUTOFF
    }
    pipes = defaultdict(set)
    for z, f in pairs("sani_lines"):
        pipes[z["objectid"]].add(f["facility_id"])
    got = {r.objectid: (r.pipes, r.covered) for r in zone_queries.inspection_coverage_per_zone(spark, d).collect()}
    for z in table("project_buffers"):
        p = pipes.get(z["objectid"], set())
        assert got[z["objectid"]] == (len(p), len(p & covered_ids))
    import brute_geometry as bg

    lines = {"Sanitary": {}, "Storm": {}}
    for net, layer in (("Sanitary", "sani_lines"), ("Storm", "storm_lines")):
        for r in table(layer):
            lines[net][r["facility_id"]] = r["shape"]
    want = {}
    for f in ref.relabel(table("tv_inspections")):
        if f["asset_id"] is None:
            continue
        pool = lines.get(ref.rt(f["network"]), {})
        if f["asset_id"] not in pool:
            want[f["inspection_id"]] = "missing_asset"
        elif not bg.intersects(f["shape"], pool[f["asset_id"]]):
            want[f["inspection_id"]] = "no_contact"
    got_m = {r.inspection_id: r.issue for r in reports.inspection_asset_mismatch(spark, d).collect()}
    assert got_m == want


@pytest.mark.parametrize(
    "query, layer",
    [
        (zone_queries.zone_structure_pairs, "sani_structures"),
        (zone_queries.zone_line_pairs, "sani_lines"),
        (zone_queries.zone_request_pairs, "work_requests"),
        (zone_queries.zone_length_by_attributes, "sani_lines"),
        (zone_queries.maintainer_frequency, "sani_lines"),
        (zone_queries.request_counts_by_category, "work_requests"),
        (queries.sani_primary_attributes, "sani_lines"),
        (queries.storm_primary_material_by_total_length, "storm_lines"),
    ],
)
def test_each_layer_is_joined_once(spark, query, layer):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # Pairs that are read twice were written before, and don't scan the layer again.
    assert plan.count(f"{layer}.parquet") <= 1
