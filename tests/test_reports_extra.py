"""Reports and alternative-rule stages against plain Python on the copy of the
tables with NULLs, repeated rows and repeated keys."""

import math
from collections import Counter, defaultdict
from functools import lru_cache

import rule_model as ref
from conftest import data_dir
from zonekit.plans import jobs, queries, reports, zone_queries

D = "odd"


@lru_cache(maxsize=None)
def table(name):
    return ref.load(data_dir(D), name)


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    return v


def test_duplicate_feature_report(spark):
    want = {}
    for layer in ("sani_lines", "storm_lines", "sani_structures", "storm_structures"):
        rows = defaultdict(list)
        for r in table(layer):
            rows[r["facility_id"]].append(_freeze(r))
        for fid, rs in rows.items():
            if len(rs) > 1:
                want[(layer, fid)] = (len(rs), len(set(rs)) == 1)
    got = {(r.layer, r.facility_id): (r.copies, r.identical) for r in reports.duplicate_feature_report(spark, data_dir(D)).collect()}
    assert got == want


def test_layer_quality_report(spark):
    got = {r.layer: (r.rows, r.null_shape, r.empty_shape, r.srid_other, r.duplicate_rows) for r in reports.layer_quality_report(spark, data_dir(D)).collect()}
    for layer, vals in got.items():
        rows = table(layer)
        frozen = [_freeze(r) for r in rows]
        shapes = [r["shape"] for r in rows]
        empty = sum(1 for s in shapes if s is not None and not any(s["parts"] or []))
        other = sum(1 for s in shapes if s is not None and s["srid"] != 2913)
        assert vals == (len(rows), sum(s is None for s in shapes), empty, other, len(rows) - len(set(frozen)))


def test_project_list_conflicts(spark):
    want = {}
    for name, t in (("county", "county_projects"), ("storm", "storm_projects")):
        rows = defaultdict(list)
        for r in table(t):
            rows[r["project_id"]].append(r)
        for pid, rs in rows.items():
            if len(rs) < 2:
                continue
            best = min(
                rs,
                key=lambda r: (
                    -r["modified_at"].timestamp() if r["modified_at"] else math.inf,
                    r["project_name"] is not None,
                    r["project_name"] or "",
                ),
            )
            names = {r["project_name"] for r in rs if r["project_name"] is not None}
            want[(name, pid)] = (len(rs), len(names), best["project_name"])
    got = {(r.list, r.project_id): (r.rows, r.names, r.chosen_name) for r in reports.project_list_conflicts(spark, data_dir(D)).collect()}
    assert got == want


def test_unmatched_zone_report(spark):
    county = {r["project_id"] for r in table("county_projects")}
    storm = {r["project_id"] for r in table("storm_projects")}
    want = {}
    for z in table("project_buffers"):
        t = ref.rt(z["project_type"])
        pid = z["project_id"]
        exact_c, exact_s = t == "County Road", t == "Priority Storm"
        if (exact_c and pid in county) or (exact_s and pid in storm):
            continue
        loose = t is not None and t.replace(" ", "").lower() in ("countyroad", "prioritystorm")
        if pid is None:
            reason = "null_id"
        elif loose and not (exact_c or exact_s):
            reason = "type_mismatch"
        elif exact_c or exact_s:
            reason = "not_in_list"
        else:
            reason = "other_type"
        want[z["objectid"]] = reason
    got = {r.objectid: r.reason for r in reports.unmatched_zone_report(spark, data_dir(D)).collect()}
    assert got == want


def _line_pairs(layer):
    return [(z, f) for z, f in ref.pairs(table("project_buffers"), table(layer)) if z["project_id"] is not None]


def _length(s):
    return sum(math.hypot(b["x"] - a["x"], b["y"] - a["y"]) for part in s["parts"] or [] for a, b in zip(part, part[1:]))


def test_corrected_primary_attributes(spark):
    d = data_dir(D)
    pairs = _line_pairs("sani_lines")
    by_m, by_t = defaultdict(Counter), defaultdict(lambda: defaultdict(float))
    for z, f in pairs:
        m = ref.rt(f["maintainer"])
        t = ref.rt(f["material"])
        by_m[z["project_id"]]["Unknown" if not m else m] += 1
        by_t[z["project_id"]]["UNK" if not t else t] += _length(f["shape"])
    got_m = {r.objectid: r.sani_primary_maintainer for r in queries.sani_primary_maintainer_by_lines(spark, d).collect()}
    got_t = {r.objectid: r.sani_primary_material for r in queries.sani_primary_material_by_total_length(spark, d).collect()}
    for z in table("project_buffers"):
        pid = z["project_id"]
        if pid is None:
            assert got_m[z["objectid"]] == z["sani_primary_maintainer"]
            continue
        m = by_m.get(pid)
        want_m = min(m.items(), key=lambda kv: (-kv[1], kv[0]))[0] if m else "Unknown"
        t = by_t.get(pid)
        want_t = min(t.items(), key=lambda kv: (-round(kv[1], 3), kv[0]))[0] if t else "UNK"
        assert (got_m[z["objectid"]], got_t[z["objectid"]]) == (want_m, want_t)


def test_stale_matched_only(spark):
    d = data_dir(D)
    insp = ref.relabel(table("tv_inspections"))
    stale = defaultdict(Counter)
    for z, f in ref.pairs(table("project_buffers"), insp):
        if z["project_id"] is None:
            continue
        if f["inspection_date"] is None or f["inspection_date"] < ref.CUTOFF:
            stale[ref.rt(f["network"])][z["project_id"]] += 1
    got = {r.objectid: (r.sani_stale_count, r.storm_stale_count) for r in queries.sani_stale_count_matched_only(spark, d).collect()}
    for z in table("project_buffers"):
        pid = z["project_id"]
        want = (z["sani_stale_count"], z["storm_stale_count"]) if pid is None else (stale["Sanitary"][pid], stale["Storm"][pid])
        assert got[z["objectid"]] == want


def test_request_categories_and_lengths(spark):
    d = data_dir(D)
    recent = ref.relabel([r for r in table("work_requests") if r["request_date"] and r["request_date"] > ref.CUTOFF])
    cat = Counter()
    for z, f in ref.pairs(table("project_buffers"), recent):
        if z["project_id"] is not None:
            cat[(z["project_id"], ref.rt(f["line_of_business"]))] += 1
    ids = {z["project_id"] for z in table("project_buffers") if z["project_id"] is not None}
    for pid in ids - {k[0] for k in cat}:
        cat[(pid, None)] = 0
    got = {(r.project_id, r.line_of_business): r.request_pairs for r in zone_queries.request_counts_by_category(spark, d).collect()}
    assert got == dict(cat)

    groups = defaultdict(lambda: [0, 0.0])
    for z, f in _line_pairs("sani_lines"):
        k = (z["project_id"], ref.rt(f["maintainer"]), ref.rt(f["material"]))
        groups[k][0] += 1
        groups[k][1] += _length(f["shape"])
    for pid in ids - {k[0] for k in groups}:
        groups[(pid, None, None)] = [0, 0.0]
    got_g = {
        (r.project_id, r.raw_maintainer, r.raw_material): (r.maintainer_label, r.material_label, r.line_pairs, round(r.length_ft, 6))
        for r in zone_queries.zone_length_by_attributes(spark, d).collect()
    }
    want_g = {k: ("Unknown" if not k[1] else k[1], "UNK" if not k[2] else k[2], v[0], round(v[1], 6)) for k, v in groups.items()}
    assert got_g == want_g
    freq = defaultdict(lambda: [0, 0])
    for k, v in groups.items():
        label = "Unknown" if not k[1] else k[1]
        freq[(k[0], label)][0] += 1
        freq[(k[0], label)][1] += v[0]
    got_f = {(r.project_id, r.maintainer_label): [r.summary_rows, r.line_pairs] for r in zone_queries.maintainer_frequency(spark, d).collect()}
    assert got_f == dict(freq)


def test_approximations_within_bounds(spark):
    d = data_dir(D)
    recent = ref.relabel([r for r in table("work_requests") if r["request_date"] and r["request_date"] > ref.CUTOFF])
    assets = defaultdict(set)
    reqs = Counter()
    for z, f in ref.pairs(table("project_buffers"), recent):
        reqs[z["objectid"]] += 1
        if f["asset_id"] is not None:
            assets[z["objectid"]].add(f["asset_id"])
    got = {r.objectid: (r.assets, r.requests) for r in jobs.approx_distinct_assets_per_zone(spark, d).collect()}
    assert set(got) == set(reqs)
    for oid, (a, n) in got.items():
        true = len(assets[oid])
        assert n == reqs[oid]
        assert abs(a - true) <= 0.05 * true
    named = Counter(r["asset_id"] for r in recent if r["asset_id"] is not None)
    total = sum(named.values())
    got_top = {r.asset_id: r.calls for r in jobs.approx_top_assets(spark, d).collect()}
    for asset, n in named.items():
        if n > 0.005 * total:
            assert asset in got_top and abs(got_top[asset] - n) <= 0.0025 * total
        if n < 0.0025 * total:
            assert asset not in got_top


def test_age_quantiles_within_rank_error(spark):
    d = data_dir(D)
    recent = ref.relabel([r for r in table("work_requests") if r["request_date"] and r["request_date"] > ref.CUTOFF])
    ages = defaultdict(list)
    for z, f in ref.pairs(table("project_buffers"), recent):
        ages[z["project_type"]].append((ref.AS_OF - f["request_date"]).total_seconds() / 86400.0)
    got = {r.project_type: (r.pairs, r.p50, r.p90) for r in jobs.approx_request_age_quantiles(spark, d).collect()}
    assert set(got) == set(ages)
    for ptype, values in ages.items():
        values.sort()
        n = len(values)
        pairs, p50, p90 = got[ptype]
        assert pairs == n
        for q, v in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
