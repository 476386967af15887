"""Detail reports and the inspection worklist against the plain-Python rule model."""

import math
from collections import Counter, defaultdict

import pytest

import rule_model as ref
from conftest import data_dir
from zonekit.plans import project_details, queries

D = "odd"
REPORTS = {
    "SaniLineDetail": ("sani_lines", "sani_line_count"),
    "SaniStructureDetail": ("sani_structures", "sani_structure_count"),
    "StormLineDetail": ("storm_lines", "storm_line_count"),
    "StormStructureDetail": ("storm_structures", "storm_structure_count"),
}


def length(shape):
    if shape is None:
        return None
    point = lambda v: (v["x"], v["y"])
    return sum(math.dist(point(a), point(b)) for part in shape["parts"] or [] for a, b in zip(part, part[1:]))


def test_detail_reports(spark):
    d = data_dir(D)
    zones = ref.load(d, "project_buffers")
    got = project_details.detail_report_tables(spark, d).collect()
    assert {r.report for r in got} <= set(REPORTS)
    for report, (table, count) in REPORTS.items():
        features = {f["facility_id"]: f for f in ref.load(d, table)}
        want = Counter()
        for z, f in ref.pairs(zones, ref.load(d, table)):
            if z["project_id"] is not None and z["project_type"] is not None:
                want[(z["project_id"], z["project_type"].rstrip(" "), f["facility_id"])] += 1
        own = [r for r in got if r.report == report]
        assert {(r.project_id, r.project_type, r.facility_id): r.pairs for r in own} == dict(want) and len(own) == len(want)
        for r in own:
            feature = features[r.facility_id]
            for c in ("maintainer", "material", "line_type", "diameter_in", "install_year", "structure_type", "rim_elev_ft"):
                assert r[c] == feature.get(c)
            assert r.length_ft == (pytest.approx(length(feature["shape"])) if table.endswith("lines") else None)
        # Where all buffers of an id have a type, the pairs add up to the refresh's count.
        untyped = {z["project_id"] for z in zones if z["project_type"] is None}
        pairs = Counter()
        for r in own:
            pairs[r.project_id] += r.pairs
        for r in getattr(queries, count)(spark, d).collect():
            if r.project_id is not None and r.project_id not in untyped:
                assert pairs[r.project_id] == r[count]


def test_inspection_worklist(spark):
    d = data_dir(D)
    start = {r.objectid: r.construction_start for r in queries.sync_county_projects(spark, d).collect()}
    planned = [z for z in ref.load(d, "project_buffers") if (start[z["objectid"]] or ref.AS_OF) > ref.AS_OF]
    dates = defaultdict(list)
    for r in ref.load(d, "tv_inspections"):
        dates[(r["network"].rstrip(" "), r["asset_id"])].append(r["inspection_date"])
    want = {}
    for network, table in (("Sanitary", "sani_lines"), ("Storm", "storm_lines")):
        pipes = list({r["facility_id"]: r for r in ref.load(d, table)}.values())
        met = defaultdict(list)
        for z, f in ref.pairs(planned, pipes):
            met[f["facility_id"]].append(start[z["objectid"]])
        for pipe, starts in met.items():
            last = max((x for x in dates[(network, pipe)] if x), default=None)
            if last is None or last < ref.CUTOFF:
                want[(network, pipe)] = (min(starts), len(starts), last)
    got = {(r.network, r.facility_id): (r.inspect_by, r.buffers, r.last_inspected) for r in project_details.inspection_worklist(spark, d).collect()}
    assert got == want and want
