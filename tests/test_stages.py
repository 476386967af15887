"""Refresh stages against the plain-Python model, on the smallest tables and on
the copy with NULLs, repeated rows and repeated keys."""

import pytest

import rule_model as ref
from conftest import data_dir
from zonekit.plans import queries

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    d = data_dir(request.param)
    return d, ref.load(d, "project_buffers")


def _by_id(df, cols):
    return {r["objectid"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize(
    "query,layer,col",
    [
        ("sani_structure_count", "sani_structures", "sani_structure_count"),
        ("sani_line_count", "sani_lines", "sani_line_count"),
        ("storm_line_count", "storm_lines", "storm_line_count"),
        ("storm_structure_count", "storm_structures", "storm_structure_count"),
    ],
)
def test_pooled_counts(spark, case, query, layer, col):
    d, zones = case
    got = _by_id(getattr(queries, query)(spark, d), [col])
    want = ref.count_stage(zones, ref.load(d, layer), col)
    assert got == {k: (v,) for k, v in want.items()}


def test_sani_inspection_summary(spark, case):
    d, zones = case
    cols = ["sani_max_rating", "sani_stale_count", "sani_ii_count", "sani_defect_count"]
    got = _by_id(queries.sani_inspection_summary(spark, d), cols)
    assert got == ref.sani_inspection_summary(zones, ref.load(d, "tv_inspections"))


@pytest.mark.parametrize("named_only", [False, True])
def test_work_request_counts(spark, case, named_only):
    d, zones = case
    fn = queries.work_request_counts_named_only if named_only else queries.work_request_counts
    got = _by_id(fn(spark, d), ["sani_call_count", "storm_call_count"])
    assert got == ref.work_request_counts(zones, ref.load(d, "work_requests"), named_only)


def test_sani_primary_attributes(spark, case):
    d, zones = case
    got = _by_id(queries.sani_primary_attributes(spark, d), ["sani_primary_maintainer", "sani_primary_material"])
    assert got == ref.primary_attributes(zones, ref.load(d, "sani_lines"))


def test_has_pump_station(spark, case):
    d, zones = case
    got = _by_id(queries.has_pump_station(spark, d), ["has_pump_station"])
    want = ref.has_flag(
        zones,
        ref.load(d, "sani_structures"),
        lambda f: ref.rt(f["structure_type"]) == "Pump Station",
        "has_pump_station",
    )
    assert got == {k: (v,) for k, v in want.items()}


def test_has_force_main(spark, case):
    d, zones = case
    got = _by_id(queries.has_force_main(spark, d), ["has_force_main"])
    want = ref.has_flag(
        zones, ref.load(d, "sani_lines"), lambda f: ref.rt(f["line_type"]) == "Force Main", "has_force_main"
    )
    assert got == {k: (v,) for k, v in want.items()}


def test_sync_county_projects(spark, case):
    d, zones = case
    got = _by_id(queries.sync_county_projects(spark, d), ["project_name", "design_start", "construction_start"])
    assert got == ref.sync_county(zones, ref.load(d, "county_projects"))


def test_detail_report_links(spark, case):
    d, zones = case
    got = _by_id(queries.detail_report_links(spark, d), ["sani_line_report"])
    for z in zones:
        pid, ptype = z["project_id"], z["project_type"]
        want = (
            None
            if pid is None or ptype is None
            else f"https://example.org/reports?/SaniLineDetail&SharePointId={pid}&ProjectType=" + ptype.replace(" ", "%20")
        )
        assert got[z["objectid"]] == (want,)
