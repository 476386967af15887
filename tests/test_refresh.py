"""The full refresh against the single-stage jobs, publishing, keyed updates
and the reports whose result SQL can state."""

import duckdb
import pandas as pd
import pytest

from conftest import data_dir
from zonekit.operators.updates import update_from
from zonekit.plans import jobs, queries, reports
from zonekit.sources.schemas import DERIVED_NAMES

STAGE_COLUMNS = {
    "sync_county_projects": ["design_start", "construction_start"],
    "sani_inspection_summary": ["sani_max_rating", "sani_stale_count", "sani_ii_count", "sani_defect_count"],
    "storm_inspection_summary": ["storm_max_rating", "storm_stale_count"],
    "sani_line_count": ["sani_line_count"],
    "sani_structure_count": ["sani_structure_count"],
    "storm_line_count": ["storm_line_count"],
    "storm_structure_count": ["storm_structure_count"],
    "capital_project_count": ["cip_project_count"],
    "work_request_counts": ["sani_call_count", "storm_call_count"],
    "priority_line_counts": ["hi_priority_line_count", "lo_priority_line_count"],
    "sani_primary_attributes": ["sani_primary_maintainer", "sani_primary_material"],
    "storm_primary_attributes": ["storm_primary_maintainer", "storm_primary_material"],
    "has_pump_station": ["has_pump_station"],
    "has_force_main": ["has_force_main"],
    "detail_report_links": ["sani_line_report", "sani_structure_report", "storm_line_report", "storm_structure_report"],
}


@pytest.fixture(scope="module")
def refreshed(spark):
    d = data_dir("odd")
    return d, {r["objectid"]: r.asDict() for r in jobs.full_refresh(spark, d).collect()}


def test_refresh_equals_stages(spark, refreshed):
    d, table = refreshed
    covered = set()
    for stage, cols in STAGE_COLUMNS.items():
        for r in getattr(queries, stage)(spark, d).collect():
            for c in cols:
                assert table[r["objectid"]][c] == r[c], (stage, c, r["objectid"])
        covered.update(cols)
    names = {r["objectid"]: r["project_name"] for r in queries.sync_county_projects(spark, d).collect()}
    storm = {r["objectid"]: r["project_name"] for r in queries.sync_storm_projects(spark, d).collect()}
    zones = {r["objectid"]: r for r in spark.read.parquet(f"{d}/project_buffers.parquet").collect()}
    for oid, z in zones.items():
        want = names[oid] if names[oid] != z["project_name"] else storm[oid]
        assert table[oid]["project_name"] == want
    covered.add("project_name")
    assert covered == set(DERIVED_NAMES)
    assert len(table) == len(zones)


def test_refresh_is_repeatable(spark, refreshed):
    d, table = refreshed
    again = {r["objectid"]: r.asDict() for r in jobs.full_refresh(spark, d).collect()}
    assert again == table


def test_update_from_semantics(spark):
    target = spark.createDataFrame(
        [(1, 10, "old"), (2, 20, "old"), (3, None, "old"), (4, 40, "old")], "oid long, key long, val string"
    )
    source = spark.createDataFrame([(10, "new"), (20, None), (99, "x")], "key long, val string")
    got = {r.oid: r.val for r in update_from(target, source, "key", {"val": "val"}).collect()}
    assert got == {1: "new", 2: None, 3: "old", 4: "old"}
    again = update_from(update_from(target, source, "key", {"val": "val"}), source, "key", {"val": "val"})
    assert {r.oid: r.val for r in again.collect()} == got


SQL_REPORTS = {
    "recent_work_requests": reports.RECENT_WORK_REQUESTS_SQL,
    "stale_inspections": reports.STALE_INSPECTIONS_SQL,
    "pump_stations": reports.PUMP_STATIONS_SQL,
    "relabel_srid": reports.RELABEL_SRID_SQL,
    "capital_boundaries": reports.CAPITAL_BOUNDARIES_SQL,
    "project_list_load": reports.PROJECT_LIST_LOAD_SQL,
    "shared_project_ids": reports.SHARED_PROJECT_IDS_SQL,
    "top_assets_by_calls": reports.TOP_ASSETS_BY_CALLS_SQL,
    "late_request_report": reports.LATE_REQUEST_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_REPORTS))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reports_match_sql(spark, name, dataset):
    d = data_dir(dataset)
    con = duckdb.connect()
    for t in ("work_requests", "tv_inspections", "sani_structures", "project_boundaries", "project_registry", "county_projects", "project_buffers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want_df = con.execute(SQL_REPORTS[name]).fetch_df()
    got = getattr(reports, name)(spark, d)
    cols = list(want_df.columns)
    assert got.columns == cols

    def norm(v):
        if v is None or v is pd.NaT or v is pd.NA:
            return None
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime()
        if isinstance(v, float) and v != v:
            return None
        return v

    want = sorted((tuple(norm(v) for v in row) for row in want_df.itertuples(index=False, name=None)), key=repr)
    have = sorted((tuple(norm(r[c]) for c in cols) for r in got.collect()), key=repr)
    assert have == want
