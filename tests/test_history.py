"""Rebuilt yearly figures against refreshes over tables cut to what was known then."""

import os
from datetime import datetime

import pytest

from conftest import data_dir
from zonekit.config import RefreshConfig
from zonekit.plans.history import RUNS, zone_history
from zonekit.plans.refresh import ZoneRefresh
from zonekit.sources.tables import read_table

RUN = datetime(2019, 7, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return [read_table(spark, data_dir("odd"), name) for name in ("project_buffers", "tv_inspections", "work_requests")]


def test_a_run_equals_a_refresh_of_the_rows_known_then(spark, tables, tmp_path):
    for name, table in zip(("project_buffers", "tv_inspections", "work_requests"), tables):
        known = table.where(table.entered_at <= RUN) if "entered_at" in table.columns else table
        known.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    refresh = ZoneRefresh(spark, str(tmp_path), RefreshConfig(as_of=RUN))
    want = {}
    for stage in (refresh.sani_inspection_summary(), refresh.storm_inspection_summary(), refresh.work_request_counts()):
        for row in stage.collect():
            want.setdefault(row.objectid, {}).update(row.asDict())
    found = zone_history(*tables, runs=[RUN, datetime(2024, 7, 1)]).collect()
    assert len(found) == 2 * len(want)
    first = [row.asDict() for row in found if row.as_of == RUN]
    assert any(row["sani_call_count"] for row in first) and any(row["sani_ii_count"] for row in first)
    for row in first:
        expected = want[row["objectid"]]
        if row["project_id"] is None:
            expected = {k: v if k in ("objectid", "project_id") or "call" in k else None for k, v in expected.items()}
        assert {k: v for k, v in row.items() if k in expected} == expected


def test_a_run_that_knows_nothing_still_has_every_buffer(spark, tables):
    found = zone_history(*tables, runs=[datetime(1980, 7, 1)]).collect()
    assert len(found) == tables[0].count()
    assert {(r.sani_ii_count, r.sani_max_rating) for r in found if r.project_id is not None} == {(0, "0000")}
    assert len(RUNS) == 12
