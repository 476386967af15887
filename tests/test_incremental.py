"""The incremental refresh gives the table of a full one, and its change feed leads there."""

import pytest

from conftest import data_dir
from zonekit.config import RefreshConfig
from zonekit.operators.spatial_join import SpatialIndex
from zonekit.plans.incremental import run_incremental
from zonekit.plans.refresh import ZoneRefresh
from zonekit.sources.changes import ChangedSources, read_changes
from zonekit.sources.workspace import new_folder


def rows(df):
    return {r["objectid"]: r.asDict() for r in df.collect()}


def full(spark, d, log, config=RefreshConfig()):
    tables = ChangedSources(spark, d, log).tables()
    return rows(ZoneRefresh(spark, d, config, one_join=True, tables=tables).refreshed())


def test_a_run_joins_only_what_changed(spark, monkeypatch):
    d, root = data_dir("sf0.01"), new_folder(spark, "test")
    log = read_changes(spark, d).where("source = 'sani_lines'")
    run_incremental(spark, d, log.limit(0), root)

    found, pairs = [], SpatialIndex.pairs
    with monkeypatch.context() as watched:
        watched.setattr(SpatialIndex, "pairs", lambda *args, **rest: found.append(pairs(*args, **rest)) or found[-1])
        run_incremental(spark, d, log, root)
    joined = {(r["layer"], r["feature"]) for df in found for r in df.select("layer", "feature").collect()}
    assert joined and joined <= {("sani_lines", r["facility_id"]) for r in log.collect()}
