"""Incremental refresh: recompute only the buffers that source changes reach.

Changes arrive as a log beside the source tables.  Each committed version of the
refreshed table records how much of the log it has seen, the rules it was computed by and
where its pairs of buffers and features that meet are kept, all in the same commit marker,
so a run stopped at any moment leaves the version before it and its record.  The next run
takes the changes that came since, and

* brings the pairs up to date: those of changed features and of buffers with another shape
  give way to new ones, and only these features and buffers are joined in space,
* finds the buffers reached: those that lost or gained a pair, those whose own row changed
  and those whose project id a list row changed,
* closes that set over shared project ids (pooled values depend on all buffers of an id),

then refreshes just those buffers from their pairs and merges them into the previous table.
The result equals a full refresh.  Other rules, or a change in whether any pump station or
force main exists at all (which decides whether the flags are written), reach every buffer,
so such a run is a full refresh.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import GridSpec, RefreshConfig
from ..operators.table_diff import table_diff
from ..sources.changes import ChangedSources, read_changes
from ..sources.publish import last_commit, publish, read_current
from ..sources.schemas import SCHEMAS
from ..sources.workspace import new_folder, written
from . import staging
from .refresh import ZoneRefresh

_LISTS = ("county_projects", "storm_projects")
# The tables whose rows decide what each layer holds.
_TABLES_OF = {
    "sani_insp": ["tv_inspections"],
    "storm_insp": ["tv_inspections"],
    "sani_lines": ["sani_lines"],
    "storm_lines": ["storm_lines"],
    "sani_structures": ["sani_structures"],
    "storm_structures": ["storm_structures"],
    "capital": ["project_boundaries", "project_registry"],
    "requests": ["work_requests"],
    "priority": ["priority_lines"],
}
_KEY_OF = {table: schema.fieldNames()[0] for table, schema in SCHEMAS.items()}


def _rules(config: RefreshConfig, sources: ChangedSources) -> dict:
    """All that a refresh depends on beside single rows; the grid only sets its speed."""
    return {
        "config": repr(replace(config, grid=GridSpec())),
        "pumps": not staging.pump_stations(sources["sani_structures"]).isEmpty(),
        "mains": not staging.force_mains(sources["sani_lines"]).isEmpty(),
    }


class Changes:
    """What differs between two states of the source tables, ``now`` having seen the changes
    after ``since``, and what follows for the pairs that :meth:`ZoneRefresh.layer_pairs` finds."""

    def __init__(self, spark: SparkSession, before: ChangedSources, now: ChangedSources, since: int, config: RefreshConfig):
        self.spark, self.before, self.now, self.config = spark, before, now, config
        columns = ["source", *sorted(set(_KEY_OF.values()))]
        self.recent = written(now.log.where(F.col("change_id") > since).select(*columns), "recent-changes")

    def _rows(self, table: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Changed rows of a table as they were and as they are."""
        key = _KEY_OF[table]
        ids = self.recent.where(F.col("source") == table).select(key).distinct()
        old, new = (s[table].join(ids, key, "left_semi").select(*columns) for s in (self.before, self.now))
        return old, new

    def _features(self) -> DataFrame:
        """``(layer, id)`` of the changed features.  Rows without an id can't be followed
        from one state to the next, so they always count as changed."""
        found = self.spark.createDataFrame([(layer, None) for layer in _TABLES_OF], "layer string, id long")
        for layer, tables in _TABLES_OF.items():
            own = self.recent.where(F.col("source").isin(tables))
            found = found.unionByName(own.select(F.lit(layer).alias("layer"), F.col(_KEY_OF[tables[0]]).alias("id")))
        return written(found.distinct(), "changed-features")

    def _found(self, data_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
        job = ZoneRefresh(self.spark, data_dir, self.config, one_join=True, tables=tables)
        pairs = written(job.layer_pairs().drop("project_id"), "new-pairs")
        job.release()
        return pairs

    def pairs(self, data_dir: str, old: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The pairs as they are now, from the ``old`` ones, and ``objectid`` of the buffers
        whose pairs changed."""
        tables = self.now.tables()
        zones = tables["project_buffers"]
        was, now = self._rows("project_buffers", "objectid", "shape")
        same = was.withColumnRenamed("shape", "old_shape").join(now, "objectid").where(F.col("old_shape").eqNullSafe(F.col("shape")))
        moved = was.select("objectid").unionByName(now.select("objectid")).distinct()
        moved = written(moved.join(same, "objectid", "left_anti"), "moved-buffers")

        features = self._features()
        changed = dict(tables, project_buffers=zones.join(moved, "objectid", "left_anti"))
        for layer, (table, *_) in _TABLES_OF.items():
            ids = features.where(F.col("layer") == layer).select("id")
            changed[table] = tables[table].join(ids, F.col(_KEY_OF[table]).eqNullSafe(F.col("id")), "left_semi")
        new = self._found(data_dir, changed).unionByName(
            self._found(data_dir, dict(tables, project_buffers=zones.join(moved, "objectid", "left_semi")))
        )

        gone = features.withColumnRenamed("layer", "of")
        is_gone = (F.col("layer") == F.col("of")) & F.col("feature").eqNullSafe(F.col("id"))
        still = old.join(moved, "objectid", "left_anti")
        hit = still.join(gone, is_gone, "left_semi").select("objectid").unionByName(new.select("objectid"))
        return still.join(gone, is_gone, "left_anti").unionByName(new), hit.unionByName(moved).distinct()

    def affected_buffers(self, hit: DataFrame) -> DataFrame:
        """``objectid`` of the buffers whose refreshed values may differ, given those whose
        pairs changed."""
        zones = self.now["project_buffers"].select("objectid", "project_id")
        old, new = self._rows("project_buffers", "objectid", "project_id")
        own = written(old.unionByName(new), "changed-buffers")
        ids = own.select("project_id")
        for table in _LISTS:
            old, new = self._rows(table, "project_id")
            ids = ids.unionByName(old).unionByName(new)
        hit = written(own.select("objectid").unionByName(hit).distinct(), "hit-buffers")
        hit_ids = zones.join(hit, "objectid", "left_semi").select("project_id").unionByName(ids)
        by_id = zones.join(hit_ids.where("project_id is not null").distinct(), "project_id", "left_semi")
        return written(hit.unionByName(by_id.select("objectid")).distinct(), "affected-buffers")


def _kept(pairs: DataFrame, root: str) -> str:
    """Writes the pairs beside the refreshed table; they count once a commit names them."""
    path = f"{root}/pairs/{uuid.uuid4().hex}"
    pairs.write.parquet(path)
    return path


def run_incremental(
    spark: SparkSession, data_dir: str, log: DataFrame, root: str, config: RefreshConfig = RefreshConfig()
) -> str:
    """Bring the refreshed buffer table under ``root`` up to date with the source tables
    under ``data_dir`` and the ``log`` of their changes; returns the committed version.

    The source tables stay as they were at the first run, and the log only grows.  The
    first run, and one by other rules than the last, is a full refresh.
    """
    now = ChangedSources(spark, data_dir, log)
    seen = log.agg(F.max("change_id")).first()[0] or 0
    rules = _rules(config, now)
    last = last_commit(spark, root)
    done = json.loads(last["note"]) if last and last["note"] else {}
    tables = now.tables()
    zones = tables["project_buffers"]
    expected = zones.count()
    if done.get("rules") != rules or "pairs" not in done:
        whole = ZoneRefresh(spark, data_dir, config, one_join=True, tables=tables)
        kept_pairs = _kept(whole.layer_pairs().drop("project_id"), root)
        whole.release()
        job = ZoneRefresh(spark, data_dir, config, one_join=True, tables=tables, pairs=spark.read.parquet(kept_pairs))
        new = job.refreshed()
    else:
        before = ChangedSources(spark, data_dir, log.where(F.col("change_id") <= done["seen"]))
        changes = Changes(spark, before, now, done["seen"], config)
        pairs, hit = changes.pairs(data_dir, spark.read.parquet(done["pairs"]))
        affected = changes.affected_buffers(hit)
        kept_pairs = _kept(pairs, root)
        tables["project_buffers"] = written(zones.join(affected, "objectid", "left_semi"), "buffers-to-refresh")
        job = ZoneRefresh(spark, data_dir, config, one_join=True, tables=tables, pairs=spark.read.parquet(kept_pairs))
        kept = spark.read.parquet(last["version"]).join(affected, "objectid", "left_anti")
        new = kept.join(zones.select("objectid"), "objectid", "left_semi").unionByName(job.refreshed())
    note = json.dumps({"rules": rules, "seen": seen, "pairs": kept_pairs})
    return publish(new, root, expected_rows=expected, unique_key="objectid", note=note)


def _two_runs(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The refreshed table before and after the changes in the log."""
    log = read_changes(spark, data_dir)
    first = run_incremental(spark, data_dir, log.limit(0), root)
    run_incremental(spark, data_dir, log, root)
    return spark.read.parquet(first), read_current(spark, root)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed buffer table after the log's changes: the tables as given are refreshed
    in full, then only the buffers that the changes reach."""
    return _two_runs(spark, data_dir, new_folder(spark, "incremental"))[1]


def buffer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the map database needs to follow the refresh after the log's changes:
    ``(objectid, change, changed_columns)`` per buffer that was added, altered or removed.

    The feed itself, with the new row of each buffer, is published beside the table.
    """
    root = new_folder(spark, "change-feed")
    old, new = _two_runs(spark, data_dir, f"{root}/buffers")
    publish(table_diff(old, new, "objectid"), f"{root}/feed", unique_key="objectid")
    return read_current(spark, f"{root}/feed").select("objectid", "change", "changed_columns")
