"""A keyed result table that streaming micro-batches upsert into.

Each micro-batch writes only its own rows and commits them under the batch id; reading
takes each key's newest row.  After ``MOST_CHANGES`` batches the table is written whole
again, so that reads stay short.  A replayed batch (after a stop, Structured Streaming
re-runs the last uncommitted batch with the same id) finds its id already committed and
does nothing, or finds it missing and writes it again, so counts are never applied
twice.  A version being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..sources.publish import commit_markers, publish

#: Batches that a reader merges before the table is written whole.
MOST_CHANGES = 20
_WHOLE, _CHANGES = "whole", "changes"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], most_changes: int = MOST_CHANGES):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.most_changes = most_changes

    def last_batch(self) -> int | None:
        markers = commit_markers(self.spark, self.root)
        if markers is None:
            return None
        top = markers.agg(F.max("seq")).first()[0]
        return None if top is None else int(top)

    def _parts(self) -> list[Row]:
        """The last whole version, if any, and the changes since."""
        markers = commit_markers(self.spark, self.root)
        if markers is None:
            return []
        whole = markers.where(F.col("note") == _WHOLE).orderBy(F.desc("seq"), "version").limit(1).collect()
        since = whole[0]["seq"] if whole else -1
        return whole + markers.where((F.col("note") == _CHANGES) & (F.col("seq") > since)).collect()

    def _merged(self) -> DataFrame | None:
        """The newest row of each key, with the batch that wrote it."""
        parts = self._parts()
        if not parts:
            return None
        rows = self.spark.read.parquet(*[p["version"] for p in parts])
        if len(parts) == 1:
            return rows
        newest = F.max_by(F.struct(*rows.columns), "_batch").alias("_row")
        return rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(newest).select("_row.*")

    def read(self) -> DataFrame | None:
        rows = self._merged()
        return None if rows is None else rows.drop("_batch")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows of ``changed``'s keys, which are unique in it."""
        last = self.last_batch()
        if last is not None and last >= batch_id:
            return
        rows = changed.withColumn("_batch", F.lit(batch_id).cast("long"))
        publish(rows, self.root, seq=batch_id, note=_CHANGES)
        if len(self._parts()) > self.most_changes:
            publish(self._merged(), self.root, seq=batch_id, note=_WHOLE)
