"""Source tables brought up to date by a log of changes.

The log names a table and holds the changed row.  An id's last change stands for all
rows with that id: they give way to it, or vanish if it is a deletion.  The id is a
table's first column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import CHANGE_LOG, SCHEMAS
from .tables import Sources, read_declared, table_path
from .workspace import written


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "source_changes"), CHANGE_LOG)


def last_changes(log: DataFrame, table: str) -> DataFrame:
    """The last change of each id of ``table``: its columns and ``deleted``."""
    columns = SCHEMAS[table].fieldNames()
    last = F.max_by(F.struct("deleted", *columns[1:]), "change_id").alias("last")
    own = log.where(F.col("source") == table)
    return own.groupBy(columns[0]).agg(last).select(columns[0], "last.*").select(*columns, "deleted")


class ChangedSources:
    """The source tables under ``data_dir`` as they are after the changes of ``log``."""

    def __init__(self, spark: SparkSession, data_dir: str, log: DataFrame):
        self.log = log
        self._before = Sources(spark, data_dir)
        self._last: dict[str, DataFrame] = {}

    def last(self, table: str) -> DataFrame:
        """What :func:`last_changes` finds, worked out once."""
        if table not in self._last:
            self._last[table] = written(last_changes(self.log, table), f"changes/{table}")
        return self._last[table]

    def __getitem__(self, table: str) -> DataFrame:
        last, before = self.last(table), self._before[table]
        key = before.columns[0]
        return before.join(last.select(key), key, "left_anti").unionByName(last.where("not deleted").drop("deleted"))

    def tables(self) -> dict[str, DataFrame]:
        return {table: self[table] for table in SCHEMAS}
