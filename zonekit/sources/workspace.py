"""Where jobs write intermediate and published tables.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of any one machine.  Only a session on one machine may leave it unset;
a fresh local folder is then made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises ``RuntimeError`` when a cluster session names none: each executor
    would write to its own disk and later reads would miss rows.
    """
    current = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError(f"set {_KEY} to a folder that all executors share (master: {master})")
        current = tempfile.mkdtemp(prefix="zonekit-")
        spark.conf.set(_KEY, current)
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path under the shared folder that no earlier run used."""
    return f"{shared_dir(spark)}/zonekit/{purpose}/{uuid.uuid4().hex}"


def written(df, purpose: str):
    """``df`` written once to the shared folder and read back: later uses read
    the files, and a lost executor's share is read again instead of recomputed."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
