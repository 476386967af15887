"""Reading source tables with their declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a data
folder, or a table behind JDBC.  Reads check the stored column types against
the declared schema from footer metadata alone (no data is scanned), then read
with the declared schema so that column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored column is missing or has a type other than the declared one."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _plain(dt: T.DataType) -> str:
    # simpleString carries names and types but not nullability, which Parquet
    # writers set inconsistently.
    return dt.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif _plain(stored[f.name]) != _plain(f.dataType):
            problems.append(
                f"{f.name}: stored {_plain(stored[f.name])}, declared {_plain(f.dataType)}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on any type mismatch."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known source tables from ``data_dir`` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name])


def read_remote(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table from another database over JDBC, in parallel when a numeric
    partition column and its bounds are given, and check it against ``schema``.

    Only the declared columns are selected, in declared order; a column whose
    JDBC type maps to another Spark type fails the read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    lowered = {c.lower(): c for c in df.columns}
    df = df.select([df[lowered.get(f.name.lower(), f.name)].alias(f.name) for f in schema.fields])
    check_schema(df.schema, schema, f"{url} {table}")
    return df


class Sources:
    """The source tables of one refresh, read lazily from one data folder.

    ``tables`` supplies some tables as DataFrames instead (checked against
    their declared schemas), e.g. a subset of the buffers to refresh.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}
        for name, df in (tables or {}).items():
            check_schema(df.schema, SCHEMAS[name], name)
            self._cache[name] = df.select(*SCHEMAS[name].fieldNames())

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
