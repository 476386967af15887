"""The difference between two versions of a table, and its application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns, row)`` for each row that is not the same in both tables.

    ``key`` is unique in each.  Values differ also in case, trailing spaces or in any
    field of a nested value; NULL equals NULL alone.  ``changed_columns`` names an
    update's columns in ascending order.  ``row`` is the new row, NULL for a deletion.
    """
    columns = [c for c in sorted(new.columns) if c != key]
    side = lambda df, name: df.select(key, F.struct(*new.columns).alias(name))
    both = side(old, "old").join(side(new, "row"), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in columns]
    changed = F.array_compact(F.array(*differs))
    change = F.when(F.col("old").isNull(), INSERT).when(F.col("row").isNull(), DELETE).otherwise(UPDATE)
    none = F.array().cast("array<string>")
    return (
        both.select(key, change.alias("change"), changed.alias("changed"), "row")
        .where((F.col("change") != UPDATE) | (F.size("changed") > 0))
        .select(key, "change", F.when(F.col("change") == UPDATE, F.col("changed")).otherwise(none).alias("changed_columns"), "row")
    )


def with_diff(old: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """``old`` after the changes that :func:`table_diff` found."""
    kept = old.join(diff.select(key), key, "left_anti")
    return kept.unionByName(diff.where(F.col("change") != DELETE).select("row.*"))
