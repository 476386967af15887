"""Top-1 per group as an aggregate.

``ROW_NUMBER() OVER (PARTITION BY key ORDER BY ...) = 1`` is computed here as
``min(struct(order..., value))``: an ordinary aggregate that Spark combines
map-side before the shuffle, so a group holding a large share of all rows is
reduced in every task instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_key(col: Column) -> Column:
    """A numeric sort key that orders ``col`` descending under ``min``; NULL last."""
    return F.coalesce(-col, F.lit(float("inf")))


def first_by(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` on the row that sorts first by ``order`` ascending
    (ties fall through to ``value`` itself, ascending)."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    return F.min(F.struct(*fields, value.alias("_v")))["_v"]


def top_value(
    df: DataFrame, keys: list[str], value: str, measure: Column, out: str, round_to: int | None = None
) -> DataFrame:
    """Per ``keys``, the ``value`` with the largest ``measure``; ties go to the
    smaller value.  ``round_to`` rounds the measure before comparing, so sums of
    floats that differ only by addition order tie."""
    m = F.round(measure, round_to) if round_to is not None else measure
    return df.groupBy(*keys).agg(first_by(F.col(value), desc_key(m.cast("double"))).alias(out))


def most_frequent(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per ``keys``, the ``value`` on the most rows; ties go to the smaller value."""
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return top_value(counted, keys, value, F.col("_n"), out)
