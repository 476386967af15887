"""Text comparisons with the rules of the source database: trailing spaces are
ignored, case is respected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(col: Column) -> Column:
    """The value without trailing spaces; NULL stays NULL."""
    return F.rtrim(col)


def text_equals(col: Column, value: str) -> Column:
    """``col = value`` ignoring trailing spaces and respecting case; NULL is not equal."""
    return F.rtrim(col) == F.lit(value.rstrip(" "))


def blank_label(col: Column, label: str) -> Column:
    """The value without trailing spaces, or ``label`` when it is NULL or blank."""
    t = F.rtrim(col)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(label)).otherwise(t)


def folded(col: Column) -> Column:
    """Lower case with runs of spaces collapsed and the ends trimmed, for
    spotting values that differ from a known one only in case or spacing."""
    return F.lower(F.trim(F.regexp_replace(col, " +", " ")))
