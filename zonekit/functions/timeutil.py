"""Look-back windows on timestamps without time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def shift_years(ts: Column, years: int) -> Column:
    """``ts`` moved by whole calendar years, keeping the time of day; 29 February
    clamps to the 28th in a common year."""
    return ts + F.make_ym_interval(F.lit(years), F.lit(0))


def cutoff(as_of: datetime, years_back: int) -> Column:
    """``as_of`` minus ``years_back`` years, folded to a constant by the optimizer."""
    return shift_years(ts_literal(as_of), -years_back)


def is_recent(ts: Column, limit: Column) -> Column:
    """Strictly after the cutoff; NULL dates are not recent, future dates are."""
    return ts > limit


def is_stale(ts: Column, limit: Column) -> Column:
    """Undated, or strictly before the cutoff; a date on the cutoff is not stale."""
    return F.coalesce(ts < limit, F.lit(True))
