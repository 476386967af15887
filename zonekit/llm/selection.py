"""Picking the rows of a large table by a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that every executor may hold: 32 MB as longs.
BROADCAST_IDS = 4_000_000


def with_ids(table: DataFrame, ids: DataFrame, how: str = "left_semi", key: str = "id") -> DataFrame:
    """``table`` joined with ``ids`` on ``key``.

    ``ids`` is counted first, so it should be cheap to read.  A short list goes to
    every executor and the table stays where it is; a longer one is joined by a
    shuffle of both.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return table.join(ids, key, how)
