"""Keyed updates of an immutable table: compute the new table, never edit rows
in place.

``update_from`` is the DataFrame form of ``UPDATE target SET ... FROM source
WHERE target.key = source.key``: one left join against a source with one row
per key, and a match marker so that a matched NULL overwrites the old value
while unmatched rows keep theirs.  Rows are never added or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "_matched"


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: list[str] | str,
    assign: dict[str, str],
    where: Column | None = None,
) -> DataFrame:
    """Overwrite ``assign`` columns (target name -> source name) on target rows
    whose ``on`` keys equal a source row's; ``where`` limits which target rows
    may match.  ``source`` must hold at most one row per key.  NULL keys never
    match.  Target column order is kept."""
    keys = [on] if isinstance(on, str) else list(on)
    src = source.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[F.col(s).alias(f"_new_{t}") for t, s in assign.items()],
        F.lit(True).alias(_MATCHED),
    )
    if where is not None:
        scoped = target.select(
            "*", *[F.when(where, F.col(k)).alias(f"_scope_{k}") for k in keys]
        )
        cond = [scoped[f"_scope_{k}"] == src[f"_k_{k}"] for k in keys]
        joined = scoped.join(src, cond, "left")
    else:
        cond = [target[k] == src[f"_k_{k}"] for k in keys]
        joined = target.join(src, cond, "left")
    matched = F.coalesce(F.col(_MATCHED), F.lit(False))
    out = []
    for c in target.columns:
        if c in assign:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)


def set_where(target: DataFrame, assign: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Overwrite columns with expressions on the rows passing ``where`` (all rows
    when it is None), keeping column order."""
    out = []
    for c in target.columns:
        if c in assign:
            new = assign[c]
            out.append((new if where is None else F.when(where, new).otherwise(F.col(c))).alias(c))
        else:
            out.append(F.col(c))
    return target.select(*out)
