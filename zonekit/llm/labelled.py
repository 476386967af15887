"""Labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def held_out(id_col: str, folds: int, fold_out: int) -> Column:
    return F.coalesce(fold(id_col, folds) == fold_out, F.lit(False))


def sampled_ids(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``labels(id, ...)``, the same ones on every run."""
    return labels.where("id is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most)
