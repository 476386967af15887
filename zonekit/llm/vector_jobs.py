"""Jobs over a table of vectors, ``embeddings.parquet`` (vec_id, embedding, label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .pivot_index import nearest_vectors
from .whitening import whitened

#: Every twentieth vector is searched for.
QUERY_STEP, NEIGHBOURS = 20, 20


def vectors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth one."""
    vectors = vectors_of(spark, data_dir)
    return nearest_vectors(vectors, vectors.where(f"vec_id % {QUERY_STEP} = 0"), NEIGHBOURS)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four main directions of all."""
    # Up to some ten million rows the squares fit a long; beyond, the cast fails loudly.
    return whitened(vectors_of(spark, data_dir)).withColumn("deviation", F.col("deviation").cast("long"))
