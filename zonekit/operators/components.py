"""Connected components of a graph held as node and edge DataFrames.

Each round contracts the graph twice.  The first step links every larger
neighbour of a node to the smallest id around it; the second links a node and
its smaller neighbours to the smallest of them.  Both keep components whole, and
the edges collapse into stars around each component's smallest id in a number of
rounds that grows with the logarithm of the longest chain.

The smallest id around a node is a combinable ``min`` aggregate and the links
are made by a plain join, so a node with a large share of all edges is reduced
in every task and its join partition can be split.  Each round's edges are
written to the shared folder: a lost executor's work is read again, not
recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import new_folder


def _smallest_around(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges ``(u, v)`` with ``u > v``; keeps that order."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    outer = _smallest_around(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    # u itself and each of its smaller neighbours move to the smallest one.
    near = _smallest_around(outer.distinct())
    moved = near.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return moved.where("u > v").distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    spark = edges.sparkSession
    path = new_folder(spark, "components")
    edges.write.parquet(path)
    kept = spark.read.schema(edges.schema).parquet(path)
    mark = kept.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
    ).first()
    return kept, tuple(mark)


def component_links(edges: DataFrame) -> DataFrame:
    """Undirected ``edges(src, dst)`` to ``(id, component)`` for every id that is
    not the smallest of its component.  NULL ends and loops link nothing."""
    stars, mark = _written(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    )
    while mark[0]:
        stars, new = _written(_contract(stars))
        if new == mark:
            break
        mark = new
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``,
    where ``component`` is the smallest id in the node's component."""
    return (
        nodes.select("id")
        .join(component_links(edges), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
