"""From raw documents to a training mixture.

Each stage reads what the one before it has kept, as a written table, and returns
the documents that stay, with all their columns.  The last stage adds ``copies``:
how often training reads the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import document_jobs as jobs
from zonekit.llm.near_duplicates import near_duplicates
from zonekit.llm.selection import with_ids
from zonekit.sources.tables import table_path
from zonekit.sources.workspace import written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return with_ids(docs, written(rejected.select("doc_id").distinct(), "rejected"), "left_anti", "doc_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go; without labels all stay."""
    return _without(docs, jobs.score_toxicity(spark, docs, sf_dir).where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go; without labels all stay."""
    return _without(docs, jobs.score_quality(spark, docs, sf_dir).where("predicted = 0"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark go."""
    return _without(docs, jobs.find_leaks(spark, docs, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the training mixture takes, with how often it reads them."""
    taken = written(jobs.mix_documents(docs).select("doc_id", F.col("copies").alias("copies")).distinct(), "taken")
    return with_ids(docs.drop("copies"), taken, "inner", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
