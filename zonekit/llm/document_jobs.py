"""Jobs over a document table and its labels.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source) and
``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text).
Labels and languages are learnt
from some folds of the documents only, so that the rest can show how good the
predictions are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..sources.workspace import written
from . import languages, quality, toxicity
from .benchmark_leaks import benchmark_leaks
from .labelled import held_out
from .mixture import mix_sources
from .near_duplicates import near_duplicates

QUALITY_FOLDS, QUALITY_FOLD_OUT, GOOD = 4, 2, 0.7
LANGUAGE_FOLDS, LANGUAGE_FOLD_OUT = 4, 2
TOXIC_FOLDS, TOXIC_FOLD_OUT, TOXIC = 5, 0, 0.5

BUDGET_SHARE = 0.5
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
#: Of documents in any other language or none.
OTHER_WEIGHT = 0.05
MIXTURE_SEED = 1


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text")


def _labels(spark: SparkSession, data_dir: str, name: str, folds: int, fold_out: int) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    learnt = labels.where(~held_out("doc_id", folds, fold_out))
    return learnt.select(F.col("doc_id").cast("long").alias("id"), F.col(name).alias("label"))


def _judged(scores: DataFrame, folds: int, fold_out: int, threshold: float) -> DataFrame:
    return scores.select(
        F.col("id").alias("doc_id"),
        held_out("id", folds, fold_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def score_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per document of ``docs``; ``predicted``
    is 1 for toxic ones.  The weights are learnt from the labelled ones of ``docs``;
    if there are none, ``score`` and ``predicted`` are NULL."""
    model = toxicity.fit(_texts(docs), _labels(spark, data_dir, "toxic", TOXIC_FOLDS, TOXIC_FOLD_OUT))
    return _judged(toxicity.score(_texts(docs), model), TOXIC_FOLDS, TOXIC_FOLD_OUT, TOXIC)


def score_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per document of ``docs``; ``predicted``
    is 1 for good ones.  If none of ``docs`` has a label to learn from, ``score`` and
    ``predicted`` are NULL."""
    measured = written(quality.measure(_texts(docs)), "statistics")
    scores = quality.fit_and_score(measured, _labels(spark, data_dir, "quality", QUALITY_FOLDS, QUALITY_FOLD_OUT))
    return _judged(scores, QUALITY_FOLDS, QUALITY_FOLD_OUT, GOOD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; 0 for all if there are no labels to learn from."""
    return score_toxicity(spark, _documents(spark, data_dir), data_dir).fillna(0, ["score", "predicted"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; 0 for all if there are no labels to learn from."""
    return score_quality(spark, _documents(spark, data_dir), data_dir).fillna(0, ["score", "predicted"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``(doc_id, held_out, lang_pred, score, accepted)``."""
    docs = _documents(spark, data_dir)
    texts = _texts(docs)
    out = held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_FOLD_OUT)
    models = languages.fit(docs.where(~out).select(F.col("doc_id").cast("long").alias("id"), "text", "lang"))
    return languages.identify(texts, models).select(
        F.col("id").alias("doc_id"),
        held_out("id", LANGUAGE_FOLDS, LANGUAGE_FOLD_OUT).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "accepted",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(_documents(spark, data_dir))


def find_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Benchmark passages in ``docs``."""
    return benchmark_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document that has any."""
    return find_leaks(spark, _documents(spark, data_dir), data_dir)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The training mixture of ``docs``: half of all tokens, shared out by domain,
    language and source.  A source's domain is its name without the last digit; a
    token is a word."""
    named = docs.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_replace("source", r"\d$", "").alias("domain"),
        F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("words"),
    )
    branches = named.select("domain", "lang").distinct().collect()
    weights = {(domain, lang): LANGUAGE_WEIGHTS.get(lang, OTHER_WEIGHT) for domain, lang in branches}
    return mix_sources(named, ["domain", "lang", "source"], "words", BUDGET_SHARE, weights, seed=MIXTURE_SEED)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mixture reads each document that it takes."""
    return mix_documents(_documents(spark, data_dir))
