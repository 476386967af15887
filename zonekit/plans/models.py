"""Worst structural grade of pipes, learned from inspections.

Each dated inspection with a rating is matched to the pipe it names (by asset
id, within its network); the pipe's material, maintainer, diameter, install
year and length, and its age at inspection, predict the rating's first
character (the worst structural grade, 0 to 5).  Training and scoring are
Spark ML pipelines, so both run distributed.  Sanitary pipes that were never
inspected are scored at ``as_of`` and counted per buffer, to point planners at
buffers likely to hold bad pipes nobody has looked at.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SANITARY, STORM, RefreshConfig
from ..functions.geometry import line_length
from ..functions.text import blank_label
from ..sources.tables import Sources
from .refresh import ZoneRefresh

CATEGORICAL = ["network", "material_key", "maintainer_key"]
NUMERIC = ["diameter_in", "install_year", "length_ft", "age_years"]
BAD_GRADE = 4


def pipes(src: Sources) -> DataFrame:
    """One row per pipe (copies collapsed) of both networks, with model inputs."""
    out = None
    for network, layer in ((SANITARY, "sani_lines"), (STORM, "storm_lines")):
        df = src[layer].dropDuplicates(["facility_id"]).select(
            F.lit(network).alias("network"),
            "facility_id",
            blank_label(F.upper(F.trim("material")), "NONE").alias("material_key"),
            blank_label(F.upper(F.trim("maintainer")), "NONE").alias("maintainer_key"),
            F.col("diameter_in").cast("double").alias("diameter_in"),
            F.col("install_year").cast("double").alias("install_year"),
            line_length(F.col("shape")).alias("length_ft"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def training_rows(src: Sources) -> DataFrame:
    """Inspections with a grade, joined to their pipe, with the age at inspection."""
    tv = src["tv_inspections"].where(
        F.col("rating").isNotNull() & F.col("asset_id").isNotNull() & F.col("inspection_date").isNotNull()
    )
    grade = F.substring("rating", 1, 1)
    tv = tv.where(grade.rlike("^[0-9]$")).select(
        "inspection_id",
        F.rtrim("network").alias("network"),
        F.col("asset_id").alias("facility_id"),
        grade.cast("double").alias("label"),
        F.year("inspection_date").alias("_year"),
    )
    joined = tv.join(pipes(src), ["network", "facility_id"], "inner")
    return joined.withColumn("age_years", (F.col("_year") - F.col("install_year")).cast("double")).drop("_year")


def pipeline(seed: int = 7) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    hot = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL])
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=seed)
    return Pipeline(stages=[*idx, hot, imp, vec, forest])


def split(rows: DataFrame, held_out: float = 0.2):
    """A deterministic split by inspection id, stable across reruns and partitionings."""
    bucket = F.pmod(F.xxhash64("inspection_id"), F.lit(1000))
    cut = int(held_out * 1000)
    return rows.where(bucket >= cut), rows.where(bucket < cut)


def train(src: Sources) -> tuple[PipelineModel, DataFrame]:
    rows = training_rows(src)
    fit_rows, test_rows = split(rows)
    model = pipeline().fit(fit_rows)
    return model, test_rows


def held_out_accuracy(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """One row: accuracy on the held-out rows, and that of always guessing the
    most common grade there."""
    scored = model.transform(test_rows)
    per = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hit")
    )
    return per.agg(
        (F.sum("hit") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("majority_accuracy")
    )


def rating_grade_model(spark: SparkSession, data_dir: str, config: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Per buffer: never-inspected sanitary pipes meeting it, and how many of
    them the model grades ``BAD_GRADE`` or worse."""
    job = ZoneRefresh(spark, data_dir, config)
    src = job.src
    model, _ = train(src)
    inspected = src["tv_inspections"].where(F.col("asset_id").isNotNull()).select(
        F.rtrim("network").alias("network"), F.col("asset_id").alias("facility_id")
    ).distinct()
    year = float(config.as_of.year)
    candidates = (
        pipes(src)
        .where(F.col("network") == SANITARY)
        .join(inspected, ["network", "facility_id"], "left_anti")
        .withColumn("age_years", F.lit(year) - F.col("install_year"))
    )
    scored = model.transform(candidates).select(
        "facility_id", (F.col("prediction") >= F.lit(float(BAD_GRADE))).alias("likely_bad")
    )
    lines = src["sani_lines"].dropDuplicates(["facility_id"]).select("facility_id", "shape")
    pairs = job.index.pairs(lines).join(scored, "facility_id")
    per = pairs.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("uninspected_pipes"), F.count_if(F.col("likely_bad")).alias("likely_bad_pipes")
    )
    out = job.zones.select("objectid", "project_id").join(per, "objectid", "left")
    return out.select(
        "objectid",
        "project_id",
        F.coalesce("uninspected_pipes", F.lit(0)).cast("long").alias("uninspected_pipes"),
        F.coalesce("likely_bad_pipes", F.lit(0)).cast("long").alias("likely_bad_pipes"),
    )
