"""Per-buffer and per-project views built on the buffers' spatial index: the
raw pair tables behind the refresh, per-buffer (unpooled) counts, and the
planning reports that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import SANITARY, RefreshConfig
from ..functions.text import trimmed
from ..functions.timeutil import cutoff
from ..operators.spatial_join import SpatialIndex
from ..sources.schemas import ASSET_LAYERS
from . import staging, summaries
from .refresh import ZoneRefresh


def _job(spark: SparkSession, data_dir: str) -> ZoneRefresh:
    return ZoneRefresh(spark, data_dir, RefreshConfig())


def _zone_left_join(job: ZoneRefresh, layer: DataFrame) -> DataFrame:
    return job.index.left_join(job.zones.select("objectid", "project_id", "shape"), layer, "objectid")


# ---- spatial left joins --------------------------------------------------
def zone_structure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buffer and sanitary structure that intersect; buffers meeting none once."""
    job = _job(spark, data_dir)
    return _zone_left_join(job, job.src["sani_structures"].select("facility_id", "shape"))


def zone_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buffer and sanitary line that intersect; buffers meeting none once."""
    job = _job(spark, data_dir)
    return _zone_left_join(job, job.src["sani_lines"].select("facility_id", "shape"))


def zone_boundary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buffer and capital project boundary that intersect (edges meeting or
    containment either way); buffers meeting none once."""
    job = _job(spark, data_dir)
    return _zone_left_join(job, job.capital.select("project_ref", "shape"))


def zone_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buffer and recent work request that intersect; buffers meeting none once."""
    job = _job(spark, data_dir)
    requests = staging.staged_requests(job.src["work_requests"], job.cfg)
    return _zone_left_join(job, requests.select("request_id", "line_of_business", "shape"))


def zone_inspection_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buffer and inspection (both networks) that intersect, with the
    inspection's stale mark; buffers meeting none once."""
    job = _job(spark, data_dir)
    staged = staging.inspections(job.src["tv_inspections"], job.cfg)
    return _zone_left_join(job, staged.select("inspection_id", "network", "stale", "shape"))


# ---- per-buffer and per-project counts ------------------------------------
def _layer_counts(job: ZoneRefresh) -> DataFrame:
    """Per buffer, intersecting row counts of the four asset layers (0 when none)."""
    wide = job.zone_keys
    for layer in ASSET_LAYERS:
        counts = summaries.feature_count(job.index, job.src[layer]).select(
            "objectid", F.col("pairs").alias(layer)
        )
        wide = wide.join(counts, "objectid", "left")
    return wide.select(
        "objectid", "project_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ASSET_LAYERS]
    )


def zone_keyed_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset counts of each buffer's own shape, not pooled by project id."""
    return _layer_counts(_job(spark, data_dir))


def zone_feature_counts_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project id: buffer count and pooled asset counts of the four layers."""
    per_zone = _layer_counts(_job(spark, data_dir)).where(F.col("project_id").isNotNull())
    return per_zone.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("zones"), *[F.sum(c).cast("long").alias(c) for c in ASSET_LAYERS]
    )


def zones_without_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffers meeting no pipe or structure of either network (NULL and empty
    shapes included)."""
    job = _job(spark, data_dir)
    hit = None
    for layer in ASSET_LAYERS:
        ids = job.index.pairs(job.src[layer].select("shape")).select("objectid")
        hit = ids if hit is None else hit.unionByName(ids)
    return job.zones.select("objectid", "project_id", "project_type").join(
        hit.distinct(), "objectid", "left_anti"
    )


def capital_projects_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer, the ascending distinct capital project refs it meets."""
    job = _job(spark, data_dir)
    pairs = job.index.pairs(job.capital.select("project_ref", "shape"))
    refs = pairs.groupBy("objectid").agg(F.array_sort(F.collect_set("project_ref")).alias("refs"))
    j = job.zones.select("objectid").join(refs, "objectid", "left")
    refs_col = F.coalesce(F.col("refs"), F.array().cast("array<bigint>"))
    return j.select("objectid", refs_col.alias("refs"), F.size(refs_col).cast("long").alias("projects"))


def zone_length_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project id, maintainer and material: line pairs and whole length."""
    g = _job(spark, data_dir).attribute_groups("sani")
    return g.select(
        "project_id",
        F.col("maintainer_key").alias("raw_maintainer"),
        F.col("material_key").alias("raw_material"),
        "maintainer_label",
        "material_label",
        F.col("line_pairs").cast("long").alias("line_pairs"),
        F.col("length_ft").cast("double").alias("length_ft"),
    )


def maintainer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project id and maintainer label: summary rows carrying it and their pairs."""
    g = _job(spark, data_dir).attribute_groups("sani")
    return g.groupBy("project_id", "maintainer_label").agg(
        F.count(F.lit(1)).alias("summary_rows"), F.sum("line_pairs").cast("long").alias("line_pairs")
    )


def request_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project id and line of business: recent request pairs; an id meeting
    no request has one row with NULL category and 0."""
    job = _job(spark, data_dir)
    per = (
        job.request_groups.where(F.col("project_id").isNotNull())
        .groupBy("project_id", F.col("lob_key").alias("line_of_business"))
        .agg(F.sum("pairs").cast("long").alias("request_pairs"))
    )
    ids = job.zone_keys.where(F.col("project_id").isNotNull()).select("project_id").distinct()
    return ids.join(per, "project_id", "left").withColumn("request_pairs", F.coalesce("request_pairs", F.lit(0)))


def yearly_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer, year and line of business: dated requests inside it, all years."""
    job = _job(spark, data_dir)
    dated = staging.relabel_srid(
        job.src["work_requests"].where(F.col("request_date").isNotNull()), job.cfg.target_srid
    )
    pairs = job.index.pairs(
        dated.select(
            F.year("request_date").alias("year"), trimmed(F.col("line_of_business")).alias("line_of_business"), "shape"
        )
    )
    return pairs.groupBy("objectid", "year", "line_of_business").agg(F.count(F.lit(1)).alias("requests"))


def top_zones_by_recent_calls(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` buffers with the most recent requests inside them (ties by
    smaller objectid), ranked from 1; buffers with no call are never listed."""
    job = _job(spark, data_dir)
    per = job.request_groups.groupBy("objectid", "project_id").agg(F.sum("pairs").alias("calls"))
    ranked = per.orderBy(F.desc("calls"), F.asc("objectid")).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("calls"), F.asc("objectid"))).cast("int").alias("rank"),
        "objectid",
        "project_id",
        F.col("calls").cast("long").alias("calls"),
    )


def stale_count_by_project_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffers and stale sanitary inspection pairs per project type, and overall."""
    job = _job(spark, data_dir)
    stats = job.network_inspection_stats(SANITARY).select("objectid", "sani_stale")
    per_zone = job.zones.select("objectid", "project_type").join(stats, "objectid", "left")
    rolled = per_zone.rollup("project_type").agg(
        F.count(F.lit(1)).alias("buffers"),
        F.coalesce(F.sum("sani_stale"), F.lit(0)).cast("long").alias("stale_pairs"),
        F.grouping("project_type").alias("_g"),
    )
    return rolled.select("project_type", (F.col("_g") == 1).alias("is_total"), "buffers", "stale_pairs")


def rating_counts_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer and worst structural grade (first character of the rating):
    intersecting sanitary inspections."""
    job = _job(spark, data_dir)
    staged = staging.sanitary_inspections(job.src["tv_inspections"], job.cfg)
    pairs = job.index.pairs(staged.select(F.substring("rating", 1, 1).alias("grade"), "shape"))
    return pairs.groupBy("objectid", "grade").agg(F.count(F.lit(1)).alias("inspections"))


def latest_inspection_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer, the latest dated intersecting sanitary inspection and its
    rating (the greatest rating on that date, NULL ratings last)."""
    job = _job(spark, data_dir)
    staged = staging.sanitary_inspections(job.src["tv_inspections"], job.cfg)
    pairs = job.index.pairs(staged.where(F.col("inspection_date").isNotNull()).select("inspection_date", "rating", "shape"))
    # Structs compare field by field and a NULL field sorts lowest, so the
    # maximum is the latest date and, on that date, the greatest rating.
    latest = pairs.groupBy("objectid").agg(F.max(F.struct("inspection_date", "rating")).alias("_top"))
    out = job.zones.select("objectid").join(latest, "objectid", "left")
    return out.select(
        "objectid", F.col("_top.inspection_date").alias("last_date"), F.col("_top.rating").alias("last_rating")
    )


def inspection_coverage_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer: distinct intersecting sanitary pipes, and how many of them
    have a sanitary inspection dated on or after the cutoff."""
    job = _job(spark, data_dir)
    limit = cutoff(job.cfg.as_of, job.cfg.inspection_years)
    covered_ids = (
        job.src["tv_inspections"]
        .where((F.rtrim("network") == SANITARY) & (F.col("inspection_date") >= limit) & F.col("asset_id").isNotNull())
        .select(F.col("asset_id").alias("facility_id"))
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    pipes = job.index.pairs(job.src["sani_lines"].select("facility_id", "shape")).select("objectid", "facility_id").distinct()
    marked = pipes.join(covered_ids, "facility_id", "left")
    per = marked.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("pipes"), F.count_if(F.coalesce(F.col("_covered"), F.lit(False))).alias("covered")
    )
    j = job.zones.select("objectid").join(per, "objectid", "left")
    return j.select(
        "objectid",
        F.coalesce(F.col("pipes"), F.lit(0)).cast("long").alias("pipes"),
        F.coalesce(F.col("covered"), F.lit(0)).cast("long").alias("covered"),
    )


def overlapping_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of intersecting buffers whose project ids differ (or
    either is NULL), with both project types."""
    job = _job(spark, data_dir)
    z = job.zones
    index = SpatialIndex.build(
        z.select(F.col("objectid").alias("objectid_a"), F.col("project_id").alias("pid_a"), F.col("project_type").alias("type_a"), "shape"),
        job.cfg.grid,
    )
    right = z.select(
        F.col("objectid").alias("objectid_b"), F.col("project_id").alias("pid_b"), F.col("project_type").alias("type_b"), "shape"
    )
    pairs = index.pairs(right, only=F.col("objectid_a") < F.col("objectid_b"))
    keep = (
        F.col("pid_a").isNull() | F.col("pid_b").isNull() | (F.col("pid_a") != F.col("pid_b"))
    )
    return pairs.where(keep).select("objectid_a", "objectid_b", "type_a", "type_b")
