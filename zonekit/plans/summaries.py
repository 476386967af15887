"""Per-buffer summaries of one layer, each from a single spatial join.

Every function joins the buffers' spatial index with one staged layer and
reduces the pairs in one aggregate, computing at once every figure the
refresh needs from that layer.  The aggregates are algebraic (count, sum,
max), so Spark combines them map-side: a buffer with a very large number of
pairs (a hot spot) is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FORCE_MAIN, HIGH_PRIORITY, LOW_PRIORITY, PUMP_STATION, SANITARY, STORM
from ..functions.geometry import line_length
from ..functions.text import text_equals, trimmed
from ..operators.spatial_join import SpatialIndex

ZONE_KEYS = ["objectid", "project_id"]


def inspection_stats(index: SpatialIndex, staged: DataFrame) -> DataFrame:
    """Per buffer: pair count, greatest rating, stale pairs and observation sums,
    for each network.  ``staged`` comes from ``staging.inspections``."""
    pairs = index.pairs(
        staged.select(
            "network", "rating", "stale", "infiltration_count", "structural_count", "shape"
        )
    )
    san = text_equals(F.col("network"), SANITARY)
    storm = text_equals(F.col("network"), STORM)
    return pairs.groupBy(*ZONE_KEYS).agg(
        F.count_if(san).alias("sani_pairs"),
        F.max(F.when(san, F.col("rating"))).alias("sani_max"),
        F.count_if(san & F.col("stale")).alias("sani_stale"),
        F.sum(F.when(san, F.col("infiltration_count"))).alias("sani_ii"),
        F.sum(F.when(san, F.col("structural_count"))).alias("sani_defect"),
        F.count_if(storm).alias("storm_pairs"),
        F.max(F.when(storm, F.col("rating"))).alias("storm_max"),
        F.count_if(storm & F.col("stale")).alias("storm_stale"),
    )


def line_groups(index: SpatialIndex, lines: DataFrame) -> DataFrame:
    """Per buffer, maintainer and material (trailing spaces removed, case kept,
    NULL its own value): pair count, whole length of the lines and force-main
    pairs."""
    has_type = "line_type" in lines.columns
    right = lines.select(
        trimmed(F.col("maintainer")).alias("maintainer_key"),
        trimmed(F.col("material")).alias("material_key"),
        (text_equals(F.col("line_type"), FORCE_MAIN) if has_type else F.lit(False)).alias("is_force_main"),
        line_length(F.col("shape")).alias("length_ft"),
        "shape",
    )
    pairs = index.pairs(right)
    return pairs.groupBy(*ZONE_KEYS, "maintainer_key", "material_key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("length_ft").alias("length_ft"),
        F.count_if(F.col("is_force_main")).alias("force_main_pairs"),
    )


def line_stats(groups: DataFrame) -> DataFrame:
    """Per buffer totals of ``line_groups``."""
    return groups.groupBy(*ZONE_KEYS).agg(
        F.sum("pairs").alias("pairs"), F.sum("force_main_pairs").alias("force_main_pairs")
    )


def point_stats(index: SpatialIndex, points: DataFrame) -> DataFrame:
    """Per buffer: intersecting feature count and pump-station count."""
    has_type = "structure_type" in points.columns
    right = points.select(
        (text_equals(F.col("structure_type"), PUMP_STATION) if has_type else F.lit(False)).alias(
            "is_pump"
        ),
        "shape",
    )
    return (
        index.pairs(right)
        .groupBy(*ZONE_KEYS)
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("is_pump")).alias("pump_pairs"))
    )


def feature_count(index: SpatialIndex, layer: DataFrame) -> DataFrame:
    """Per buffer: number of intersecting rows of ``layer``."""
    return index.pairs(layer.select("shape")).groupBy(*ZONE_KEYS).agg(F.count(F.lit(1)).alias("pairs"))


def request_groups(index: SpatialIndex, staged: DataFrame) -> DataFrame:
    """Per buffer and line of business (trailing spaces removed, case kept,
    NULL its own value): pair count."""
    right = staged.select(trimmed(F.col("line_of_business")).alias("lob_key"), "shape")
    return index.pairs(right).groupBy(*ZONE_KEYS, "lob_key").agg(F.count(F.lit(1)).alias("pairs"))


def priority_stats(index: SpatialIndex, staged: DataFrame) -> DataFrame:
    """Per buffer: pairs with priority 'HIGH' and with 'LOW'."""
    right = staged.select(
        text_equals(F.col("priority"), HIGH_PRIORITY).alias("is_hi"),
        text_equals(F.col("priority"), LOW_PRIORITY).alias("is_lo"),
        "shape",
    )
    return (
        index.pairs(right)
        .groupBy(*ZONE_KEYS)
        .agg(F.count_if(F.col("is_hi")).alias("hi"), F.count_if(F.col("is_lo")).alias("lo"))
    )


# ---- all layers in one join ------------------------------------------------
# Columns every staged layer is projected onto before the union, beside its id; a layer
# fills the ones it has and leaves the rest NULL.
UNIFIED_COLUMNS = {
    "layer": "string",
    "k1": "string",
    "k2": "string",
    "rating": "string",
    "stale": "boolean",
    "ii": "bigint",
    "defect": "bigint",
    "length_ft": "double",
    "flag": "boolean",
    "hi": "boolean",
    "lo": "boolean",
}


def unified_layer(df: DataFrame, layer: str, key: str, **cols) -> DataFrame:
    """``df`` projected onto ``UNIFIED_COLUMNS`` plus its shape, tagged ``layer``; ``key``
    is its id column, kept as ``feature``."""
    out = [F.lit(layer).alias("layer"), F.col(key).alias("feature")]
    for name, typ in UNIFIED_COLUMNS.items():
        if name == "layer":
            continue
        out.append((cols[name] if name in cols else F.lit(None)).cast(typ).alias(name))
    return df.select(*out, "shape")


def unified_pairs(index: SpatialIndex, layers: list[DataFrame]) -> DataFrame:
    """One spatial join of the buffers against the union of all staged layers."""
    right = layers[0]
    for df in layers[1:]:
        right = right.unionByName(df)
    return index.pairs(right)


def unified_stats(pairs: DataFrame) -> DataFrame:
    """:func:`unified_pairs` reduced in one aggregate per buffer, layer and layer keys
    (maintainer and material for lines, line of business for requests).  The result is
    buffer-sized whatever the size of the layers."""
    return pairs.groupBy(*ZONE_KEYS, "layer", "k1", "k2").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.max("rating").alias("max_rating"),
        F.count_if(F.col("stale")).alias("stale"),
        F.sum("ii").alias("ii"),
        F.sum("defect").alias("defect"),
        F.sum("length_ft").alias("length_ft"),
        F.count_if(F.col("flag")).alias("flagged"),
        F.count_if(F.col("hi")).alias("hi"),
        F.count_if(F.col("lo")).alias("lo"),
    )
