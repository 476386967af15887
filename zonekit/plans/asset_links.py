"""Tracing work requests to the structures that they are probably about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SANITARY, STORM, TARGET_SRID
from ..operators.nearest import nearest_points, vertices
from ..sources.tables import read_table

STRUCTURES = ((SANITARY, "sani_structures"), (STORM, "storm_structures"))


def nearest_request_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest structure of each work request that names no asset:
    ``(request_id, facility_id, network, distance_ft)``.

    A sanitary request looks among sanitary structures, a storm request among storm
    structures, any other among both.  Equally near structures (to 0.001 ft) are taken by
    id, then sanitary first.  All three columns are NULL if the request has no usable
    shape or nothing to find.
    """
    requests = read_table(spark, data_dir, "work_requests").where("asset_id is null").dropDuplicates(["request_id"])
    line = F.rtrim("line_of_business")
    networks = F.when(line.isin(SANITARY, STORM), F.array(line)).otherwise(F.array(F.lit(SANITARY), F.lit(STORM)))
    asked = vertices(requests, "shape", F.col("request_id").alias("query"), networks.alias("kinds"))
    points = None
    for network, table in STRUCTURES:
        layer = read_table(spark, data_dir, table).where(F.col("shape.srid") == TARGET_SRID)
        found = vertices(layer, "shape", F.lit(network).alias("kind"), "facility_id", F.lit(network).alias("network"))
        points = found if points is None else points.unionByName(found)
    nearest = nearest_points(
        asked.select("query", F.explode("kinds").alias("kind"), "x", "y"), points, ["facility_id", "network"]
    )
    return (
        requests.select("request_id")
        .join(nearest.withColumnRenamed("query", "request_id"), "request_id", "left")
        .select("request_id", "facility_id", "network", F.col("distance").alias("distance_ft"))
    )
