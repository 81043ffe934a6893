"""Dense regions of places, found by distance alone.

A point with enough others around it is a core point, and core points close to
each other belong to one region, however far it stretches.  The number of
regions follows from the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightflow.operators.spatial import radius_pairs
from freightflow.session import materialize

POINT = ["city", "lng", "lat"]


def _regions(links: DataFrame) -> DataFrame:
    """``point`` and ``region``, the smallest point that a chain of ``links`` (a, b) leads to.

    Links go both ways, and every point is linked to itself.  In each round a
    point takes the smallest region among its neighbours, and then the region
    of that region, so long chains close in few rounds.
    """
    regions = links.select(F.col("a").alias("point"), F.col("a").alias("region")).distinct()
    while True:
        nearby = (
            links.join(regions.withColumnRenamed("point", "b"), "b")
            .groupBy(F.col("a").alias("point"))
            .agg(F.min("region").alias("nearby"))
        )
        further = nearby.select(F.col("point").alias("nearby"), F.col("nearby").alias("further"))
        step = materialize(
            nearby.join(further, "nearby")
            .join(regions, "point")
            .select("point", F.least("nearby", "further").alias("region"), F.col("region").alias("before"))
        )
        regions = step.select("point", "region")
        if step.where("region <> before").isEmpty():
            return regions


def density_clusters(points: DataFrame, radius_m: float = 100_000, min_points: int = 8) -> DataFrame:
    """Cluster located points by density: city, lng, lat, cluster and is_core.

    A core point has at least ``min_points`` points nearer than ``radius_m``,
    itself included.  Core points linked by a chain of such neighbours share a
    cluster.  Any other point joins its nearest core neighbour, ties going to
    the first by city, lng and lat, or cluster -1 if it has none.  Clusters
    are numbered from 0 by their first core point in that order.
    """
    # Places are reference data, a few thousand rows whatever the traffic: one task numbers them.
    numbered = materialize(
        points.select(*POINT).distinct().withColumn("point", F.row_number().over(Window.orderBy(*POINT)))
    )

    def ends(city: str, lng: str, lat: str, name: str) -> DataFrame:
        return numbered.select(
            F.col("city").alias(city), F.col("lng").alias(lng), F.col("lat").alias(lat), F.col("point").alias(name)
        )

    pairs = materialize(
        radius_pairs(numbered, radius_m)
        .join(ends("center", "center_lng", "center_lat", "a"), ["center", "center_lng", "center_lat"])
        .join(ends("city", "city_lng", "city_lat", "b"), ["city", "city_lng", "city_lat"])
        .select("a", "b", "distance_m")
    )
    core = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points).select("b")
    to_core = materialize(pairs.join(core, "b", "left_semi"))
    regions = _regions(to_core.join(core.withColumnRenamed("b", "a"), "a", "left_semi").select("a", "b"))
    order = Window.orderBy("region")
    clusters = regions.select("point", (F.dense_rank().over(order) - 1).alias("cluster"))
    # Core points keep their own cluster, also if another lies at the same place.
    nearest = to_core.groupBy(F.col("a").alias("point")).agg(F.min(F.struct("distance_m", "b"))["b"].alias("nearest"))
    own = clusters.select("point", F.col("cluster").alias("own"))
    joined = nearest.join(clusters.withColumnRenamed("point", "nearest"), "nearest").select("point", "cluster")
    return (
        numbered.join(own, "point", "left")
        .join(joined, "point", "left")
        .select(*POINT, F.coalesce("own", "cluster", F.lit(-1)).alias("cluster"), F.col("own").isNotNull().alias("is_core"))
    )
