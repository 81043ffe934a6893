"""Distributed radius join of city points.

Every pair of points closer than a radius is found without comparing all
pairs.  Points are mapped to the unit sphere and the sphere's bounding cube
is cut into cells whose side is the chord of the radius (padded by one part
in a billion).  Two points within the radius are within one cell of each
other along every axis, so each point is compared only with the points of
its own and the 26 neighbouring cells: an equi-join on the cell followed by
the exact haversine test.  There is no special case at the poles or the
antimeridian, each pair is produced exactly once, and the work grows with
the number of true neighbours rather than with the square of the points.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.functions.geo import chord_for_distance, haversine_m, unit_vector

_NEIGHBOUR_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def with_distance(
    df: DataFrame,
    lng1: str,
    lat1: str,
    lng2: str,
    lat2: str,
    output_col: str = "distance_m",
) -> DataFrame:
    """Add the rounded great-circle distance in metres between two points of each row."""
    return df.withColumn(output_col, haversine_m(lng1, lat1, lng2, lat2))


def _with_cell(points: DataFrame, side: float) -> DataFrame:
    x, y, z = unit_vector("lng", "lat")
    return points.withColumns(
        {
            "cx": F.floor(x / side),
            "cy": F.floor(y / side),
            "cz": F.floor(z / side),
        }
    )


def radius_pairs(points: DataFrame, radius_m: float = 100_000) -> DataFrame:
    """All ordered pairs (center, city) of points closer than ``radius_m``, self-pairs included.

    ``points`` has city, lng and lat, none NULL.  Columns: center,
    center_lng, center_lat, city, city_lng, city_lat, distance_m.  The
    relation is symmetric.
    """
    side = chord_for_distance(radius_m) * (1 + 1e-9)
    cells = _with_cell(points.select("city", "lng", "lat"), side)
    offsets = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _NEIGHBOUR_OFFSETS]
    )
    centers = cells.select(
        F.col("city").alias("center"),
        F.col("lng").alias("center_lng"),
        F.col("lat").alias("center_lat"),
        "cx",
        "cy",
        "cz",
    )
    probes = cells.select(
        F.col("city"),
        F.col("lng").alias("city_lng"),
        F.col("lat").alias("city_lat"),
        F.inline(
            F.transform(
                offsets,
                lambda o: F.struct(
                    (F.col("cx") + o["dx"]).alias("cx"),
                    (F.col("cy") + o["dy"]).alias("cy"),
                    (F.col("cz") + o["dz"]).alias("cz"),
                ),
            )
        ),
    )
    joined = centers.join(probes, ["cx", "cy", "cz"])
    return (
        with_distance(joined, "center_lng", "center_lat", "city_lng", "city_lat")
        .filter(F.col("distance_m") < radius_m)
        .select("center", "center_lng", "center_lat", "city", "city_lng", "city_lat", "distance_m")
    )


def group_sizes(pairs: DataFrame) -> DataFrame:
    """Members per centre name, the centre itself included."""
    return pairs.groupBy("center").agg(F.count(F.lit(1)).alias("members"))


def city_groups(pairs: DataFrame) -> DataFrame:
    """(center, city) pairs whose centre has another city nearby; isolated cities drop.

    Groups overlap and are not transitive: a city is in the group of every
    city within the radius.
    """
    crowded = group_sizes(pairs).filter(F.col("members") > 1).select("center")
    return pairs.join(crowded, "center", "left_semi").select("center", "city")
