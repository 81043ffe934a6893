"""The grid radius join equals a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from freightflow.functions.geo import haversine_m
from freightflow.operators.spatial import city_groups, group_sizes, radius_pairs

COLUMNS = ["center", "center_lng", "center_lat", "city", "city_lng", "city_lat", "distance_m"]


def _points(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((f"c{i}", rng.uniform(-180, 180), rng.uniform(-90, 90)))
    # Dense clusters, the antimeridian, the poles and a city with two points.
    for i in range(60):
        rows.append((f"d{i}", 116 + rng.uniform(-1.5, 1.5), 39 + rng.uniform(-1.5, 1.5)))
    rows += [
        ("east", 179.7, 10.0),
        ("west", -179.7, 10.0),
        ("n1", 0.0, 89.8),
        ("n2", 180.0, 89.8),
        ("s1", 45.0, -89.9),
        ("s2", -135.0, -89.9),
        ("twin", 10.0, 10.0),
        ("twin", 10.3, 10.0),
        ("edge", 0.0, 0.0),
    ]
    return spark.createDataFrame(rows, "city string, lng double, lat double")


def _brute_force(points, radius_m):
    a = points.select(
        F.col("city").alias("center"), F.col("lng").alias("center_lng"), F.col("lat").alias("center_lat")
    )
    b = points.select("city", F.col("lng").alias("city_lng"), F.col("lat").alias("city_lat"))
    return (
        a.crossJoin(b)
        .withColumn("distance_m", haversine_m("center_lng", "center_lat", "city_lng", "city_lat"))
        .filter(F.col("distance_m") < radius_m)
        .select(*COLUMNS)
    )


@pytest.mark.parametrize("radius_m", [100_000, 450_000, 1_000])
def test_grid_join_equals_brute_force(spark, radius_m):
    points = _points(spark)
    got = sorted(tuple(r) for r in radius_pairs(points, radius_m).collect())
    want = sorted(tuple(r) for r in _brute_force(points, radius_m).collect())
    assert got == want


def test_pairs_are_symmetric_and_reflexive(spark):
    points = _points(spark)
    pairs = {tuple(r) for r in radius_pairs(points).select(*COLUMNS[:6]).collect()}
    for c, clng, clat, m, mlng, mlat in pairs:
        assert (m, mlng, mlat, c, clng, clat) in pairs
    for r in points.collect():
        assert (r.city, r.lng, r.lat, r.city, r.lng, r.lat) in pairs


def test_antimeridian_and_poles_pair(spark):
    pairs = radius_pairs(_points(spark)).select("center", "city").collect()
    found = {(r.center, r.city) for r in pairs}
    assert ("east", "west") in found
    assert ("n1", "n2") in found
    assert ("s1", "s2") in found


def test_haversine_known_distance(spark):
    # One degree of latitude on a sphere of 6,378,137 m is 111,319.4908 m.
    row = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert row.d == pytest.approx(111319.4908, abs=1e-4)


def test_null_coordinates_give_null_distance(spark):
    row = (
        spark.range(1)
        .select(haversine_m(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d"))
        .first()
    )
    assert row.d is None


def test_isolated_cities_leave_the_groups(spark):
    points = spark.createDataFrame(
        [("a", 116.0, 40.0), ("b", 116.5, 40.0), ("far", 90.0, 30.0)], "city string, lng double, lat double"
    )
    pairs = radius_pairs(points)
    sizes = {r.center: r.members for r in group_sizes(pairs).collect()}
    assert sizes == {"a": 2, "b": 2, "far": 1}
    groups = sorted(tuple(r) for r in city_groups(pairs).collect())
    assert groups == [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")]
