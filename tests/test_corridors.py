"""Corridor pooling on a hand-checked case, and its laws on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightflow.operators.corridors import corridor_totals, expand_lanes, expansion_count, viable_corridors
from freightflow.operators.lanes import lane_totals, light_lanes
from freightflow.operators.spatial import city_groups, radius_pairs
from freightflow.plans import corridors, handoffs, lanes
from freightflow.plans.geocoding import flows
from freightflow.plans.tables import FreightTables
from tests.conftest import data_dir

# City names and coordinates are made up for the test: a and b lie 43 km
# apart, c and d 28 km apart, e is far from everything.
POINTS = [("a", 116.0, 40.0), ("b", 116.5, 40.0), ("c", 121.0, 31.0), ("d", 121.3, 31.0), ("e", 100.0, 25.0)]
LANES = [("a", "c", 10.0), ("b", "d", 5.0), ("a", "a", 3.0), ("c", "e", 7.0), ("b", "c", 400.0)]


def _case(spark):
    points = spark.createDataFrame(POINTS, "city string, lng double, lat double")
    lanes_df = spark.createDataFrame(LANES, "origin_city string, dest_city string, tons double")
    return light_lanes(lanes_df, threshold=100), city_groups(radius_pairs(points))


def test_hand_checked_corridors(spark):
    light, groups = _case(spark)
    got = {(r.origin_center, r.dest_center): r.tons for r in corridor_totals(light, groups).collect()}
    want = {
        ("a", "c"): 15.0,
        ("a", "d"): 15.0,
        ("b", "c"): 15.0,
        ("b", "d"): 15.0,
        ("a", "a"): 3.0,
        ("a", "b"): 3.0,
        ("b", "a"): 3.0,
        ("b", "b"): 3.0,
    }
    assert got == want
    # Each of the three light lanes reaches two origin and two destination groups.
    assert expand_lanes(light, groups).count() == 12
    viable = {(r.origin_center, r.dest_center) for r in viable_corridors(corridor_totals(light, groups), 14).collect()}
    assert viable == {("a", "c"), ("a", "d"), ("b", "c"), ("b", "d")}


def test_two_step_totals_equal_summed_expansion(spark):
    t = FreightTables(spark, data_dir("sf0.01"))
    job = corridors.CorridorJob(flows(t), t.station_dim())
    expanded = {
        (r.origin_center, r.dest_center): r.tons
        for r in job.expansion().groupBy("origin_center", "dest_center").agg(F.sum("tons").alias("tons")).collect()
    }
    pooled = {(r.origin_center, r.dest_center): r.tons for r in job.corridors().collect()}
    assert expanded.keys() == pooled.keys()
    for k, v in pooled.items():
        assert abs(v - expanded[k]) <= 1e-6 * max(1.0, abs(v))
    n = expansion_count(job.light, job.groups).first().n
    assert n == job.expansion().count()


def test_lane_tons_sum_to_flow_tons(spark):
    t = FreightTables(spark, data_dir("sf0.01"))
    f = flows(t)
    lane_sum = lane_totals(f).agg(F.sum("tons")).first()[0]
    flow_sum = f.agg(F.sum("tons")).first()[0]
    assert abs(lane_sum - flow_sum) <= 1e-6 * flow_sum


def test_stage_counts_are_consistent(spark):
    counts = {r.stage: r.n for r in corridors.corridor_stage_counts(spark, data_dir("sf0.01")).collect()}
    assert counts["light_lanes"] <= counts["lanes"]
    assert counts["viable"] <= counts["corridors"] <= counts["expansions"]
    assert counts["groups"] <= counts["pairs"]
    assert counts["centers"] == counts["points"] or counts["centers"] <= counts["points"]
    lanes_n = lanes.lane_report(spark, data_dir("sf0.01")).count()
    assert counts["lanes"] == lanes_n


def test_light_and_heavy_lanes_split_at_threshold(spark):
    folder = data_dir("sf0.01")
    all_lanes = lanes.lane_report(spark, folder)
    t = 3_000.0
    light = lanes.light_lanes(spark, folder, threshold=t).count()
    heavy = lanes.heavy_lanes(spark, folder, threshold=t).count()
    exact = all_lanes.filter((F.col("tons") == t) | F.col("tons").isNull()).count()
    assert light + heavy + exact == all_lanes.count()


def test_corridors_from_handed_over_flows(spark):
    folder = data_dir("sf0.001")
    t = FreightTables(spark, folder)
    handed = handoffs.flows_csv_roundtrip(spark, folder)
    pooled, viable = corridors.find_corridors(handed, t.station_dim(), threshold=30_000)
    direct = {(r.origin_center, r.dest_center): r.tons for r in corridors.corridor_pooling(spark, folder, threshold=30_000).collect()}
    got = {(r.origin_center, r.dest_center): r.tons for r in pooled.collect()}
    assert got.keys() == direct.keys()
    assert all(abs(got[k] - v) <= 1e-6 * max(1.0, abs(v)) for k, v in direct.items())
    assert all(r.tons > 30_000 for r in viable.collect())


def test_members_carry_their_corridor(spark):
    folder = data_dir("sf0.001")
    totals = {(r.origin_center, r.dest_center): r.tons for r in corridors.viable_corridors(spark, folder, threshold=30_000).collect()}
    tons, shares = dict.fromkeys(totals, 0.0), dict.fromkeys(totals, 0.0)
    for r in corridors.corridor_members(spark, folder, threshold=30_000).collect():
        tons[r.origin_center, r.dest_center] += r.tons
        shares[r.origin_center, r.dest_center] += r.share
    assert totals
    assert all(abs(tons[k] - totals[k]) < 1e-6 * totals[k] and abs(shares[k] - 1) < 1e-9 for k in totals)
