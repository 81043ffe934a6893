"""Corridors: light lanes pooled between overlapping city neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import corridors as ops
from freightflow.operators import service, spatial
from freightflow.operators.geocode import placed_waybills
from freightflow.operators.joins import bounded_broadcast
from freightflow.operators.lanes import lane_totals, light_lanes, located_points
from freightflow.plans.geocoding import flows
from freightflow.plans.tables import (
    CITY_GROUPS_SQL,
    LANES_SQL,
    LOCATED_POINTS_SQL,
    RADIUS_PAIRS_SQL,
    FreightTables,
)
from freightflow.session import materialize
from freightflow.sources.sinks import write_csv

# Neighbourhood radius in metres and the tonnage threshold of a corridor.
RADIUS_M = 100_000
TONNAGE_THRESHOLD = 300_000

_EXPANSION_SQL = (
    f"WITH g AS ({CITY_GROUPS_SQL}) SELECT og.center AS origin_center, l.origin_city, "
    "dg.center AS dest_center, l.dest_city, l.tons "
    f"FROM ({LANES_SQL}) l JOIN g og ON og.city = l.origin_city JOIN g dg ON dg.city = l.dest_city "
    "WHERE l.tons < 300000"
)
_POOLING_SQL = (
    f"SELECT origin_center, dest_center, sum(tons) AS tons FROM ({_EXPANSION_SQL}) "
    "GROUP BY origin_center, dest_center"
)

# DuckDB statements of the same results.
RADIUS_CITY_PAIRS_SQL = RADIUS_PAIRS_SQL
NEIGHBOUR_GROUP_SIZES_SQL = f"SELECT center, count(*) AS members FROM ({RADIUS_PAIRS_SQL}) GROUP BY center"
CITY_NEIGHBOUR_GROUPS_SQL = CITY_GROUPS_SQL
CORRIDOR_LANE_EXPANSION_SQL = _EXPANSION_SQL
CORRIDOR_POOLING_SQL = _POOLING_SQL
VIABLE_CORRIDORS_SQL = f"SELECT * FROM ({_POOLING_SQL}) WHERE tons > 300000"
CORRIDOR_MEMBERS_SQL = (
    "SELECT e.origin_center, e.dest_center, e.origin_city, e.dest_city, sum(e.tons) AS tons, "
    f"sum(e.tons) / any_value(v.tons) AS share FROM ({_EXPANSION_SQL}) e "
    f"JOIN ({VIABLE_CORRIDORS_SQL}) v USING (origin_center, dest_center) GROUP BY ALL"
)
CORRIDOR_STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n FROM ({sql})"
    for stage, sql in (
        ("points", LOCATED_POINTS_SQL),
        ("pairs", RADIUS_PAIRS_SQL),
        ("centers", f"SELECT DISTINCT center FROM ({RADIUS_PAIRS_SQL})"),
        ("groups", CITY_GROUPS_SQL),
        ("lanes", LANES_SQL),
        ("light_lanes", f"SELECT * FROM ({LANES_SQL}) WHERE tons < 300000"),
        ("expansions", _EXPANSION_SQL),
        ("corridors", _POOLING_SQL),
        ("viable", f"SELECT * FROM ({_POOLING_SQL}) WHERE tons > 300000"),
    )
)


def _pairs(t: FreightTables, radius_m: float = RADIUS_M) -> DataFrame:
    return spatial.radius_pairs(located_points(t.station_dim()), radius_m)


def radius_city_pairs(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """All ordered pairs of city points within ``radius_m`` of each other."""
    return _pairs(FreightTables.of(spark, data_dir), radius_m)


def neighbour_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities within the radius of each city, itself included: center, members."""
    return spatial.group_sizes(_pairs(FreightTables.of(spark, data_dir)))


def city_neighbour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(center, city) pairs of neighbourhoods with more than one city."""
    return spatial.city_groups(_pairs(FreightTables.of(spark, data_dir)))


class CorridorJob:
    """The frames of one corridor run, built once and shared by its outputs.

    ``flows`` are city-to-city flows (any layout with origin_city, dest_city
    and tons) and ``dim`` is the station dimension whose city points define
    the neighbourhoods.
    """

    def __init__(
        self,
        flows: DataFrame,
        dim: DataFrame,
        radius_m: float = RADIUS_M,
        threshold: float = TONNAGE_THRESHOLD,
    ):
        self.threshold = threshold
        self.points = located_points(dim)
        # Pairs feed the group sizes, the groups and the stage counts: compute them once.
        self.pairs = materialize(spatial.radius_pairs(self.points, radius_m))
        self.groups = spatial.city_groups(self.pairs)
        self.lanes = lane_totals(flows)
        self.light = light_lanes(self.lanes, threshold)

    def corridors(self) -> DataFrame:
        return ops.corridor_totals(self.light, self.groups)

    def viable(self) -> DataFrame:
        return ops.viable_corridors(self.corridors(), self.threshold)

    def expansion(self) -> DataFrame:
        return ops.expand_lanes(self.light, self.groups)

    def stage_counts(self) -> DataFrame:
        def count(df: DataFrame, stage: str) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "n")

        stages = [
            count(self.points, "points"),
            count(self.pairs, "pairs"),
            count(self.pairs.select("center").distinct(), "centers"),
            count(self.groups, "groups"),
            count(self.lanes, "lanes"),
            count(self.light, "light_lanes"),
            ops.expansion_count(self.light, self.groups).select(
                F.lit("expansions").alias("stage"), "n"
            ),
            count(self.corridors(), "corridors"),
            count(self.viable(), "viable"),
        ]
        out = stages[0]
        for s in stages[1:]:
            out = out.unionByName(s)
        return out


def find_corridors(
    flows: DataFrame,
    dim: DataFrame,
    radius_m: float = RADIUS_M,
    threshold: float = TONNAGE_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """``(all corridors, viable corridors)`` pooled from ``flows`` over the neighbourhoods of ``dim``.

    Both are (origin_center, dest_center, tons); viable ones carry more than
    ``threshold`` tons.
    """
    job = CorridorJob(flows, dim, radius_m, threshold)
    return job.corridors(), job.viable()


def _job(t: FreightTables, radius_m: float = RADIUS_M, threshold: float = TONNAGE_THRESHOLD) -> CorridorJob:
    return CorridorJob(flows(t), t.station_dim(), radius_m, threshold)


def corridor_pooling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_m: float = RADIUS_M,
    threshold: float = TONNAGE_THRESHOLD,
) -> DataFrame:
    """Tons per (origin_center, dest_center) corridor over all light lanes.

    With ``out_dir`` all corridors are written heaviest first as one
    headerless CSV file (``corridors``), the viable ones as a second
    (``viable``), and the stage row counts to ``stage_counts``.
    """
    job = _job(FreightTables.of(spark, data_dir), radius_m, threshold)
    corridors = job.corridors()
    if out_dir:
        order = [F.col("tons").desc(), "origin_center", "dest_center"]
        cached = corridors.cache()
        try:
            write_csv(cached, f"{out_dir}/corridors", order_by=order)
            write_csv(ops.viable_corridors(cached, threshold), f"{out_dir}/viable", order_by=order)
            write_csv(job.stage_counts(), f"{out_dir}/stage_counts")
        finally:
            cached.unpersist()
    return corridors


def viable_corridors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = TONNAGE_THRESHOLD,
) -> DataFrame:
    """Corridors whose pooled tons exceed ``threshold``.

    With ``out_dir`` they are written heaviest first as one headerless CSV file.
    """
    viable = _job(FreightTables.of(spark, data_dir), threshold=threshold).viable()
    if out_dir:
        write_csv(
            viable, f"{out_dir}/viable", order_by=[F.col("tons").desc(), "origin_center", "dest_center"]
        )
    return viable


def corridor_lane_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each light lane once per (origin group, destination group) holding its ends."""
    return _job(FreightTables.of(spark, data_dir)).expansion()


def corridor_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage of the corridor job: stage, n."""
    return _job(FreightTables.of(spark, data_dir)).stage_counts()


def corridor_members(
    spark: SparkSession, data_dir: str, threshold: float = TONNAGE_THRESHOLD
) -> DataFrame:
    """The lanes that carry each viable corridor, with their share of its tons."""
    job = _job(FreightTables.of(spark, data_dir), threshold=threshold)
    # The lanes give the totals and the members: read the waybills once for both.
    light = materialize(job.light)
    viable = ops.viable_corridors(ops.corridor_totals(light, job.groups), threshold)
    return ops.corridor_members(light, job.groups, viable)


def _served_lanes(lanes: DataFrame, t: FreightTables, threshold: float) -> DataFrame:
    groups = spatial.city_groups(_pairs(t)).distinct()
    return service.served_lanes(ops.expand_lanes(light_lanes(lanes), groups), threshold)


def corridor_service_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = TONNAGE_THRESHOLD
) -> DataFrame:
    """Corridors chosen heaviest first so that each light lane is served once.

    Unlike those of overlapping corridors, the tons of the plan can be added.
    With ``out_dir`` the lanes that each corridor takes are written to ``lanes``.
    """
    t = FreightTables.of(spark, data_dir)
    served = _served_lanes(lane_totals(flows(t)), t, threshold)
    if out_dir:
        served.select(*service.CORRIDOR, *service.LANE, "tons").write.parquet(f"{out_dir}/lanes")
    return service.service_plan(served)


def corridor_plan_shippers(spark: SparkSession, data_dir: str, threshold: float = TONNAGE_THRESHOLD) -> DataFrame:
    """The shippers on each corridor of the service plan, with their share and their turnkey freight."""
    t = FreightTables.of(spark, data_dir)
    turnkey = F.col("is_turnkey").isin("Y", "y")
    # The lanes of the plan and its shippers come from one reading of the waybills.
    by_shipper = materialize(
        placed_waybills(t.typed_waybills(), t.station_dim_distinct())
        .groupBy(*service.LANE, "shipper")
        .agg(
            F.count(F.lit(1)).alias("waybills"),
            F.sum("tons").alias("tons"),
            F.sum(F.when(turnkey, F.col("tons"))).alias("turnkey_tons"),
        )
    )
    served = _served_lanes(lane_totals(by_shipper), t, threshold)
    plan = service.service_plan(served).select(*service.CORRIDOR, F.col("tons").alias("corridor_tons"))
    lanes = served.select(*service.CORRIDOR, *service.LANE).join(bounded_broadcast(plan), service.CORRIDOR)
    return (
        by_shipper.join(bounded_broadcast(lanes), service.LANE)
        .groupBy(*service.CORRIDOR, "shipper")
        .agg(
            F.sum("waybills").alias("waybills"),
            F.sum("tons").alias("tons"),
            F.coalesce(F.sum("turnkey_tons"), F.lit(0.0)).alias("turnkey_tons"),
            F.first("corridor_tons").alias("corridor_tons"),
        )
        .withColumn("share", F.col("tons") / F.col("corridor_tons"))
        .drop("corridor_tons")
    )
