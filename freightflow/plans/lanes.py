"""Lane reports: tons on city-to-city lanes and their listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import lanes as ops
from freightflow.operators.features import LANE_FEATURES, lane_features, min_max_scale
from freightflow.operators.ingest import TONS_PER_WAGON, is_plausible
from freightflow.operators.ranking import top_n
from freightflow.plans.geocoding import flows
from freightflow.plans.tables import (
    FLOWS_SQL,
    LANES_SQL,
    LOCATED_POINTS_SQL,
    STATION_DIM_SQL,
    FreightTables,
    haversine_sql,
    work_day_sql,
)
from freightflow.session import materialize
from freightflow.sources.sinks import write_csv

# Tonnage threshold between light and heavy lanes.
TONNAGE_THRESHOLD = 300_000

_CITY_POINTS_SQL = f"SELECT DISTINCT city, lng, lat FROM ({STATION_DIM_SQL})"
_LANES_WITH_ORIGIN_COORDS_SQL = (
    f"SELECT l.origin_city, l.dest_city, l.tons, p.lng AS origin_lng, p.lat AS origin_lat "
    f"FROM ({LANES_SQL}) l JOIN ({_CITY_POINTS_SQL}) p ON l.origin_city = p.city"
)
_FLOW_ORDER = (
    "commodity, commodity_code, origin_city, origin_lng, origin_lat, dest_city, dest_lng, dest_lat, "
    "wagons, tons, work_date"
)

# DuckDB statements of the same results.
LANE_REPORT_SQL = LANES_SQL
LIGHT_LANES_SQL = f"SELECT * FROM ({LANES_SQL}) WHERE tons < 300000"
HEAVY_LANES_SQL = (
    "SELECT (row_number() OVER (ORDER BY tons DESC, origin_city, dest_city))::INTEGER AS rank, "
    f"origin_city, dest_city, tons FROM ({LANES_SQL}) WHERE tons > 300000"
)
LANE_COMMODITY_LOOKUP_SQL = (
    f"WITH f AS ({FLOWS_SQL}), top AS (SELECT commodity, origin_city, dest_city FROM f "
    "WHERE commodity IS NOT NULL GROUP BY commodity, origin_city, dest_city "
    "ORDER BY sum(tons) DESC NULLS LAST, commodity ASC NULLS FIRST, origin_city ASC NULLS FIRST, "
    "dest_city ASC NULLS FIRST LIMIT 1) "
    "SELECT f.* FROM f JOIN top ON f.commodity = top.commodity AND f.origin_city = top.origin_city "
    "AND f.dest_city = top.dest_city"
)
TURNKEY_FLOW_LISTING_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY is_turnkey ASC NULLS FIRST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _FLOW_ORDER.split(", "))
    + f"))::INTEGER AS position, * FROM ({FLOWS_SQL})) WHERE position <= 1000"
)
TOP_LANES_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY tons DESC NULLS LAST, origin_city ASC NULLS FIRST, "
    f"dest_city ASC NULLS FIRST))::INTEGER AS rank, origin_city, dest_city, tons FROM ({LANES_SQL})) "
    "WHERE rank <= 20"
)
LANES_BY_ORIGIN_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY origin_city ASC NULLS FIRST, "
    f"dest_city ASC NULLS FIRST))::INTEGER AS position, origin_city, dest_city, tons FROM ({LANES_SQL})) "
    "WHERE position <= 10000"
)
COMMODITY_LANE_TOTALS_SQL = (
    "SELECT commodity, origin_city, dest_city, count(*) AS flows, sum(wagons)::BIGINT AS wagons, "
    f"sum(tons) AS tons FROM ({FLOWS_SQL}) GROUP BY commodity, origin_city, dest_city"
)
DATED_LANE_TOTALS_SQL = (
    f"SELECT {work_day_sql('work_date')} AS work_day, origin_city, dest_city, count(*) AS flows, "
    f"sum(tons) AS tons FROM ({FLOWS_SQL}) GROUP BY ALL"
)
LANE_MONTHLY_TOTALS_SQL = (
    f"SELECT date_trunc('month', {work_day_sql('work_date')})::DATE AS month, origin_city, dest_city, "
    f"count(*) AS flows, sum(tons) AS tons FROM ({FLOWS_SQL}) GROUP BY ALL"
)
UNUSUAL_LANE_MONTHS_SQL = (
    f"WITH t AS (SELECT date_trunc('month', {work_day_sql('work_date')})::DATE AS month, origin_city, dest_city, "
    f"count(*) AS flows, sum(tons) AS tons FROM ({FLOWS_SQL}) "
    "WHERE month IS NOT NULL AND abs(tons) <= 200.0 * CASE WHEN wagons >= 1 THEN wagons ELSE 100 END GROUP BY ALL), "
    "c AS (SELECT DISTINCT origin_city, dest_city, m::DATE AS month FROM t, "
    "(SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM t)), "
    "f AS (SELECT month, origin_city, dest_city, coalesce(flows, 0) AS flows, coalesce(tons, 0) AS tons "
    "FROM c LEFT JOIN t USING (month, origin_city, dest_city)), "
    "j AS (SELECT *, count(*) OVER w AS known, avg(tons) OVER w AS usual_tons, stddev_pop(tons) OVER w AS spread FROM f "
    "WINDOW w AS (PARTITION BY origin_city, dest_city ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)) "
    "SELECT month, origin_city, dest_city, flows, tons, usual_tons, tons - usual_tons AS change FROM j "
    "WHERE known = 6 AND round(abs(change), 3) > round(3 * spread, 3) AND round(abs(change), 3) > 3000"
)
CITY_POINTS_SQL = _CITY_POINTS_SQL
LANES_WITH_ORIGIN_COORDS_SQL = _LANES_WITH_ORIGIN_COORDS_SQL
LANE_FEATURE_VECTORS_SQL = (
    "SELECT origin_city, dest_city, [tons, origin_lng, origin_lat] AS features "
    f"FROM ({_LANES_WITH_ORIGIN_COORDS_SQL}) "
    "WHERE tons IS NOT NULL AND origin_lng IS NOT NULL AND origin_lat IS NOT NULL"
)
LANE_FEATURE_SCALING_SQL = (
    f"WITH v AS (SELECT * FROM ({_LANES_WITH_ORIGIN_COORDS_SQL}) "
    "WHERE tons IS NOT NULL AND origin_lng IS NOT NULL AND origin_lat IS NOT NULL), "
    "m AS (SELECT min(tons) AS t0, max(tons) AS t1, min(origin_lng) AS g0, max(origin_lng) AS g1, "
    "min(origin_lat) AS a0, max(origin_lat) AS a1 FROM v) "
    "SELECT origin_city, dest_city, tons, origin_lng, origin_lat, "
    "CASE WHEN t1 = t0 THEN 0.5 ELSE (tons - t0) / (t1 - t0) END AS scaled_tons, "
    "CASE WHEN g1 = g0 THEN 0.5 ELSE (origin_lng - g0) / (g1 - g0) END AS scaled_lng, "
    "CASE WHEN a1 = a0 THEN 0.5 ELSE (origin_lat - a0) / (a1 - a0) END AS scaled_lat FROM v, m"
)
LANE_DISTANCES_SQL = (
    "SELECT l.origin_city, l.dest_city, l.tons, o.lng AS origin_lng, o.lat AS origin_lat, "
    f"d.lng AS dest_lng, d.lat AS dest_lat, {haversine_sql('o.lng', 'o.lat', 'd.lng', 'd.lat')} AS distance_m "
    f"FROM ({LANES_SQL}) l JOIN ({LOCATED_POINTS_SQL}) o ON l.origin_city = o.city "
    f"JOIN ({LOCATED_POINTS_SQL}) d ON l.dest_city = d.city"
)


def lanes(t: FreightTables) -> DataFrame:
    """Tons per directed lane of the table folder's flows."""
    return ops.lane_totals(flows(t))


def lane_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tons on every directed city-to-city lane: origin_city, dest_city, tons.

    With ``out_dir`` the lanes are listed heaviest first (``by_tons``) and in
    origin order (``by_origin``), and their number is written to ``count``.
    """
    result = lanes(FreightTables.of(spark, data_dir))
    if out_dir:
        cached = result.cache()
        try:
            write_csv(
                cached,
                f"{out_dir}/by_tons",
                order_by=[F.col("tons").desc_nulls_last(), "origin_city", "dest_city"],
            )
            write_csv(cached, f"{out_dir}/by_origin", order_by=["origin_city", "dest_city"])
            write_csv(cached.agg(F.count(F.lit(1)).alias("lanes")), f"{out_dir}/count")
        finally:
            cached.unpersist()
    return result


def light_lanes(spark: SparkSession, data_dir: str, threshold: float = TONNAGE_THRESHOLD) -> DataFrame:
    """Lanes carrying less than ``threshold`` tons."""
    return ops.light_lanes(lanes(FreightTables.of(spark, data_dir)), threshold)


def heavy_lanes(spark: SparkSession, data_dir: str, threshold: float = TONNAGE_THRESHOLD) -> DataFrame:
    """Lanes carrying more than ``threshold`` tons, heaviest first, with ``rank``."""
    return ops.heavy_lanes(lanes(FreightTables.of(spark, data_dir)), threshold)


def lane_commodity_lookup(
    spark: SparkSession,
    data_dir: str,
    commodity: str | None = None,
    origin_city: str | None = None,
    dest_city: str | None = None,
) -> DataFrame:
    """All flows of one commodity on one lane; each given value narrows the lookup.

    Without parameters the lookup is for the heaviest (commodity, lane) of
    the data - the one most worth a spot check - chosen by Spark and joined
    back, so the flows are never brought to the driver.
    """
    f = flows(FreightTables.of(spark, data_dir))
    if any(value is not None for value in (commodity, origin_city, dest_city)):
        return ops.lookup_flows(f, commodity, origin_city, dest_city)
    keys = ["commodity", "origin_city", "dest_city"]
    heaviest = top_n(
        ops.commodity_lane_totals(f.filter(F.col("commodity").isNotNull())),
        [F.col("tons").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys],
        1,
    ).select(*keys)
    return f.join(F.broadcast(heaviest), keys, "left_semi").select(*ops.FLOW_COLUMNS)


def turnkey_flow_listing(spark: SparkSession, data_dir: str, n: int = 1_000) -> DataFrame:
    """The first ``n`` flows by turnkey flag, missing flags first, numbered ``position``."""
    return ops.flows_by_turnkey(flows(FreightTables.of(spark, data_dir)), n)


def top_lanes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` heaviest lanes, numbered ``rank``."""
    return ops.top_lanes(lanes(FreightTables.of(spark, data_dir)), n)


def lanes_by_origin(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` lanes in origin city order, numbered ``position``."""
    return ops.lanes_by_origin(lanes(FreightTables.of(spark, data_dir)), n)


def commodity_lane_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, wagons and tons per commodity and lane."""
    return ops.commodity_lane_totals(flows(FreightTables.of(spark, data_dir)))


def dated_lane_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and tons per working day and lane."""
    return ops.dated_lane_totals(flows(FreightTables.of(spark, data_dir)))


def lane_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and tons per calendar month and lane, which shows seasonal lanes."""
    return ops.monthly_lane_totals(flows(FreightTables.of(spark, data_dir)))


def unusual_lane_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a lane carried far more or far less than in the half year before.

    Lines with implausible tons are left out, since one of them makes a surge.
    """
    usable = flows(FreightTables.of(spark, data_dir)).where(is_plausible("tons", TONS_PER_WAGON))
    return ops.unusual_months(materialize(ops.monthly_lane_totals(usable).where("month IS NOT NULL")))


def city_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, lng, lat) of the station dimension."""
    return ops.city_points(FreightTables.of(spark, data_dir).station_dim())


def _lanes_with_origin_coords(t: FreightTables) -> DataFrame:
    return ops.with_origin_coords(lanes(t), ops.city_points(t.station_dim()))


def lanes_with_origin_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane once per coordinate row of its origin city."""
    return _lanes_with_origin_coords(FreightTables.of(spark, data_dir))


def lane_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``features = [tons, origin_lng, origin_lat]`` per lane and origin coordinate row."""
    return lane_features(_lanes_with_origin_coords(FreightTables.of(spark, data_dir))).select(
        "origin_city", "dest_city", "features"
    )


def scaled_lane_features(flows_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Lane tons and origin coordinates of ``flows_df`` min-max scaled over all lanes.

    Lanes are placed at every distinct coordinate row of their origin city
    in ``dim``; rows with a NULL feature are left out.  Columns:
    origin_city, dest_city, tons, origin_lng, origin_lat, scaled_tons,
    scaled_lng, scaled_lat.  No clustering is done.
    """
    placed = ops.with_origin_coords(ops.lane_totals(flows_df), ops.city_points(dim))
    # The fit and the transform both read the lanes: compute them once.
    vectors = materialize(lane_features(placed))
    scaled = min_max_scale(vectors, "features", "scaled", size=len(LANE_FEATURES))
    return scaled.select(
        "origin_city",
        "dest_city",
        "tons",
        "origin_lng",
        "origin_lat",
        F.col("scaled")[0].alias("scaled_tons"),
        F.col("scaled")[1].alias("scaled_lng"),
        F.col("scaled")[2].alias("scaled_lat"),
    )


def lane_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane tons and origin coordinates min-max scaled over all lanes."""
    t = FreightTables.of(spark, data_dir)
    return scaled_lane_features(flows(t), t.station_dim())


def lane_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle length of every lane between its cities' coordinate rows."""
    t = FreightTables.of(spark, data_dir)
    return ops.lane_distances(lanes(t), ops.located_points(t.station_dim()))
