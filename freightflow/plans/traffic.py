"""Freight work, and the empty wagons that it leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.functions.geo import haversine_m
from freightflow.operators import empties
from freightflow.operators.geocode import placed_waybills
from freightflow.operators.ingest import REVENUE_PER_WAGON, TONS_PER_WAGON, is_plausible
from freightflow.operators.lanes import located_points
from freightflow.plans.geocoding import flows
from freightflow.plans.tables import STATION_DIM_SQL, TYPED_WAYBILLS_SQL, FreightTables, haversine_sql
from freightflow.session import materialize

_LIMIT = "CASE WHEN wagons >= 1 THEN wagons ELSE 100 END"
_USABLE = (
    f"revenue IS NOT NULL AND km IS NOT NULL AND abs(tons) <= 200.0 * {_LIMIT} AND abs(revenue) <= 100000.0 * {_LIMIT}"
)

# DuckDB statement of the same result.
FREIGHT_TURNOVER_SQL = (
    f"WITH w AS ({TYPED_WAYBILLS_SQL}), d AS (SELECT DISTINCT * FROM ({STATION_DIM_SQL})), "
    f"f AS (SELECT w.*, CASE WHEN o.lng + o.lat + t.lng + t.lat IS NOT NULL "
    f"THEN {haversine_sql('o.lng', 'o.lat', 't.lng', 't.lat')} / 1000 END AS km "
    "FROM w JOIN d o ON w.origin_station = o.station JOIN d t ON w.dest_station = t.station), "
    f"s AS (SELECT commodity, count(*) FILTER (WHERE {_USABLE}) AS waybills, count(*) AS n, "
    f"sum(tons) FILTER (WHERE {_USABLE}) AS tons, sum(revenue) FILTER (WHERE {_USABLE}) AS revenue, "
    f"sum(tons * km) FILTER (WHERE {_USABLE}) AS ton_km FROM f GROUP BY commodity) "
    "SELECT commodity, waybills, n - waybills AS left_out, tons, revenue, ton_km, "
    "ton_km / nullif(tons, 0) AS avg_haul_km, revenue / nullif(ton_km, 0) AS yuan_per_ton_km FROM s"
)


def freight_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ton-kilometres, average haul and revenue per ton-kilometre of each commodity.

    Waybills without tons, revenue or coordinates, or with implausible measures,
    are left out of the sums and counted in ``left_out``.
    """
    t = FreightTables.of(spark, data_dir)
    km = haversine_m("origin_lng", "origin_lat", "dest_lng", "dest_lat") / 1_000
    usable = F.coalesce(
        km.isNotNull() & is_plausible("tons", TONS_PER_WAGON) & is_plausible("revenue", REVENUE_PER_WAGON), F.lit(False)
    )
    rows = placed_waybills(t.typed_waybills(), t.station_dim_distinct()).select(
        "commodity", usable.alias("usable"), "tons", "revenue", (F.col("tons") * km).alias("ton_km")
    )
    sums = [F.sum(F.when(F.col("usable"), F.col(c))).alias(c) for c in ("tons", "revenue", "ton_km")]
    return (
        rows.groupBy("commodity")
        .agg(F.count_if("usable").alias("waybills"), F.count_if(~F.col("usable")).alias("left_out"), *sums)
        .withColumn("avg_haul_km", F.try_divide("ton_km", "tons"))
        .withColumn("yuan_per_ton_km", F.try_divide("revenue", "ton_km"))
    )


def empty_wagon_moves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly moves of empty wagons from cities with too many to the nearest with too few.

    With ``out_dir`` every city's monthly balance is written to ``balances``,
    and the wagons that take no part to ``left_out``, with the reason.
    """
    t = FreightTables.of(spark, data_dir)
    moved, points = flows(t), located_points(t.station_dim())
    balances = empties.wagon_balances(moved)
    if out_dir:
        balances = materialize(balances)
        balances.write.parquet(f"{out_dir}/balances")
        empties.wagons_left_out(moved, balances, points).write.parquet(f"{out_dir}/left_out")
    return empties.empty_moves(balances, points)
