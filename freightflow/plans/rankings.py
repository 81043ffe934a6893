"""Revenue rankings of stations, bureaus, shippers and commodities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightflow.operators.reports import (
    RANKING_DIMENSIONS,
    bureau_exchange,
    measure_summary,
    report_order,
    summary_report,
    top_revenue,
    totals_by,
)
from freightflow.plans.tables import TYPED_WAYBILLS_SQL, FreightTables
from freightflow.sources.sinks import write_csv

# DuckDB statements of the same results.
WAYBILL_RANKINGS_SQL = f"WITH w AS ({TYPED_WAYBILLS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS key_value, sum(wagons)::BIGINT AS total_wagons, "
    "sum(tons) AS total_tons, sum(revenue) AS total_revenue, avg(wagons) AS avg_wagons, "
    f"avg(tons) AS avg_tons, avg(revenue) AS avg_revenue FROM w GROUP BY {d}"
    for d in RANKING_DIMENSIONS
)
TOP_REVENUE_ORIGIN_STATIONS_SQL = (
    f"WITH w AS ({TYPED_WAYBILLS_SQL}), t AS (SELECT origin_station, sum(wagons)::BIGINT AS wagons, "
    "sum(tons) AS tons, sum(revenue) AS revenue FROM w GROUP BY origin_station) "
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, "
    "origin_station ASC NULLS FIRST))::INTEGER AS rank, origin_station, wagons, tons, revenue FROM t) "
    "WHERE rank <= 100"
)
BUREAU_EXCHANGE_TOTALS_SQL = (
    f"WITH w AS ({TYPED_WAYBILLS_SQL}) SELECT origin_bureau, dest_bureau, count(*) AS waybills, "
    "sum(wagons)::BIGINT AS wagons, sum(tons) AS tons, sum(revenue) AS revenue FROM w "
    "GROUP BY origin_bureau, dest_bureau"
)


def waybill_rankings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals and averages of the measures for all six ranking dimensions.

    Columns: dimension, key_value, total_wagons, total_tons, total_revenue,
    avg_wagons, avg_tons, avg_revenue.  All twelve reports come from one
    scan.  With ``out_dir`` the twelve reports are written as one headerless
    CSV file each (``<dimension>_totals``, ``<dimension>_averages``), sorted
    by their revenue figure; an existing report folder is never overwritten.
    The summary is cached for the writes so the waybills are read once.
    """
    summary = measure_summary(FreightTables.of(spark, data_dir).typed_waybills())
    if out_dir:
        cached = summary.cache()
        try:
            for dim in RANKING_DIMENSIONS:
                for kind in ("totals", "averages"):
                    write_csv(
                        summary_report(cached, dim, kind),
                        f"{out_dir}/{dim}_{kind}",
                        order_by=report_order(dim, kind),
                    )
        finally:
            cached.unpersist()
    return summary


def top_revenue_origin_stations(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` origin stations with the most revenue: rank, origin_station, wagons, tons, revenue."""
    totals = totals_by(FreightTables.of(spark, data_dir).typed_waybills(), "origin_station")
    return top_revenue(totals, "origin_station", n)


def bureau_exchange_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waybills, wagons, tons and revenue per (origin_bureau, dest_bureau)."""
    return bureau_exchange(FreightTables.of(spark, data_dir).typed_waybills())
