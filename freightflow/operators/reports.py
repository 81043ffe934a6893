"""Revenue rankings of waybills by station, bureau, shipper and commodity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.operators.ranking import top_n

# Report dimensions, in report order: the raw text columns that traffic is
# ranked by.  Commodity groups by name, not by code.
RANKING_DIMENSIONS = (
    "origin_station",
    "dest_station",
    "origin_bureau",
    "dest_bureau",
    "shipper",
    "commodity",
)

_TOTALS = ("total_wagons", "total_tons", "total_revenue")
_AVERAGES = ("avg_wagons", "avg_tons", "avg_revenue")


def _measure_aggs():
    return [
        F.sum("wagons").alias("total_wagons"),
        F.sum("tons").alias("total_tons"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("wagons").alias("avg_wagons"),
        F.avg("tons").alias("avg_tons"),
        F.avg("revenue").alias("avg_revenue"),
    ]


def measure_summary(
    typed_waybills: DataFrame, dimensions: Sequence[str] = RANKING_DIMENSIONS
) -> DataFrame:
    """Totals and per-waybill averages of the measures for every dimension at once.

    Each waybill is expanded to one (dimension, key_value) row per
    dimension and everything is aggregated in a single pass: one scan, one
    shuffle, and the partial (map-side) aggregate runs before the shuffle, so
    a hot key costs no more than a cold one.  NULL is its own group.

    Columns: dimension, key_value, total_wagons, total_tons, total_revenue,
    avg_wagons, avg_tons, avg_revenue.
    """
    keyed = typed_waybills.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key_value"))
                    for d in dimensions
                ]
            )
        ),
        "wagons",
        "tons",
        "revenue",
    )
    return keyed.groupBy("dimension", "key_value").agg(*_measure_aggs())


def totals_by(typed_waybills: DataFrame, column: str) -> DataFrame:
    """Totals per value of ``column``, by total revenue descending, ties by key."""
    return (
        typed_waybills.groupBy(column)
        .agg(
            F.sum("wagons").alias("total_wagons"),
            F.sum("tons").alias("total_tons"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col(column).asc_nulls_first())
    )


def averages_by(typed_waybills: DataFrame, column: str) -> DataFrame:
    """Per-waybill averages per value of ``column``, by average revenue descending."""
    return (
        typed_waybills.groupBy(column)
        .agg(
            F.avg("wagons").alias("avg_wagons"),
            F.avg("tons").alias("avg_tons"),
            F.avg("revenue").alias("avg_revenue"),
        )
        .orderBy(F.col("avg_revenue").desc_nulls_last(), F.col(column).asc_nulls_first())
    )


def summary_report(summary: DataFrame, dimension: str, kind: str) -> DataFrame:
    """One of the twelve reports cut from ``measure_summary``.

    ``kind`` is ``"totals"`` or ``"averages"``; the key column takes the
    dimension's name.  Unsorted; the sink sorts it.
    """
    cols = _TOTALS if kind == "totals" else _AVERAGES
    return summary.filter(F.col("dimension") == dimension).select(
        F.col("key_value").alias(dimension), *cols
    )


def report_order(dimension: str, kind: str):
    """Sort order of a report: its revenue figure descending, ties by key (NULL first)."""
    revenue = "total_revenue" if kind == "totals" else "avg_revenue"
    return [F.col(revenue).desc_nulls_last(), F.col(dimension).asc_nulls_first()]


def top_revenue(totals: DataFrame, column: str, n: int = 100) -> DataFrame:
    """The ``n`` keys of a totals report with the largest revenue, numbered ``rank``."""
    return top_n(
        totals.select(
            column,
            F.col("total_wagons").alias("wagons"),
            F.col("total_tons").alias("tons"),
            F.col("total_revenue").alias("revenue"),
        ),
        [F.col("revenue").desc_nulls_last(), F.col(column).asc_nulls_first()],
        n,
    )


def bureau_exchange(typed_waybills: DataFrame) -> DataFrame:
    """Waybills, wagons, tons and revenue per (origin_bureau, dest_bureau); NULL is a group."""
    return typed_waybills.groupBy("origin_bureau", "dest_bureau").agg(
        F.count(F.lit(1)).alias("waybills"),
        F.sum("wagons").alias("wagons"),
        F.sum("tons").alias("tons"),
        F.sum("revenue").alias("revenue"),
    )
