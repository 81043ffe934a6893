"""Pooling light lanes into corridors between city neighbourhoods.

A corridor joins the neighbourhood (group) of one city to the group of
another.  Every light lane counts once in every corridor whose origin group
holds its origin and whose destination group holds its destination, so one
lane counts in many corridors and corridor tons must never be added up.

With g groups per city a lane fans out to g² rows.  Sums distribute over
that fan-out, so the totals are computed in two aggregation steps - first
per (origin_center, dest_city), then per (origin_center, dest_center) -
and the g² expansion is only built when it is itself asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.operators.joins import bounded_broadcast


def expand_lanes(light: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per (light lane, origin group containing its origin, dest group containing its dest)."""
    g = bounded_broadcast(groups.select("center", "city"))
    og = g.select(F.col("center").alias("origin_center"), F.col("city").alias("origin_city"))
    dg = g.select(F.col("center").alias("dest_center"), F.col("city").alias("dest_city"))
    return (
        light.join(og, "origin_city")
        .join(dg, "dest_city")
        .select("origin_center", "origin_city", "dest_center", "dest_city", "tons")
    )


def corridor_totals(light: DataFrame, groups: DataFrame) -> DataFrame:
    """Tons per (origin_center, dest_center) over all light lanes reaching them."""
    g = bounded_broadcast(groups.select("center", "city"))
    og = g.select(F.col("center").alias("origin_center"), F.col("city").alias("origin_city"))
    dg = g.select(F.col("center").alias("dest_center"), F.col("city").alias("dest_city"))
    half = (
        light.join(og, "origin_city")
        .groupBy("origin_center", "dest_city")
        .agg(F.sum("tons").alias("tons"))
    )
    return (
        half.join(dg, "dest_city")
        .groupBy("origin_center", "dest_center")
        .agg(F.sum("tons").alias("tons"))
    )


def viable_corridors(corridors: DataFrame, threshold: float = 300_000) -> DataFrame:
    """Corridors with pooled tons strictly above ``threshold``."""
    return corridors.filter(F.col("tons") > threshold)


def corridor_members(light: DataFrame, groups: DataFrame, corridors: DataFrame) -> DataFrame:
    """The lanes of each of ``corridors`` with their tons and share of the corridor's tons.

    A lane weighs as often as it counts in the corridor's total.
    """
    totals = bounded_broadcast(
        corridors.select("origin_center", "dest_center", F.col("tons").alias("corridor_tons"))
    )
    return (
        expand_lanes(light, groups)
        .join(totals, ["origin_center", "dest_center"])
        .groupBy("origin_center", "dest_center", "origin_city", "dest_city")
        .agg(F.sum("tons").alias("tons"), F.first("corridor_tons").alias("corridor_tons"))
        .withColumn("share", F.col("tons") / F.col("corridor_tons"))
        .drop("corridor_tons")
    )


def expansion_count(light: DataFrame, groups: DataFrame) -> DataFrame:
    """Row count of ``expand_lanes`` without building it: sum of (origin groups × dest groups)."""
    memberships = bounded_broadcast(groups.groupBy("city").agg(F.count(F.lit(1)).alias("g")))
    o = memberships.select(F.col("city").alias("origin_city"), F.col("g").alias("og"))
    d = memberships.select(F.col("city").alias("dest_city"), F.col("g").alias("dg"))
    return (
        light.join(o, "origin_city")
        .join(d, "dest_city")
        .agg(F.coalesce(F.sum(F.col("og") * F.col("dg")), F.lit(0)).cast("bigint").alias("n"))
    )
