"""Sending empty wagons from cities that receive more than they load to those that run short."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.functions.geo import EARTH_RADIUS_M
from freightflow.functions.parsing import parse_work_day


def wagon_balances(flows: DataFrame) -> DataFrame:
    """Wagons received less wagons sent per month and city; zero balances stay.

    Flows without readable wagons count for nothing, and those without a
    readable date form a NULL month.
    """
    moved = flows.where("wagons IS NOT NULL").withColumn("month", F.trunc(parse_work_day("work_date"), "month"))
    # Few lanes are left of many flows before each is counted at both ends.
    lanes = moved.groupBy("month", "origin_city", "dest_city").agg(F.sum("wagons").alias("wagons"))
    ends = F.array(
        F.struct(F.col("origin_city").alias("city"), (-F.col("wagons")).alias("balance")),
        F.struct(F.col("dest_city").alias("city"), F.col("wagons").alias("balance")),
    )
    return lanes.select("month", F.inline(ends)).groupBy("month", "city").agg(F.sum("balance").alias("balance"))


def wagons_left_out(flows: DataFrame, balances: DataFrame, points: DataFrame) -> DataFrame:
    """Wagons that no plan can move: ``reason`` and ``wagons``.

    ``no month`` counts the wagons of flows without a readable date, and
    ``no coordinates`` the monthly balances, whatever their sign, of cities
    without a place.
    """
    no_month = flows.where(parse_work_day("work_date").isNull()).agg(F.sum("wagons").alias("wagons"))
    placed = points.select("city").distinct()
    unplaced = balances.where("month IS NOT NULL").join(placed, "city", "left_anti")
    no_place = unplaced.agg(F.sum(F.abs("balance")).alias("wagons"))
    return no_month.select(F.lit("no month").alias("reason"), F.coalesce("wagons", F.lit(0)).alias("wagons")).unionByName(
        no_place.select(F.lit("no coordinates").alias("reason"), F.coalesce("wagons", F.lit(0)).alias("wagons"))
    )


def distances_m(lng1: np.ndarray, lat1: np.ndarray, lng2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    """Great-circle distances from every first to every second point, rounded like ``haversine_m``."""
    lng1, lat1, lng2, lat2 = lng1[:, None], lat1[:, None], lng2[None, :], lat2[None, :]
    h = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    h = h + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lng2 - lng1) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))) * 10_000 + 0.5) / 10_000


def nearest_moves(balances: list[int], distance: np.ndarray, senders: list[int], takers: list[int]) -> Iterator[tuple[int, int, int]]:
    """Moves (sender, taker, wagons) by repeatedly serving the nearest pair that still has both.

    A pair is passed over once one of its cities is even, and never comes back,
    so going through all pairs once by distance is the same as searching anew.
    """
    left = {i: abs(balances[i]) for i in (*senders, *takers)}
    open_cities = min(len(senders), len(takers))
    for pair in np.argsort(distance, axis=None, kind="stable"):
        if not open_cities:
            return
        sender, taker = senders[pair // len(takers)], takers[pair % len(takers)]
        wagons = min(left[sender], left[taker])
        if wagons:
            yield sender, taker, wagons
            left[sender] -= wagons
            left[taker] -= wagons
            open_cities = min(sum(left[i] > 0 for i in senders), sum(left[i] > 0 for i in takers))


def empty_moves(balances: DataFrame, points: DataFrame) -> DataFrame:
    """Moves of empty wagons per month: ``month, from_city, to_city, wagons, distance_m``.

    The nearest pair of a city with too many wagons and one with too few comes
    first, ties by name, and moves as many as both allow, until one side is
    even.  Cities are as far apart as their nearest points; those without any
    take no part.  A month is planned in one task: it has a row per city,
    however many waybills there are.
    """
    places = points.groupBy("city").agg(
        F.array_sort(F.collect_set(F.struct("lng", "lat"))).alias("places")
    )
    cities = (
        balances.where("month IS NOT NULL AND balance <> 0")
        .join(places, "city")
        .select("month", "city", "balance", F.col("places.lng").alias("lng"), F.col("places.lat").alias("lat"))
    )

    def plan(month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values("city", ignore_index=True)
        balance = month["balance"].tolist()
        senders = [i for i, b in enumerate(balance) if b > 0]
        takers = [i for i, b in enumerate(balance) if b < 0]
        moves = []
        if senders and takers:
            sides = []
            for side in (senders, takers):
                sizes = [len(month["lng"][i]) for i in side]
                sides.append((*(np.concatenate([month[c][i] for i in side]) for c in ("lng", "lat")), np.cumsum([0, *sizes[:-1]])))
            (lng1, lat1, from1), (lng2, lat2, from2) = sides
            apart = distances_m(lng1, lat1, lng2, lat2)
            apart = np.minimum.reduceat(np.minimum.reduceat(apart, from1, axis=0), from2, axis=1)
            row, column = {s: i for i, s in enumerate(senders)}, {t: i for i, t in enumerate(takers)}
            moves = [
                (month["month"][0], month["city"][s], month["city"][t], wagons, apart[row[s], column[t]])
                for s, t, wagons in nearest_moves(balance, apart, senders, takers)
            ]
        return pd.DataFrame(moves, columns=["month", "from_city", "to_city", "wagons", "distance_m"])

    return cities.groupBy("month").applyInPandas(
        plan, "month date, from_city string, to_city string, wagons bigint, distance_m double"
    )
