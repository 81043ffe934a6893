"""Choosing corridors so that every lane is served once.

Corridors overlap: a lane may count in many of them, so their tons cannot be
added up.  A service plan takes them heaviest first.  Each chosen corridor
takes its lanes, and the others are worth less by what they share with it.

A corridor that is heaviest on each of its lanes is chosen before any that it
shares a lane with, whatever happens elsewhere.  All such corridors are
therefore taken at once, which gives the same plan as one at a time in far
fewer rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightflow.session import materialize

CORRIDOR = ["origin_center", "dest_center"]
LANE = ["origin_city", "dest_city"]


def served_lanes(members: DataFrame, threshold: float = 300_000) -> DataFrame:
    """The lanes that each chosen corridor takes: CORRIDOR, LANE, tons and ``corridor_tons``.

    ``members`` has a row per corridor and lane with the lane's tons.  The
    heaviest corridor by lanes not yet taken is next, ties by the names of its
    centres; it stops when none has more than ``threshold`` tons left.  Sums
    are compared to a thousandth of a ton.
    """
    of_corridor = Window.partitionBy(*CORRIDOR)
    left = materialize(members.select(*CORRIDOR, *LANE, "tons"))
    # If taking a lane could make a corridor heavier, only the heaviest of all is sure to come next.
    by_lane = left.where("tons < 0").isEmpty()
    rivals = Window.partitionBy(*(LANE if by_lane else [F.lit(0)]))
    rounds: list[DataFrame] = []
    while True:
        weighed = left.withColumn("corridor_tons", F.round(F.sum("tons").over(of_corridor), 3))
        if by_lane:
            # What has too little left stays below the threshold.
            weighed = weighed.where(F.col("corridor_tons") > threshold)
        order = F.struct(-F.col("corridor_tons"), *CORRIDOR)
        heaviest = F.min(order).over(rivals) == order
        state = materialize(
            weighed.withColumn("heaviest", heaviest)
            .withColumn("chosen", F.min("heaviest").over(of_corridor) & (F.col("corridor_tons") > threshold))
            .drop("heaviest")
        )
        chosen = state.where("chosen").drop("chosen").withColumn("round", F.lit(0 if by_lane else len(rounds)))
        if rounds and chosen.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(chosen)
        left = state.where("NOT chosen").select(*left.columns).join(chosen.select(*LANE), LANE, "left_anti")


def service_plan(served: DataFrame) -> DataFrame:
    """The chosen corridors in order: ``position``, CORRIDOR, ``lanes`` and ``tons``."""
    corridors = served.groupBy(*CORRIDOR).agg(
        F.first("round").alias("round"),
        F.first("corridor_tons").alias("corridor_tons"),
        F.count(F.lit(1)).alias("lanes"),
        F.sum("tons").alias("tons"),
    )
    # One row per chosen corridor: at most all tons divided by the threshold.
    order = Window.orderBy("round", F.desc("corridor_tons"), *CORRIDOR)
    return corridors.select(F.row_number().over(order).alias("position"), *CORRIDOR, "lanes", "tons")
