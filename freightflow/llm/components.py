"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the smallest of them and ``a``."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``edges`` holds pairs ``a, b`` of integers in any order and number; nodes
    without an edge to another node are left out.  Each round first hangs the
    larger neighbours of every node on its smallest one and then does the same
    with the smaller neighbours.  The graph becomes a set of stars after a few
    rounds, each kept in the checkpoint folder.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        both = edges.select(F.inline(_pairs(("a", "b"), ("b", "a"))))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _to_smallest(larger.distinct())
        edges = materialize(
            smaller.select(F.inline(_pairs(("a", "least"), ("b", "least")))).where("a <> b").distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _pairs(*pairs: tuple[str, str]) -> Column:
    return F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))
