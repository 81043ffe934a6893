"""Comparing the rows of many groups, however large one of them is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The columns that name a group.
GROUP = ("key", "low", "high")


def comparable_groups(rows: DataFrame, limit: int) -> DataFrame:
    """Rows whose ``key`` another row shares, cut into groups of bounded size.

    ``rows`` has ``key`` and ``node``.  A group of up to ``limit`` rows stays
    whole.  A larger one is dealt into blocks by node, and every pair of blocks
    becomes a group of its own, so any two rows of a key still meet.  Adds
    ``block``, the row's own, and ``low`` and ``high``, the two that meet.  Two
    rows of one block meet several times, but once where ``low = high``.
    """
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = shared.select("key", F.ceil(F.col("n") / limit).cast("long").alias("blocks"))
    return (
        rows.join(blocks, "key")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def gather_groups(rows: DataFrame, keys: tuple[str, ...] = GROUP) -> DataFrame:
    """Bring the rows of each group together, next to each other, in one task."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: tuple[str, ...] = GROUP
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never cut a group, with the bounds of the groups in each.

    ``batches`` come from ``gather_groups``.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = group_bounds(batch, keys)
        if held and all(held[-1][k][-1].as_py() == batch[k][0].as_py() for k in keys):
            if len(bounds) == 2:
                held.append(batch)
                continue
            cut = int(bounds[1])
        else:
            cut = 0
        if cut:
            held.append(batch.slice(0, cut))
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield table, group_bounds(table, keys)
        last = int(bounds[-2])
        if last > cut:
            table = pa.Table.from_batches([batch.slice(cut, last - cut)])
            yield table, group_bounds(table, keys)
        held = [batch.slice(max(last, cut))]
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, group_bounds(table, keys)


def group_bounds(rows: pa.RecordBatch | pa.Table, keys: tuple[str, ...] = GROUP) -> np.ndarray:
    """Start of each group, and the number of rows."""
    changes = np.zeros(rows.num_rows, bool)
    changes[0] = True
    for key in keys:
        values = np.asarray(rows[key])
        changes[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changes), rows.num_rows)


def linked_to_smallest(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest node that each row reaches through a symmetric matrix of links."""
    label = nodes
    while True:
        new = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(1))
        if (new == label).all():
            return label
        label = new
