"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by a few rounds of random sign flips and the fast Hadamard
transform.  Its hash is the axis that it then points along, and a bucket is
named by several such hashes.  Each vector also enters the buckets that it
nearly fell into, so close vectors meet in one of the tables with high
probability.  Every pair that meets is checked by its cosine in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.components import connected_components
from freightflow.llm.groups import (
    comparable_groups,
    gather_groups,
    group_bounds,
    linked_to_smallest,
    whole_groups,
)
from freightflow.session import materialize

#: Vectors of a bucket that are compared as one group.
TOGETHER = 1_000
#: Vectors that are hashed at a time.
HASHED_TOGETHER = 500
#: Links whose buckets are looked up at a time, roughly.
LINKS_TOGETHER = 100_000


def fast_hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each column; the height is a power of two."""
    height, n = x.shape
    step = 1
    while step < height:
        pairs = x.reshape(height // (2 * step), 2, step, n)
        x = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], 1).reshape(height, n)
        step *= 2
    return x


def buckets(vectors: np.ndarray, table: int, tables: int, hashes: int, seed: int = 7) -> np.ndarray:
    """Buckets of each vector in one of the tables: a row of their own, then rows of the nearest others.

    A further bucket replaces one of the ``hashes`` by its second choice.
    """
    n, width = vectors.shape
    wide = 1 << max(width - 1, 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, wide, 1))[table]
    out = np.empty((1 + hashes, n), np.int64)
    for at in range(0, n, HASHED_TOGETHER):
        part = vectors[at : at + HASHED_TOGETHER]
        # One vector a column, so that every step adds long rows.
        padded = np.zeros((wide, len(part)))
        padded[:width] = part.T
        columns = np.arange(len(part))
        best, second = [], []
        for flips in signs:
            rotated = padded
            for flip in flips:
                rotated = fast_hadamard(rotated * flip)
            size = np.abs(rotated)
            for choices in (best, second):
                axis = size.argmax(0)
                choices.append(2 * axis + (rotated[axis, columns] < 0))
                size[axis, columns] = -1
        for probe in range(1 + hashes):
            # Vectors of another width never share a bucket.
            name = np.full(len(part), width * tables + table, np.int64)
            for i in range(hashes):
                name = name * 2 * wide + (second if probe == i + 1 else best)[i]
            out[probe, at : at + len(part)] = name
    return out


def _by_width(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    """The rows of each width of ``embedding``, with their vectors.

    Each vector is divided by its largest component so that squares stay finite.
    """
    widths = np.asarray(pc.list_value_length(rows["embedding"]))
    for width in np.unique(widths):
        same = rows.filter(pa.array(widths == width))
        vectors = np.asarray(pc.list_flatten(same["embedding"])).reshape(-1, width)
        yield same, vectors / np.abs(vectors).max(1, keepdims=True)


def first_shared(vectors: np.ndarray, i: np.ndarray, j: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """The first bucket that the vectors ``i`` and ``j`` share, pair by pair.

    Most close pairs meet in one of the first tables, so a table is only
    hashed for vectors of pairs that have not met yet.
    """
    none = np.iinfo(np.int64).max
    first = np.full(len(i), none)
    apart = np.arange(len(i))
    names = np.empty((1 + hashes, len(vectors)), np.int64)
    for table in range(tables):
        one, two = i[apart], j[apart]
        needed = np.zeros(len(vectors), bool)
        needed[one] = needed[two] = True
        names[:, needed] = buckets(vectors[needed], table, tables, hashes)
        one, two = names[:, one], names[:, two]
        shared = np.logical_or.reduce([one == name for name in two])
        first[apart] = np.where(shared, one, none).min(0)
        apart = apart[first[apart] == none]
        if not len(apart):
            break
    return first


def near_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tables: int = 12, hashes: int = 3
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold`` that were found, ``component_id`` is the smallest ``vec_id``
    reachable over such links, and the vector that bears it is ``kept``.
    Equal vectors are compared once and counted fully.  A vector that is null,
    zero, or has null or non-finite components links with nothing, and so do
    vectors of different widths.  Other columns are ignored.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (
        F.coalesce(F.size(value) > 0, F.lit(False))
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    all_rows = embeddings.select("vec_id", F.when(sound, value).alias("embedding"))
    distinct = materialize(
        all_rows.where("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, vectors in _by_width(batch):
                names = np.concatenate([buckets(vectors, table, tables, hashes) for table in range(tables)])
                # All buckets of a vector next to each other, which compress best.
                nodes = np.repeat(np.asarray(same["node"]), len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names.T.ravel()), pa.array(nodes)], ["key", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in whole_groups(batches):
            for same, vectors in _by_width(rows):
                yield linked_rows(same, vectors)

    def linked_rows(rows: pa.Table, vectors: np.ndarray) -> pa.RecordBatch:
        """Every row with links in its group: the smallest node that it reaches there, and its new links."""
        key, node, copies, block, low, high = (
            np.asarray(rows[c]) for c in ("key", "node", "copies", "block", "low", "high")
        )
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        smallest, links = node.copy(), np.zeros(len(node), np.int64)
        found, held, n_held = [], [], 0

        def count_held() -> None:
            """Count each link in the first bucket that its two vectors share."""
            i, j = (np.concatenate(ends) for ends in zip(*held, strict=True))
            once = first_shared(vectors, i, j, tables, hashes) == key[i]
            once &= (block[i] != block[j]) | (low[i] == high[i])
            i, j = i[once], j[once]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])

        for start, end in pairwise(group_bounds(rows).tolist()):
            group = unit[start:end]
            linked = group @ group.T >= threshold
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            own = np.flatnonzero(linked.any(1))
            linked = linked[np.ix_(own, own)]
            own += start
            smallest[own] = linked_to_smallest(node[own], linked)
            found.append(own)
            i, j = np.nonzero(np.triu(linked))
            held.append((own[i], own[j]))
            n_held += len(i)
            if n_held >= LINKS_TOGETHER:
                count_held()
                held, n_held = [], 0
        if held:
            count_held()
        own = np.concatenate(found) if found else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(x[own]) for x in (node, smallest, links)], ["a", "b", "links"]
        )

    keys = distinct.select("node", "embedding").mapInArrow(spread, "key bigint, node bigint")
    groups = gather_groups(comparable_groups(keys, TOGETHER).join(distinct, "node"))
    links = materialize(groups.mapInArrow(compare, "a bigint, b bigint, links bigint"))
    labels = (
        distinct.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        all_rows.join(labels, "embedding", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
