"""Packing documents into fixed-length token sequences.

Bin packing over token counts needs no more than a histogram: with a capacity
of 2,048 tokens there are at most 2,048 different lengths, however many
documents there are.  The plan is therefore made from counts per length, and
Spark then places every piece by its rank among the pieces of its length.

The plan follows the linear grouping scheme.  Large lengths, in descending
order, are cut into groups of equal cardinality and rounded up to the largest
of their group, which leaves a few sizes.  A linear program over patterns of
these sizes says how often to use each pattern.  Actual lengths then take the
places of the rounded ones, and small ones fill the gaps by best fit.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freightflow.llm.bpe import share_vocabulary, word_bpe
from freightflow.session import materialize

#: Pieces that one task ranks at most, roughly.
RANKED_TOGETHER = 1_000_000

PIECE = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def document_pieces(
    docs: DataFrame, path: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode whole documents and cut those longer than ``capacity``.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  One row per piece: ``doc_id, piece, start, length,
    ids_crc32``, the checksum being that of the ids as little-endian 32-bit
    integers.
    """
    model = share_vocabulary(docs.sparkSession, path)
    end = np.int32(end_id).tobytes()

    @arrow_udf(PIECE)
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(model.value)
        for batch in texts:
            rows, ends = [], [0]
            for ids in bpe.encode_all(batch.to_pylist()):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                ends.append(len(rows))
            piece, start, length, crc = zip(*rows, strict=True)
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()),
                pa.StructArray.from_arrays(
                    [
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    ["piece", "start", "length", "ids_crc32"],
                ),
            )

    return docs.select("doc_id", F.inline(cut(F.col("text"))))


def best_patterns(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[float, list[int]]]:
    """Solve the cutting-stock linear program over a few sizes.

    Returns how often to use each pattern, and the pattern as a count per
    size.  Patterns are generated on demand: each round prices the sizes by
    the dual solution and adds the most valuable pattern that fits.
    """
    k = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    inverse = np.diag(1 / basis.diagonal())
    amounts = inverse @ np.array(demand, float)
    for _ in range(20 * k):
        prices = inverse.sum(0)
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        order = sorted(range(k), key=sizes.__getitem__)
        smallest = sizes[order[0]]
        ascending = np.array([sizes[i] for i in order])
        priced = np.array([prices[i] for i in order])
        for room in range(smallest, capacity + 1):
            fits = np.searchsorted(ascending, room, "right")
            gains = value[room - ascending[:fits]] + priced[:fits]
            best = int(gains.argmax())
            if gains[best] > value[room - 1] + 1e-12:
                value[room], choice[room] = gains[best], best
            else:
                value[room] = value[room - 1]
        if value[capacity] <= 1 + 1e-7:
            break
        pattern, room = np.zeros(k), capacity
        while room >= smallest:
            if choice[room] < 0 or value[room] == value[room - 1]:
                room -= 1
                continue
            pattern[order[choice[room]]] += 1
            room -= sizes[order[choice[room]]]
        # Let the new pattern replace the one that runs out first.
        direction = inverse @ pattern
        ratios = np.where(direction > 1e-9, amounts / np.maximum(direction, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
        amounts[leaving] = ratios[leaving]
        basis[:, leaving] = pattern
        inverse = np.linalg.inv(basis)
    return [(float(x), basis[:, i].astype(int).tolist()) for i, x in enumerate(amounts) if x > 1e-9]


class PackingPlan:
    """Places for counts of lengths: runs of equal pieces in consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 20, large: float = 1 / 3) -> None:
        self.capacity = capacity
        self.places: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._left = Counter({length: n for length, n in counts.items() if n > 0})
        self._placed: Counter = Counter()
        #: Runs of sequences (first, how many) by the room that they have left.
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._place_large(groups, large * capacity)
        self._best_fit()

    def _put(self, length: int, first: int, n: int, offset: int) -> None:
        """Give the next ``n`` pieces of a length a place in one sequence each."""
        self.places.append((length, self._placed[length], n, first, offset))
        self._placed[length] += n
        self._left[length] -= n

    def _place_large(self, groups: int, above: float) -> None:
        large = sorted((x for x in self._left if x > above), reverse=True)
        total = sum(self._left[x] for x in large)
        if not total:
            return
        # Runs of lengths in each group of equal cardinality; the first is the size.
        members: list[list[list[int]]] = [[]]
        room = per_group = -(-total // groups)
        for length in large:
            n = self._left[length]
            while n:
                if not room:
                    members.append([])
                    room = per_group
                taken = min(n, room)
                members[-1].append([length, taken])
                n, room = n - taken, room - taken
        sizes: dict[int, list[list[int]]] = {}
        for runs in members:
            sizes.setdefault(runs[0][0], []).extend(runs)
        demand = [sum(n for _, n in runs) for runs in sizes.values()]
        streams = list(sizes.values())
        for times, pattern in best_patterns(list(sizes), demand, self.capacity):
            self._use_pattern(int(times), pattern, streams)

    def _use_pattern(self, times: int, pattern: list[int], streams: list[list[list[int]]]) -> None:
        """Fill ``times`` new sequences with actual lengths in place of the rounded ones."""
        if not times:
            return
        runs = [(self.sequences, times, 0)]
        self.sequences += times
        for group, slots in enumerate(pattern):
            for _ in range(slots):
                filled = []
                for first, n, used in runs:
                    while n and streams[group]:
                        length, available = run = streams[group][0]
                        taken = min(n, available)
                        self._put(length, first, taken, used)
                        filled.append((first, taken, used + length))
                        first, n = first + taken, n - taken
                        run[1] -= taken
                        if not run[1]:
                            streams[group].pop(0)
                    if n:
                        filled.append((first, n, used))
                runs = filled
        for first, n, used in runs:
            self._open[self.capacity - used].append((first, n))

    def _best_fit(self) -> None:
        """Put what is left, longest first, where the least room remains."""
        for length in sorted((x for x, n in self._left.items() if n), reverse=True):
            while self._left[length]:
                room = min((r for r, runs in self._open.items() if runs and r >= length), default=None)
                if room is None:
                    room = self.capacity
                    new = -(-self._left[length] // (self.capacity // length))
                    self._open[room].append((self.sequences, new))
                    self.sequences += new
                first, n = self._open[room].pop()
                taken = min(n, self._left[length])
                if taken < n:
                    self._open[room].append((first + taken, n - taken))
                self._put(length, first, taken, self.capacity - room)
                self._open[room - length].append((first, taken))


def packing_plan(counts: dict[int, int], capacity: int, groups: int) -> PackingPlan:
    """The plan with the fewest sequences among a few limits for large lengths."""
    plans = [PackingPlan(counts, capacity, groups, large) for large in (1 / 2, 1 / 3, 1 / 4)]
    return min(plans, key=lambda plan: plan.sequences)


def ranked(pieces: DataFrame, buckets: int) -> DataFrame:
    """Add ``rank``, counted from 0 among the pieces of each length.

    A frequent length is ranked in hash buckets whose totals are added up, so
    no task sorts all of its pieces.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))
    pieces = pieces.withColumn("bucket", bucket)
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(
        "length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (
        pieces.withColumn("within", F.row_number().over(within) - 1)
        .join(first, ["length", "bucket"])
        .withColumn("rank", F.col("first") + F.col("within"))
        .drop("bucket", "first", "within")
    )


def pack_documents(
    docs: DataFrame,
    path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    groups: int = 20,
) -> DataFrame:
    """Place every document in token sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``:
    the pieces of ``document_pieces`` and where each lies.  Pieces in a
    sequence follow each other without gaps from offset 0.  An empty table
    gives an empty result, and repeated rows are packed once each.  Of the
    input only ``doc_id`` and ``text`` are used.
    """
    spark = docs.sparkSession
    pieces = materialize(document_pieces(docs, path, capacity, end_id))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity, groups)
    places = spark.createDataFrame(
        pd.DataFrame(
            plan.places, columns=["length", "first_rank", "n", "first_sequence", "offset"]
        ).astype("int64"),
        "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint",
    )
    buckets = 1 + sum(counts.values()) // RANKED_TOGETHER
    # The plan's size depends on the capacity, not on the number of documents.
    return (
        ranked(pieces, buckets)
        .alias("p")
        .join(
            F.broadcast(places).alias("q"),
            (F.col("p.length") == F.col("q.length"))
            & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("n")),
        )
        .select(
            "doc_id",
            "piece",
            "start",
            "p.length",
            "ids_crc32",
            (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
            "offset",
        )
    )


def packed_sequences(docs: DataFrame, packed: DataFrame, path: str | None = None, end_id: int = 0) -> DataFrame:
    """The token ids of every packed sequence, for writing: ``sequence_id, tokens``.

    ``packed`` is the result of ``pack_documents`` for the same documents,
    whose ids must not repeat.
    """
    from freightflow.llm.bpe import encode_documents

    tokens = F.concat("tokens", F.array(F.lit(end_id)))
    part = F.slice(tokens, F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return (
        packed.join(encode_documents(docs, path), "doc_id")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", part.alias("ids")))).alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("tokens"))
    )
