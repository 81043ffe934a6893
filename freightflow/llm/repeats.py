"""Finding and removing long passages that occur more than once.

Every string of ``length`` bytes that repeats holds an anchor: the 32 bytes
with the smallest hash in it.  Equal strings have equal anchors, so it is
enough to compare texts around the anchors that several places share.

The text around an anchor is its context: all strings of ``length`` bytes that
hold the anchor, which differ in how far back of it they start.  Contexts that
are equal throughout are repeats as a whole and are counted, not compared.  For
the others the range of starts is cut into parts.  What all strings of a part
have in common tells which contexts can share one of them, and these are cut
further until they are equal throughout or alone.  Every shared anchor is
treated alike, whether few or very many contexts hold it, so the work grows
with the number of contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freightflow.llm.bpe import in_slices
from freightflow.session import new_run_dir

#: Bytes of an anchor.
ANCHOR = 32
#: Contexts that a task cuts into parts at a time.
TOGETHER = 5000
#: Parts into which a range of starts is cut.
PARTS = 4
#: Starts of a range up to which it carries the bytes by which its strings differ.
CARRIED = 16

_RANGE = (
    "doc_id bigint, place bigint, low bigint, high bigint, key bigint, node bigint, single boolean, around binary"
)

_BYTE_HASHES = np.random.default_rng(3).integers(1, 2**63, 256).astype(np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))


def _hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (a power of two) from every position, by doubling the width."""
    hashes, width = _BYTE_HASHES[raw], 1
    while width < size:
        hashes = hashes[:-width] * _MULTIPLIER + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


@lru_cache(4)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, from itself on."""
    return np.full(size, base).cumprod()


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (a ufunc) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = least(values[:-done], values[done:])
        done *= 2
    return least(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, raw = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def anchors(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes within a text."""
    if len(raw) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = _hashes(raw, ANCHOR)
    width = length - ANCHOR + 1
    smallest = _sliding(hashes, width, np.minimum)
    # Strings that reach into the next text do not count.
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(smallest)]
    smallest[np.arange(length, length + len(smallest)) > ends] = 0
    # A position counts if it is the smallest of any string that holds it.
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.concatenate([edge, smallest, edge]), width, np.maximum)
    at = np.flatnonzero(hashes == highest)
    return at, hashes[at]


class Contexts:
    """Ranges of strings of ``length`` bytes around places in joined texts.

    A range holds the strings that start ``low`` to ``high`` bytes back of
    ``at``, as far as they lie within the text from ``begin`` to ``end``.
    """

    def __init__(self, raw: np.ndarray, length: int):
        self.length = length
        # Weighted sums of short hashes give the hash of any stretch as a difference.
        short = _hashes(raw, 8)
        size = 1 << len(short).bit_length()
        self.sums = np.concatenate([np.zeros(1, np.uint64), (short * _powers(_MULTIPLIER, size)[: len(short)]).cumsum()])
        self.back = _powers(_INVERSE, size)

    def _digest(self, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``first`` to ``last`` and of where ``at`` lies in them."""
        found = (self.sums[last - 7] - self.sums[first]) * self.back[first]
        found ^= found >> np.uint64(32)
        found = (found + ((at - first) * 4096 + last - first).astype(np.uint64)) * _MULTIPLIER
        return found ^ (found >> np.uint64(29))

    def common(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hash of the bytes that all strings of a range hold."""
        return self._digest(at, at - low, at - high + self.length)

    def whole(self, at, begin, end, low, high) -> np.ndarray:
        """Hash of the bytes that any string of a range holds."""
        return self._digest(at, np.maximum(at - high, begin), np.minimum(at - low + self.length, end))

    def parts(self, at, begin, end, low, high) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut each range: the row that a part comes from, and its ``low`` and ``high``."""
        step = -(-(high - low + 1) // PARTS)
        lows = low[:, None] + np.arange(PARTS) * step[:, None]
        highs = np.minimum(lows + step[:, None] - 1, high[:, None])
        # Leave out parts without a string that lies within the text.
        first = np.maximum(at[:, None] - highs, begin[:, None])
        last = np.minimum(at[:, None] - lows + self.length, end[:, None])
        rows, part = np.nonzero((lows <= highs) & (last - first >= self.length))
        return rows, lows[rows, part], highs[rows, part]


def _anchor_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of all strings around each anchor of the texts.

    Returns ``doc_id, place, low, high``; ``key``, which ranges have in common
    if they can share a string; ``node``, which they have in common with a
    range of the same key if they are equal; ``single``, whether it is still
    open if the range is a repeat; and ``around``, null or the bytes for ``_parts``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 100):
            raw, bounds = _joined(batch["text"])
            at, keys = anchors(raw, bounds, length)
            if not len(at):
                continue
            text = np.searchsorted(bounds, at, "right") - 1
            low, high = np.zeros(len(at), np.int64), np.full(len(at), length - ANCHOR)
            nodes = Contexts(raw, length).whole(at, bounds[text], bounds[text + 1], low, high)
            doc_id, single = batch["doc_id"].take(pa.array(text)), np.ones(len(at), bool)
            yield _range_batch(doc_id, at - bounds[text], low, high, keys, nodes, single)

    return docs.mapInArrow(find, _RANGE)


def _range_batch(doc_id: pa.Array, place, low, high, keys, nodes, single, around: pa.Array | None = None) -> pa.RecordBatch:
    columns = map(pa.array, (place, low, high, keys.view(np.int64), nodes.view(np.int64), single))
    around = pa.nulls(len(place), pa.binary()) if around is None else around
    return pa.RecordBatch.from_arrays(
        [doc_id, *columns, around], ["doc_id", "place", "low", "high", "key", "node", "single", "around"]
    )


def _parts(
    batches: Iterator[pa.RecordBatch], length: int, carried: int | None, together: int
) -> Iterator[pa.RecordBatch]:
    """The parts of ranges, in the columns of ``_anchor_ranges``.

    ``around`` holds the bytes of all strings of a range.  Ranges with the same
    key need not compare what all their strings have in common, so most of that
    may be left out: ``length`` is what remains of a string.  With ``carried``,
    the parts get such bytes too, shortened to strings of that length.
    """
    for batch in in_slices(batches, together):
        if not batch.num_rows:
            continue
        raw, bounds = _joined(batch["around"])
        place, low, high = (batch[name].to_numpy() for name in ("place", "low", "high"))
        at = bounds[:-1] + np.minimum(place, high)
        contexts = Contexts(raw, length)
        rows, low, high = contexts.parts(at, bounds[:-1], bounds[1:], low, high)
        at, begin, end = at[rows], bounds[rows], bounds[rows + 1]
        keys = batch["key"].to_numpy().view(np.uint64)[rows] + contexts.common(at, low, high)
        nodes = contexts.whole(at, begin, end, low, high)
        around = None
        if carried:
            text = raw.tobytes()
            edges = (
                np.maximum(at - high, begin),
                at - high + carried,
                at - high + length,
                np.minimum(at - low + length, end),
            )
            edges = zip(*(edge.tolist() for edge in edges), strict=True)
            around = pa.array([text[a:b] + text[c:d] for a, b, c, d in edges], pa.binary())
        single = batch["single"].to_numpy(zero_copy_only=False)[rows]
        yield _range_batch(batch["doc_id"].take(pa.array(rows)), place[rows], low, high, keys, nodes, single, around)


def _told_apart(ranges: DataFrame) -> DataFrame:
    """Ranges that are equal to others, and one of each kind that may share a string with others.

    Adds ``repeat``, whether the whole range is newly found to be equal to
    another, and ``mixed``, whether its parts are still to be told apart.
    ``single`` stays true where only some of the strings can still be repeats.
    """
    equal = Window.partitionBy("key", "node").orderBy("doc_id", "place")
    every = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_key = Window.partitionBy("key")
    folder = new_run_dir(ranges.sparkSession, "repeats")
    (
        ranges.repartition("key")
        .withColumns({"copies": F.count("*").over(every), "first": F.row_number().over(equal) == 1})
        .withColumns({"repeat": F.expr("single AND copies > 1"), "single": F.expr("single AND copies = 1")})
        .withColumns({"kinds": F.count_if("first").over(same_key), "open": F.bool_or("single").over(same_key)})
        .withColumn("mixed", F.expr("first AND kinds > 1 AND open"))
        .where("repeat OR mixed")
        .withColumn("around", F.expr("IF(mixed, around, NULL)"))
        .drop("node", "copies", "first", "kinds", "open")
        .write.parquet(folder, compression="zstd")
    )
    return ranges.sparkSession.read.parquet(folder)


def _with_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The ranges that are ``wanted`` of each text, with the bytes of their strings as ``around``."""
    for batch in in_slices(batches, 100):
        rows = pa.StructArray.flatten(batch["wanted"].flatten())
        texts = np.repeat(np.arange(batch.num_rows), batch["wanted"].value_lengths().to_numpy())
        raw = [(text or "").encode() for text in batch["text"].to_pylist()]
        place, low, high = (column.to_numpy() for column in rows[:3])
        starts, ends = np.maximum(place - high, 0), place - low + length
        around = [raw[i][a:b] for i, a, b in zip(texts.tolist(), starts.tolist(), ends.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(texts)), *rows, pa.array(around, pa.binary())],
            ["doc_id", "place", "low", "high", "key", "single", "around"],
        )


def _shared_ranges(docs: DataFrame, length: int) -> DataFrame:
    """All ranges that ``_told_apart`` finds, from whole contexts down to single strings.

    Wide ranges are cut where their texts are read.  Narrow ones carry the few
    bytes that matter, which spares reading the texts again.
    """
    together = TOGETHER
    found = ranges = _told_apart(_anchor_ranges(docs, length))
    starts, size = length - ANCHOR + 1, length
    while starts > 1:
        mixed = ranges.where("mixed")
        if mixed.isEmpty():
            break
        starts = -(-starts // PARTS)
        # The hashes take at least 8 bytes that all strings have in common.
        carried = starts + 7 if 1 < starts <= CARRIED else None
        if size == length:
            wanted = F.collect_list(F.struct("place", "low", "high", "key", "single")).alias("wanted")
            rows = mixed.groupBy("doc_id").agg(wanted).join(docs, "doc_id")

            def cut(batches: Iterator[pa.RecordBatch], carried=carried) -> Iterator[pa.RecordBatch]:
                return _parts(_with_bytes(batches, length), length, carried, together)
        else:
            rows = mixed

            def cut(batches: Iterator[pa.RecordBatch], size=size, carried=carried) -> Iterator[pa.RecordBatch]:
                return _parts(batches, size, carried, together)

        ranges = _told_apart(rows.mapInArrow(cut, _RANGE))
        found = found.unionByName(ranges)
        size = carried or size
    return found.drop("around")


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Places of all passages of at least ``length`` bytes that occur elsewhere too.

    Returns ``doc_id, start, end`` in bytes of the UTF-8 text; places may
    overlap, and together they cover each byte of every repeated string of
    ``length`` bytes.  Both places may lie in one document.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    return _shared_ranges(docs, length).where("repeat").select(
        "doc_id",
        F.greatest(F.col("place") - F.col("high"), F.lit(0)).alias("start"),
        (F.col("place") - F.col("low") + length).alias("end"),
    )


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of texts in order, with those of one text that overlap or touch as one."""
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    return text[new], start[new], end[np.append(new[1:], True)[: len(new)]]


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the passages that ``repeated_passages`` finds.

    Returns ``doc_id``; ``n_bytes``, the size of the whole text; ``removed``,
    the stretches taken out (start and end in bytes, disjoint, in order); and
    ``kept``, the remaining bytes, and ``text``, their whole characters.  All places of a passage go, the first one
    too.  A null or empty text stays empty.  Ids must not repeat; rows without
    one are left out, and so are other columns.
    """
    places = repeated_passages(docs, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("places")
    )

    @arrow_udf("struct<n_bytes: bigint, removed: array<struct<start: bigint, end: bigint>>, kept: binary, text: string>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        raw, bounds = _joined(texts)
        text = np.repeat(np.arange(len(texts)), places.value_lengths().fill_null(0).to_numpy())
        start, end = (np.asarray(column) for column in places.flatten().flatten())
        text, start, end = _merged(text, bounds[text] + start, np.minimum(bounds[text] + end, bounds[text + 1]))
        # What is kept lies between the stretches of all texts in a row.
        edges = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(raw)]])
        stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        gone = np.bincount(text, end - start, len(texts)).astype(np.int64)
        kept_bounds = np.append(0, np.cumsum(np.diff(bounds) - gone)).tolist()
        all_kept = raw[stays].tobytes()
        kept = [all_kept[a:b] for a, b in pairwise(kept_bounds)]
        span = pa.StructArray.from_arrays(
            [pa.array(start - bounds[text]), pa.array(end - bounds[text])], ["start", "end"]
        )
        firsts = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(firsts), span),
                pa.array(kept, pa.binary()),
                # A cut may split a character; the text leaves out what remains of it.
                pa.array([part.decode(errors="ignore") for part in kept], pa.string()),
            ],
            ["n_bytes", "removed", "kept", "text"],
        )

    return (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", "text")
        .join(places, "doc_id", "left")
        .select("doc_id", cut(F.col("text"), F.col("places")).alias("cut"))
        .select("doc_id", "cut.*")
    )
