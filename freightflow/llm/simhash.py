"""Near-duplicate documents by SimHash.

Fingerprints of 64 bits link at a small number of differing bits.  All such
pairs are found by anchor points: the words of a perfect Hamming code over 31
bits cover every value of a half fingerprint within one bit.  If two
fingerprints differ in at most three bits, one of their halves differs in at
most one, so the anchor next to the first lies within two bits of the second.
Each fingerprint therefore goes to the anchors within two bits of each half,
31 on average, and is compared only with others at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freightflow.llm.components import connected_components
from freightflow.llm.groups import (
    comparable_groups,
    gather_groups,
    linked_to_smallest,
    whole_groups,
)
from freightflow.session import materialize

#: Fingerprints at an anchor that are compared as one group.
TOGETHER = 2_000

# Numbering the bits of a half from 1, a value is a code word if the numbers of
# its set bits XOR to zero; otherwise the result names the bit to flip.
_SYNDROME = np.zeros((4, 256), np.uint8)
for _byte in range(4):
    for _value in range(256):
        for _bit in range(8):
            if _value >> _bit & 1 and 8 * _byte + _bit < 31:
                _SYNDROME[_byte, _value] ^= 8 * _byte + _bit + 1
# Flips that lead to the code words within two bits, by syndrome.
_FLIPS = np.zeros((32, 16), np.int64)
for _s in range(1, 32):
    _pairs = [(i, i ^ _s) for i in range(1, 32) if i < i ^ _s]
    _FLIPS[_s] = [1 << (_s - 1), *((1 << (i - 1)) | (1 << (j - 1)) for i, j in _pairs)]


def simhash(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a whole text over runs of ``shingle`` words.

    Bit i is set if it is set in more than half of the shingles' hashes,
    repeats included.  A shorter text is one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(len(words) - shingle + 1, 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            hashed(joined[a:b], 42)
            for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
        ),
        np.uint64,
        n,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 16_384):
        block = hashes[at : at + 16_384].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def simhash_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a 64-bit SimHash held in a signed long."""

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array([simhash(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)
        )

    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def anchors_near(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within two bits of a half: row numbers and anchors."""
    rows, anchors = [], []
    for half in (0, 1):
        value = (fingerprints.astype(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0x7FFFFFFF
        syndrome = np.zeros(len(value), np.uint8)
        for byte in range(4):
            syndrome ^= _SYNDROME[byte][value >> 8 * byte & 255]
        near = value[:, None] ^ _FLIPS[syndrome]
        # A code word has no other one within two bits.
        used = (syndrome > 0)[:, None] | (np.arange(16) == 0)
        rows.append(np.nonzero(used)[0])
        anchors.append(near[used] | half << 32)
    return np.concatenate(rows), np.concatenate(anchors)


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that join all nodes whose fingerprints are close.

    ``distinct`` has ``node`` and ``fingerprint``, each fingerprint once.  A
    group of close fingerprints gives one link per member, not all pairs.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            rows, anchors = anchors_near(fingerprints)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors),
                    pa.array(batch["node"].to_numpy()[rows]),
                    pa.array(fingerprints[rows]),
                ],
                ["key", "node", "fingerprint"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            node, value = table["node"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            left, right = [], []
            sizes = np.diff(bounds)
            group = np.repeat(np.arange(len(sizes)), sizes)
            small = np.repeat(sizes <= 16, sizes)
            for lag in range(1, 16):
                same = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:])
                near = same[np.bitwise_count(value[same] ^ value[same + lag]) <= max_distance]
                left.append(node[near])
                right.append(node[near + lag])
            for i in np.flatnonzero(sizes > 16):
                own, bits = node[bounds[i] : bounds[i + 1]], value[bounds[i] : bounds[i + 1]]
                linked = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
                left.append(own)
                right.append(linked_to_smallest(own, linked))
            a, b = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    spread_out = distinct.mapInArrow(spread, "key bigint, node bigint, fingerprint bigint")
    groups = gather_groups(comparable_groups(spread_out, TOGETHER))
    return groups.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    fingerprints with at most ``max_distance`` (0 to 3) differing bits, itself
    included.  Null and empty texts have fingerprint zero and link like any
    other.  Equal fingerprints are compared once, whatever their number.  Rows
    without a ``doc_id`` are left out; other columns are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the anchors find pairs that differ in at most three bits")
    hashed = materialize(simhash_documents(docs.where("doc_id IS NOT NULL"), shingle))
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(close_fingerprints(distinct, max_distance))
    labels = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
