"""Removing lines that another document, or the same one, already has.

A line goes if an earlier one is equal or within one edit: a character
inserted, deleted or replaced.  Two such lines agree in their first or in their
last characters, so only lines with a common beginning or end are compared.
There, each line emits all its variants with one character deleted as hashed
keys.  Lines with an equal variant are one edit apart, which is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.bpe import in_slices
from freightflow.llm.groups import comparable_groups, gather_groups, whole_groups
from freightflow.llm.rows import with_own_ids
from freightflow.session import materialize

#: Shorter lines must be equal: one edit would change too much of them.
SHORTEST = 16
#: Lines with a common end that are compared as one group.
TOGETHER = 500

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def end_keys(line: str) -> list[int]:
    """Hashes of a line's ends; lines within one edit share one of them.

    The ends are half as long as a power of two up to the line's length, so
    lines whose lengths differ by one use the same; at a power, both do.
    """
    if len(line) < SHORTEST:
        return []
    power = 1 << (len(line).bit_length() - 2)
    widths = {power, power // 2} if len(line) == 2 * power else {power}
    return [
        xxhash.xxh3_64_intdigest(end, width + side)
        for width in widths
        for side, end in enumerate((line[:width], line[-width:]))
    ]


def deletion_hashes(line: str) -> np.ndarray:
    """Hash of the line, then those of the line without each of its characters."""
    points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(points), _BASE, np.uint64))
        sums = np.append(np.uint64(0), np.cumsum((points + np.uint64(1)) * powers))
        return np.append(sums[-1], sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE)


def within_one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character at most separates two lines."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def near_earlier(lines: list[str]) -> list[int]:
    """Positions of lines within one edit of a line before them."""
    hashes = [deletion_hashes(line) for line in lines]
    owner = np.repeat(np.arange(len(lines)), [len(h) - 1 for h in hashes])
    deleted = np.concatenate([h[1:] for h in hashes])
    position = np.concatenate([np.arange(1, len(h)) for h in hashes]).astype(np.uint64)
    whole = np.array([h[0] for h in hashes])
    partner = np.full(len(lines), len(lines))

    def meet(keys: np.ndarray, owners: np.ndarray, others: np.ndarray, other_owners: np.ndarray) -> None:
        """Note the first owner of an equal key among ``others``."""
        order = np.lexsort((other_owners, others))
        others, other_owners = others[order], other_owners[order]
        at = np.minimum(np.searchsorted(others, keys), len(others) - 1)
        hit = others[at] == keys
        np.minimum.at(partner, owners[hit], other_owners[at[hit]])

    # A replaced character: both lack the character at the same position.
    replaced = deleted ^ (position * np.uint64(0xD6E8FEB86659FD93))
    meet(replaced, owner, replaced, owner)
    # An inserted or deleted one: a variant of one line is the other.
    every = np.arange(len(lines))
    meet(whole, every, deleted, owner)
    meet(deleted, owner, whole, every)
    return [i for i in np.flatnonzero(partner < every) if within_one_edit(lines[i], lines[partner[i]])]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line`` (from 0) of every line that repeats an earlier one.

    Earlier means a smaller ``doc_id``, or an earlier line of the document.  Ids
    must not repeat; ``with_own_ids`` gives such ids to any table.
    Lines of white space alone never count.
    """
    return _repeated_lines(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """``repeated_lines`` of a table with all ids, which is joined with all its columns."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [
                (doc_id, i, xxhash.xxh3_64_intdigest(line), end_keys(line))
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for i, line in enumerate((text or "").split("\n"))
                if line and not line.isspace()
            ]
            if rows:
                ids, numbers, hashes, keys = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                flat = np.array([k for ks in keys for k in ks], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(numbers, pa.int64()),
                        pa.array(np.array(hashes, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    ],
                    ["doc_id", "line", "node", "keys"],
                )

    lines = docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, line bigint, node bigint, keys array<bigint>")
    place = F.struct("doc_id", "line")
    distinct = materialize(
        lines.groupBy("node").agg(
            F.count("*").alias("n"), F.min(F.struct(place.alias("place"), "keys")).alias("first")
        )
    )
    equal = (
        lines.select("doc_id", "line", "node")
        .join(distinct.where("n > 1").select("node", "first.place"), "node")
        .where(place != F.col("place"))
        .select("doc_id", "line")
    )

    keyed = distinct.select("node", "first.place.*", F.explode("first.keys").alias("key"))
    wanted = (
        comparable_groups(keyed, TOGETHER)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line", "key", "low", "high")).alias("wanted"))
    )

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 100):
            rows = pa.StructArray.flatten(batch["wanted"].flatten())
            owner = np.repeat(np.arange(batch.num_rows), batch["wanted"].value_lengths().to_numpy())
            cut_texts = [text.split("\n") for text in batch["text"].to_pylist()]
            found = [cut_texts[i][line] for i, line in zip(owner, rows[0].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), *rows, pa.array(found, pa.string())],
                ["doc_id", "line", "key", "low", "high", "text"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            texts, near = table["text"].to_pylist(), []
            order = np.lexsort((table["line"].to_numpy(), table["doc_id"].to_numpy()))
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            order = order[np.argsort(group[order], kind="stable")]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = order[start:end]
                near += [own[i] for i in near_earlier([texts[i] for i in own])]
            if near:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table[c].to_numpy()[near]) for c in ("doc_id", "line")], ["doc_id", "line"]
                )

    candidates = wanted.join(docs, "doc_id").mapInArrow(
        texts_of, "doc_id bigint, line bigint, key bigint, low bigint, high bigint, text string"
    )
    close = gather_groups(candidates).mapInArrow(compare, "doc_id bigint, line bigint")
    return equal.unionByName(close)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without the lines that repeat an earlier one.

    Returns ``doc_id``; ``n_lines`` of the whole text; ``removed``, the numbers
    of the lines taken out, in order; and ``text``, the others.  A null text
    stays null.  Rows that share an id are documents of their own, in the order
    of the table, and those without one come last; other columns are left out.
    """
    docs = with_own_ids(docs.select("doc_id", "text"))
    # Both joins with the texts take the same columns, so Spark shuffles the texts once.
    docs = docs.select(F.col("row").alias("doc_id"), "text", F.col("doc_id").alias("given_id")).where("doc_id IS NOT NULL")
    repeated = _repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    lines = F.split("text", "\n")
    numbered = F.arrays_zip(lines.alias("text"), F.sequence(F.lit(0), F.size(lines) - 1).cast("array<bigint>").alias("line"))
    kept = F.filter(numbered, lambda x: ~F.array_contains(F.col("removed"), x["line"]))
    return (
        docs.join(repeated, "doc_id", "left")
        .select(
            F.col("given_id").alias("doc_id"),
            F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("removed", F.array().cast("array<bigint>")).alias("removed"),
            F.when(F.col("removed").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda x: x["text"]), "\n"))
            .alias("text"),
        )
    )
