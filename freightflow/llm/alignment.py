"""Aligning the tokens of two tokenizers, text by text and over a corpus.

Two tokenizers cut the same bytes in different places.  Where both cut, a
group of aligned tokens ends; within a group, every token is linked to those
of the other tokenizer that share bytes with it.  How often two token ids are
linked in the whole corpus tells which tokens stand for each other.

Copies of a text have the same tokens, so texts are first reduced to distinct
ones.  Each is tokenised and aligned once, and counts for all of its copies.
The texts of a block, a few megabytes, share a table of their distinct pairs.
Only these tables are added up over the corpus, and the sums go back to their
blocks, so that no single link is ever sorted or joined.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightflow.llm.bpe import byte_characters, vocabulary_file
from freightflow.session import new_run_dir

#: Bytes of text that share a table of pairs, roughly.
BLOCK = 4_000_000
#: Bytes of text that are tokenised at once, roughly.
TOGETHER = 400_000
#: Parts that the documents of one text are spread over when its measures join them.
SALTS = 64
#: Ids of the second tokenizer are below this.
_IDS = 1 << 20

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Tokens(NamedTuple):
    """A tokenizer and the bytes that each of its ids stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    spelled: list[bytes]
    lengths: np.ndarray


@lru_cache(maxsize=2)
def byte_level_tokens(vocabulary: str) -> _Tokens:
    """A byte-level vocabulary, given as the content of its JSON file; texts get a space in front."""
    model = json.loads(vocabulary)
    byte = byte_characters()
    special = {token["id"] for token in model.get("added_tokens", ())}
    ids = {i: bytes(byte[c] for c in token) for token, i in model["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, mergeable_ranks={token: i for i, token in ids.items()}, special_tokens={}
    )
    spelled = [ids.get(i, b"") for i in range(max(ids) + 1)]
    return _Tokens(
        lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], spelled, np.array([*map(len, spelled)])
    )


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> _Tokens:
    """A sentence-piece model, given as the content of its file."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spell(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    spelled = [spell(i) for i in range(pieces.get_piece_size())]
    return _Tokens(lambda texts: pieces.encode(texts, num_threads=1), spelled, np.array([*map(len, spelled)]))


class _Aligned(NamedTuple):
    """The alignment of a block of texts; every array but the last two has a value per text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    linked_a: np.ndarray
    linked_b: np.ndarray


@lru_cache(maxsize=1)
def _written(n: int) -> list[str]:
    """Every id below ``n`` in decimal, followed by each of the separators."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def align(texts: list[str], a: _Tokens, b: _Tokens) -> _Aligned:
    """Align the tokens of whole texts.

    Texts that are empty, or that a tokenizer does not spell with the bytes of
    a space and the text, have no tokens.
    """
    ids_a, ids_b = a.encode(texts), b.encode(texts)
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(t.spelled.__getitem__, ids[i])) != whole for t, ids in ((a, ids_a), (b, ids_b))):
            ids_a[i], ids_b[i] = [], []
    n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (ids_a, ids_b))
    flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
    # Positions run on from text to text, so both tokenizers cut at the end of each text.
    end_a, end_b = np.cumsum(a.lengths[flat_a]), np.cumsum(b.lengths[flat_b])
    both = np.sort(np.concatenate([end_a, end_b]), kind="stable")
    repeated = np.diff(both, prepend=0) == 0
    shared, cuts = both[repeated], both[~repeated]
    text_ends = np.concatenate([[0], end_a])[np.cumsum(n_a)]

    def per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, text_ends, "right"), prepend=0)

    # Write the ids group by group: those of the first tokenizer, then those of the second.
    group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
    before_b = np.searchsorted(group_b, group_a)
    before_a = np.searchsorted(group_a, group_b, "right")
    marked = np.empty(len(flat_a) + len(flat_b), np.int64)
    marked[np.arange(len(flat_a)) + before_b] = 3 * flat_a + (end_a == shared[group_a])
    marked[np.arange(len(flat_b)) + before_a] = 3 * flat_b + 2 * (end_b == shared[group_b])
    written = _written(max(len(a.spelled), len(b.spelled)))
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    groups = [
        "".join([written[i] for i in marked[start:end].tolist()])[:-1] for start, end in zip(edges, edges[1:], strict=False)
    ]
    # Between two neighbouring cuts lies what one token shares with one of the other tokenizer.
    return _Aligned(
        n_a,
        n_b,
        per_text(shared),
        per_text(cuts),
        groups,
        flat_a[np.searchsorted(end_a, cuts)],
        flat_b[np.searchsorted(end_b, cuts)],
    )


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
    ends = np.searchsorted(sizes, np.arange(size, sizes[-1], size), "right")
    edges = sorted({0, *ends.tolist(), batch.num_rows})
    for start, end in zip(edges, edges[1:], strict=False):
        yield batch.slice(start, end - start)


_TEXT = "key binary, salts bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
_ALIGNED = f"block string, {_TEXT}, groups string, links binary, pairs array<bigint>, times array<bigint>"


def _packed(links: np.ndarray) -> bytes:
    """Numbers of pairs, small ones being common, in little space."""
    return pa.compress(links.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def _aligned_texts(distinct: DataFrame, byte_level: str | None, pieces: str | None, size: int = BLOCK) -> DataFrame:
    """A row per text with its alignment, and a row per block with its pairs and how often they are linked."""
    context = distinct.sparkSession.sparkContext
    with open(vocabulary_file(byte_level, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = context.broadcast(file.read())
    with open(vocabulary_file(pieces, "piece_bpe_32k.model"), "rb") as file:
        model = context.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_tokens(vocabulary.value), piece_tokens(model.value)
        for batch in batches:
            for block in _slices(batch, size) if batch.num_rows else ():
                # Token lists take far more room than texts, so only links are kept from slice to slice.
                measures: dict[str, list[pa.Array]] = {c: [] for c in ("n_a", "n_b", "n_groups", "n_links", "groups")}
                linked = []
                for part in _slices(block, TOGETHER):
                    found = align(part["text"].to_pylist(), a, b)
                    linked.append(found.linked_a * _IDS + found.linked_b)
                    for name, arrays in measures.items():
                        arrays.append(pa.array(getattr(found, name)))
                table = {"key": block["key"], "salts": block["salts"]}
                table |= {name: pa.concat_arrays(arrays) for name, arrays in measures.items()}
                n_links = table["n_links"].to_numpy()
                numbers, pairs = pd.factorize(np.concatenate(linked))
                times = np.bincount(numbers, np.repeat(block["copies"].to_numpy(), n_links), len(pairs)).astype(np.int64)
                order = np.argsort(-times, kind="stable")
                place = np.empty(len(pairs), np.int64)
                place[order] = np.arange(len(pairs))
                ends = np.cumsum(n_links)[:-1]
                n = block.num_rows
                # The first text of a block names it.
                name = pa.array([block["key"][0].as_py().hex()] * (n + 1))
                table["links"] = pa.array([_packed(part) for part in np.split(place[numbers], ends)], pa.binary())
                columns = [pa.concat_arrays([column, pa.nulls(1, column.type)]) for column in table.values()]
                lists = [
                    pa.array([None] * n + [values[order]], pa.list_(pa.int64())) for values in (pairs, times)
                ]
                yield pa.RecordBatch.from_arrays([name, *columns, *lists], ["block", *table, "pairs", "times"])

    return distinct.mapInArrow(run, _ALIGNED)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count`` of every linked pair of ids, and ``best``: no other id is linked to ``b`` more often."""
    pairs = aligned.where("pairs IS NOT NULL").select(F.inline(F.arrays_zip("pairs", "times")))
    counts = pairs.groupBy("pairs").agg(F.sum("times").alias("count"))
    # One id has at most as many partners as the other tokenizer has ids.
    highest = F.max("count").over(Window.partitionBy("b"))
    return (
        counts.withColumn("b", F.col("pairs") % _IDS)
        .withColumn("best", F.col("count") == highest)
        .select("pairs", F.floor(F.col("pairs") / _IDS).alias("a"), "b", "count", "best")
    )


def _measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Each aligned text with the corpus-wide counts of its links."""
    tables = (
        aligned.where("pairs IS NOT NULL")
        .select("block", F.posexplode("pairs").alias("place", "pairs"))
        .join(counts.select("pairs", "count", "best"), "pairs")
        .drop("pairs")
    )
    texts = aligned.where("pairs IS NULL").drop("pairs", "times")
    gathered = (
        tables.unionByName(texts, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("place").asc_nulls_last())
    )
    kept = [f for f in texts.schema.fields if f.name not in ("block", "links")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best bigint, count_sum bigint"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each block arrives as its counts, in order, and then its texts.
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        count, best = np.empty(0, np.int64), np.empty(0, bool)
        in_counts = False
        for batch in batches:
            is_text = batch["place"].is_null().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(is_text)) + 1).tolist(), len(is_text)]
            for start, end in zip(edges, edges[1:], strict=False):
                rows = batch.slice(start, end - start)
                if start == end:
                    continue
                if not is_text[start]:
                    if not in_counts:
                        parts, in_counts = [], True
                    parts.append((rows["count"].to_numpy(), rows["best"].to_numpy(zero_copy_only=False)))
                    continue
                if in_counts:
                    count, best = (np.concatenate(column) for column in zip(*parts, strict=True))
                    parts, in_counts = [], False
                n_best, count_sum = [], []
                for links, n in zip(rows["links"], rows["n_links"].to_pylist(), strict=True):
                    places = _unpacked(links.as_py(), n)
                    n_best.append(int(best[places].sum()))
                    count_sum.append(int(count[places].sum()))
                columns = [rows[f.name] for f in kept] + [pa.array(x, pa.int64()) for x in (n_best, count_sum)]
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "n_best", "count_sum"])

    return gathered.mapInArrow(measure, schema)


def align_documents(
    docs: DataFrame,
    byte_level: str | None = None,
    pieces: str | None = None,
    groups: Callable[[Column], Column] = lambda written: written,
    block: int = BLOCK,
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a sentence-piece model (B).

    ``byte_level`` and ``pieces`` are the tokenizers' files.  Returns a row per
    document: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups
    and of links; ``n_best``, how many links are as frequent in the corpus as
    any of their B id; ``count_sum``, the corpus-wide counts of all links; and
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``.  These take more room than
    the texts, so ``groups`` may give an expression to keep in their place.
    Texts of about ``block`` bytes together share a table of pairs.

    A null or empty text, and one that a tokenizer does not spell exactly, has
    no tokens: zeros and an empty string.  Repeated rows count each time, rows
    without an id like any others, and other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    distinct = rows.groupBy("text").agg(
        F.count("*").alias("copies"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))).alias("salts")
    )
    key = F.unhex(F.sha2("text", 256)).alias("key")
    folder = new_run_dir(docs.sparkSession, "alignment")
    aligned = _aligned_texts(distinct.select("text", key, "copies", "salts"), byte_level, pieces, block)
    aligned.withColumn("groups", groups(F.col("groups"))).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    salts = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda i: F.getbit("salts", i) == 1)
    measured = _measures(aligned, _pair_counts(aligned)).withColumn("salt", F.explode(salts)).drop("salts")
    return rows.select("doc_id", key, "salt").join(measured, ["key", "salt"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )


def linked_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How often each pair of token ids is linked in the corpus: ``a, b, count, best``.

    ``best`` marks the A ids that stand for a B id most often, which makes a
    table to carry embeddings or labels from one vocabulary to the other.
    """
    distinct = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    folder = new_run_dir(docs.sparkSession, "alignment")
    texts = distinct.select("text", key, "copies", F.lit(0).cast("long").alias("salts"))
    _aligned_texts(texts, byte_level, pieces).select("pairs", "times").write.parquet(folder)
    return _pair_counts(docs.sparkSession.read.parquet(folder)).drop("pairs")
