"""Byte-pair encoding and decoding with a word-level BPE vocabulary file.

A text is cut at white space into chunks, each chunk into words, and every
distinct word is merged once.  The merging keeps a contiguous array of parts
and one of the ranks of adjacent parts per word: find the smallest rank, drop
the boundary there, look up the two neighbouring ranks again, repeat.  Many
short words advance together as the columns of one matrix; a word too long for
that is merged with a heap, which stays fast for any length.

Results equal those of the ``tokenizers`` library with
``add_special_tokens=False`` and ``skip_special_tokens=False``.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Chunks that a worker remembers before it forgets all but those that it needs next.
REMEMBERED = 250_000
#: Texts that are encoded together.
TOGETHER = 500
#: Widths of the matrices in which short words are merged.
WIDTHS = (8, 12, 16, 32, 64)
#: Words in one such matrix.
WORDS = 8_192
NO_RANK = np.iinfo(np.int32).max

# Below this code point the standard library's normalisation, lower-casing and
# letter classes agree with the vocabulary's own; other chunks go through the
# tokenizer's components, whose Unicode version differs.
COMMON_CHARACTERS = chr(0x180)
SPACE, LETTER, NUMBER, SYMBOL = range(4)
KINDS = np.array(
    [
        SPACE if c == "\n" else {"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], SYMBOL)
        for c in map(chr, range(0x800))  # lower-casing may add a combining mark
    ],
    np.int8,
)
# str.split() also cuts at these four separators, which are not white space here.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordBpe:
    """One vocabulary file, ready to encode and decode texts."""

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(model)
        vocabulary = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self._library = Tokenizer.from_str(model)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self._special)) + ")"
        )
        self._byte_of = byte_characters()
        self._inner = np.zeros(256, np.int32)
        self._last = np.zeros(256, np.int32)
        for character, byte in self._byte_of.items():
            self._inner[byte] = vocabulary[character]
            self._last[byte] = vocabulary[character + end]

        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        # Ranks of two bytes inside a word, and of the two at its end.
        self._byte_ranks = np.stack(
            [self._ranks(self._inner[:, None], second) for second in (self._inner, self._last)]
        )

        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self._special.items()}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        self._chunks: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        return np.frombuffer(next(self.encode_all([text])), np.int32)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        for block in batched(texts, TOGETHER):
            yield from self._encode_block(block)

    def _encode_block(self, texts: tuple[str | None, ...]) -> Iterator[bytes]:
        chunked = [
            [] if not t else WHITE_SPACE.split(t) if SEPARATORS.search(t) else t.split()
            for t in texts
        ]
        new = set().union(*chunked)
        if len(self._chunks) > REMEMBERED:
            # Frequent chunks are likely to be among those of any few texts.
            self._chunks = {chunk: self._chunks[chunk] for chunk in new & self._chunks.keys()}
        new = new - self._chunks.keys()
        new.discard("")
        self._chunks[""] = b""
        self._learn(list(new))
        known = self._chunks.__getitem__
        for chunks in chunked:
            yield b"".join(map(known, chunks))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, joined as this kind of vocabulary joins them: by spaces."""
        return " ".join(map(self._names.__getitem__, ids))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks."""
        plain, other, special = [], [], []
        for chunk in chunks:
            if "<|" in chunk and self._special_pattern.search(chunk):
                special.append(chunk)
            elif (chunk.isascii() or max(chunk) < COMMON_CHARACTERS) and "'" not in chunk:
                plain.append(chunk)
            else:
                other.append(chunk)
        for chunk in special:
            pieces = [piece for piece in self._special_pattern.split(chunk) if piece]
            self._learn([p for p in pieces if p not in self._special and p not in self._chunks])
            self._chunks[chunk] = b"".join(
                np.int32(self._special[p]).tobytes() if p in self._special else self._chunks[p]
                for p in pieces
            )
        if plain:
            text = unicodedata.normalize("NFC", "\n".join(plain)).lower()
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            kind = KINDS[points]
            new_word = (kind != SPACE) & ((np.diff(kind, prepend=SPACE) != 0) | (kind == NUMBER))
            starts = np.flatnonzero(new_word)
            stops = np.append(starts[1:], len(points))
            chunk_of = np.cumsum(points == ord("\n"))
            # A chunk's last word ends before the line break that follows it.
            stops -= np.append(chunk_of[starts[1:]], chunk_of[-1]) != chunk_of[starts]
            bytes_before = np.append(0, np.cumsum(np.where(points < 0x80, 1, 2)))
            starts_in_bytes = bytes_before[starts]
            ids, lengths = self._merge(
                np.frombuffer(text.encode(), np.uint8),
                starts_in_bytes,
                bytes_before[stops] - starts_in_bytes,
            )
            self._remember(plain, ids, lengths, chunk_of[starts])
        if other:
            cut = [self._cut_by_library(chunk) for chunk in other]
            words = [w for ws in cut for w in ws]
            sizes = np.array([len(w) for w in words], np.int64)
            ids, lengths = self._merge(
                np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes
            )
            self._remember(other, ids, lengths, np.repeat(np.arange(len(cut)), [len(c) for c in cut]))

    def _remember(
        self, chunks: list[str], ids: np.ndarray, lengths: np.ndarray, chunk_of: np.ndarray
    ) -> None:
        flat = ids.tobytes()
        sizes = np.bincount(chunk_of, lengths, len(chunks)).astype(np.int64) * 4
        ends = np.cumsum(sizes)
        for chunk, start, end in zip(chunks, (ends - sizes).tolist(), ends.tolist(), strict=True):
            self._chunks[chunk] = flat[start:end]

    def _cut_by_library(self, chunk: str) -> list[bytes]:
        """Words of a chunk with characters that need the tokenizer's own rules."""
        normal = self._library.normalizer.normalize_str(chunk)
        return [
            bytes(map(self._byte_of.__getitem__, word))
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair, or NO_RANK where it never merges."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pair_keys, keys)
        at[at == len(self._pair_keys)] = 0
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], NO_RANK)

    def _merge(
        self, raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each word has."""
        lengths = np.zeros(len(sizes), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        least = 0
        for width in WIDTHS:
            fitting = np.flatnonzero((sizes > least) & (sizes <= width))
            least = width
            for at in range(0, len(fitting), WORDS):
                words = fitting[at : at + WORDS]
                ids, lengths[words] = self._merge_short(raw, starts[words], sizes[words], width)
                found.append((words, ids))
        for word in np.flatnonzero(sizes > least).tolist():
            ids = self._merge_long(raw[starts[word] : starts[word] + sizes[word]].tobytes())
            lengths[word] = len(ids)
            found.append((np.array([word]), ids))
        # Put the words back into their order.
        first = np.cumsum(lengths) - lengths
        out = np.empty(int(lengths.sum()), np.int32)
        for words, ids in found:
            n = lengths[words]
            out[np.repeat(first[words] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
        return out, lengths

    def _merge_short(
        self, raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of at most ``width`` bytes, one matrix column each.

        A step then works on a few long rows, not on very many short ones.
        """
        words, place = np.arange(len(sizes)), np.arange(width + 1)[:, None]
        used = place < sizes
        own = raw[np.minimum(starts + place, len(raw) - 1)]
        parts = np.where(used, self._inner[own], 0)
        parts[sizes - 1, words] = self._last[own[sizes - 1, words]]
        ranks = np.full(parts.shape, NO_RANK, np.int32)
        at_end = (place[1:] == sizes - 1).view(np.int8)
        ranks[:-1] = np.where(used[1:], self._byte_ranks[at_end, own[:-1], own[1:]], NO_RANK)

        done, lengths = np.zeros_like(parts), sizes.copy()
        while len(words):
            own = np.arange(len(words))
            at = ranks.argmin(0)
            best = ranks[at, own]
            ended = best == NO_RANK
            if ended.any():
                done[:, words[ended]] = parts[:, ended]
                going = ~ended
                words, parts, ranks = words[going], parts[:, going], ranks[:, going]
                at, best, own = at[going], best[going], own[: len(words)]
            # Delete the boundary after ``at`` and close the gap.
            closed = place[:-1] > at
            parts[:-1] = np.where(closed, parts[1:], parts[:-1])
            ranks[:-1] = np.where(closed, ranks[1:], ranks[:-1])
            parts[at, own] = self._merged[best]
            lengths[words] -= 1
            # Refresh the ranks on both sides of the merged part.
            after = at + 1 < lengths[words]
            ranks[at, own] = NO_RANK
            for beside, shift in ((after, 0), (at > 0, -1)):
                word, left = own[beside], at[beside] + shift
                ranks[left, word] = self._ranks(parts[left, word], parts[left + 1, word])
        return done.T[(place < lengths).T], lengths

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one long word with a heap of ranks over linked parts."""
        parts = self._inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self._last[word[-1]]
        first = self._ranks(parts[:-1], parts[1:]).tolist()
        parts, n = parts.tolist(), len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        merged, rank_of = self._merged, self._rank_lookup

        def push(i: int) -> None:
            rank = rank_of.get((parts[i], parts[after[i]]))
            if rank is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[after[i]]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = int(merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i)
            if before[i] >= 0:
                push(before[i])
        return np.array([p for p in parts if p >= 0], np.int32)

    @cached_property
    def _rank_lookup(self) -> dict[tuple[int, int], int]:
        left, right = self._pair_keys >> 32, self._pair_keys & 0xFFFFFFFF
        return dict(
            zip(zip(left.tolist(), right.tolist(), strict=True), self._pair_ranks.tolist(), strict=True)
        )


@lru_cache(maxsize=4)
def word_bpe(model: str) -> WordBpe:
    """The vocabulary given by its file's content, built once in each Python worker."""
    return WordBpe(model)


def vocabulary_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or else the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a vocabulary file (a few MB, whatever the corpus) to the workers."""
    with open(vocabulary_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few results are held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as an Arrow list of integers each."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
    values = pa.py_buffer(b"".join(encoded))
    ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, values])
    return pa.ListArray.from_arrays(pa.array(ends), ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``tokens array<int>``.

    Whole texts are encoded.  A null or empty text gives an empty list, and
    repeated rows give repeated results.  Other columns are left behind.
    """
    model = share_vocabulary(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(model.value)
        for batch in in_slices(batches):
            tokens = id_lists(list(bpe.encode_all(batch["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], tokens], ["doc_id", "tokens"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.dtypes[0][1]}, tokens array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Text of every token list: ``doc_id, tokens, text``.

    A null or empty list gives an empty text.
    """
    model = share_vocabulary(encoded.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(model.value)
        for batch in in_slices(batches):
            texts = [bpe.decode(row.values.to_pylist() if row.is_valid else ()) for row in batch["tokens"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["tokens"], pa.array(texts, pa.string())],
                ["doc_id", "tokens", "text"],
            )

    encoded = encoded.select("doc_id", "tokens")
    return encoded.mapInArrow(decode, f"doc_id {encoded.dtypes[0][1]}, tokens array<int>, text string")
