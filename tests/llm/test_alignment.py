"""Token alignment equals a comparison of every token with every other."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from freightflow.llm import alignment
from freightflow.llm.bpe import byte_characters

# Made up: odd texts with control strings, byte pieces, white space and unusual characters.
ODD = [None, "", " ", "one", "a<|endoftext|>b</s>", "<0x41> \x00\n\n\t x", "中文字é\U0001f600▁_ ok", "  two  spaces ", "ab" * 3_000]


def _spelled(text):
    """(id, start, end) in bytes for each tokenizer, by the libraries that own the vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = byte_characters()
    encoded = a.encode(" " + text, add_special_tokens=False)
    spelled_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in encoded.ids]
    spelled_b = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    whole = (" " + text).encode()
    if not text or any(b"".join(part for _, part in spelled) != whole for spelled in (spelled_a, spelled_b)):
        return [], []
    placed = []
    for spelled in (spelled_a, spelled_b):
        at, rows = 0, []
        for i, part in spelled:
            rows.append((i, at, at + len(part)))
            at += len(part)
        placed.append(rows)
    return placed


def _plain(texts):
    links, rows = [], []
    for text in texts:
        a, b = _spelled(text or "")
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [
            "|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        rows.append((len(a), len(b), len(groups), ";".join(groups)))
    count = Counter(link for one in links for link in one)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return count, [
        (n_a, n_b, n_groups, len(one), sum(count[x] == highest[x[1]] for x in one), sum(count[x] for x in one), written)
        for one, (n_a, n_b, n_groups, written) in zip(links, rows, strict=True)
    ]


def test_alignment_equals_brute_force(spark):
    rng = random.Random(9)
    texts = ODD[:-1] + ["".join(rng.choices("abethn  .é\n1", k=rng.randrange(60))) for _ in range(60)]
    texts += ["the same text"] * 40 + texts[:12]
    rows = [(None if i == 5 else i // 2, text, 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    count, expected = _plain(texts)
    for block in (alignment.BLOCK, 300):
        got = [tuple(r) for r in alignment.align_documents(docs, block=block).collect()]
        assert sorted(got, key=str) == sorted(((d, *e) for (d, *_), e in zip(rows, expected, strict=True)), key=str)
    assert {(r.a, r.b): r["count"] for r in alignment.linked_tokens(docs).collect()} == count
    assert alignment.align_documents(docs.limit(0)).count() == 0


def test_long_texts_have_the_tokens_of_the_libraries():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        own = alignment.byte_level_tokens(file.read())
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (ODD[-1], " " * 100_000 + "x", "\n" * 50_000, "é!" * 40_000):
        assert own.encode([text]) == [library.encode(" " + text, add_special_tokens=False).ids]
