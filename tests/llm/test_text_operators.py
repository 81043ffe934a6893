"""Corpus operators on small made-up texts, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
from collections import Counter
from importlib import resources

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from freightflow.llm import bpe, chat, embeddings, licenses, lines, merkle, packing, repeats, simhash, toxicity

# Made up: odd texts with nulls, repeats, control strings and unusual characters.
ODD = [None, "", " \n\t", "one", "The MIT License", "é" * 70, "ab" * 400, "x<|endoftext|>Y's 12", "中文 Σσ İ \x1c a"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(ODD + ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_tokens_and_decoded_texts_equal_the_library(odd_docs, library):
    rows = bpe.decode_documents(bpe.encode_documents(odd_docs)).collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        ids = library.encode((ODD + ODD)[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_packed_sequences_hold_every_token_once(odd_docs, library):
    packed = packing.pack_documents(odd_docs, capacity=20)
    pieces = packed.collect()
    sequences = {r.sequence_id: r.tokens for r in packing.packed_sequences(odd_docs, packed).collect()}
    assert max(map(len, sequences.values())) <= 20
    texts: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        texts.setdefault(p.doc_id, []).extend(sequences[p.sequence_id][p.offset : p.offset + p.length])
    for i, text in enumerate(ODD + ODD):
        assert texts[i] == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_packing_plan_places_each_length_once():
    rng = random.Random(2)
    for _ in range(30):
        counts = Counter(rng.choices(range(1, 21), k=rng.randint(0, 60)))
        plan = packing.packing_plan(counts, 20, 5)
        used: Counter = Counter()
        for length, _, n, first, _ in plan.places:
            used.update({i: length for i in range(first, first + n)})
        assert sum(n for _, _, n, _, _ in plan.places) == sum(counts.values())
        assert len(used) == plan.sequences and all(size <= 20 for size in used.values())


def test_windows_read_back_and_learn_each_answer_once(spark):
    # Made-up chat turns; some say control strings.
    said = ["hello", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>", "<\\|im_end|>", None, "long " * 99]
    rows = [(1, i, ("system", "user", "assistant")[0 if i == 0 else 1 + i % 2], said[i % 6]) for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=150, history=60)
    read = chat.read_windows(windows).orderBy("window").collect()
    assert len(read) > 5
    assert [tuple(t) for r in read for t in r.turns] == [(role, text or "") for _, _, role, text in rows]
    assert [x for r in read for x in r.learned] == [t or "" for _, _, role, t in rows if role == "assistant"]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_merkle_trees_tell_equality_and_edits(spark):
    pairs = [("a\nb\n\nc", "a\nb\n\nc"), ("a\nb", "a\n\nb"), (None, ""), ("one. two.\nsame", "one. three.\nsame")]
    df = spark.createDataFrame(pairs, "a string, b string")
    trees = df.select(merkle.merkle_tree(df.a).alias("a"), merkle.merkle_tree(df.b).alias("b"))
    rows = trees.select(
        (trees.a["root"] == trees.b["root"]).alias("same"),
        merkle.likeness(trees.a, trees.b).alias("near"),
        merkle.edited_paragraphs(trees.a, trees.b).alias("edited"),
    ).collect()
    assert [r.same for r in rows] == [True, False, True, False]
    assert rows[0].near == rows[2].near == 1.0 and 0 < rows[3].near < 1
    assert len(rows[3].edited) == 1 and rows[0].edited == []


def test_frequent_chunks_are_learned_once(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    monkeypatch.setattr(bpe, "TOGETHER", 2)
    with open(bpe.vocabulary_file(), encoding="utf-8") as file:
        model = bpe.WordBpe(file.read())
    learned, learn = Counter(), model._learn
    monkeypatch.setattr(model, "_learn", lambda chunks: learned.update(chunks) or learn(chunks))
    # Made up: odd texts, each followed by one that shares most of its words with the others.
    texts = [t for i, text in enumerate(ODD) for t in (text, f"The same long words, again é{i} x{'yz' * i}!")]
    for text, ids in zip(texts, model.encode_all(texts), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, np.int32).tolist() == expected
    assert learned["same"] == learned["words,"] == 1


def _components(n: int, linked) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            best = min([label[i], *(label[j] for j in range(n) if linked(i, j))])
            changed |= best != label[i]
            label[i] = best
    return label


@pytest.mark.parametrize("together", [2000, 4])
def test_simhash_components_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(simhash, "TOGETHER", together)
    rng = random.Random(5)
    words = [str(rng.randint(0, 99)) for _ in range(300)]
    texts = [None, "", "one two"]
    for _ in range(60):
        edited = list(words)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(300)] = "x"
        texts.append(" ".join(edited))
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = sorted(found.collect())
    bits = [simhash.simhash(t) for t in texts]
    expected = _components(len(texts), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 3)
    assert [r.component_id for r in rows] == expected


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16))
    vectors = (centres[np.arange(80) % 8] + rng.normal(scale=0.12, size=(80, 16))).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0]]
    rows = list(enumerate(vectors + odd))
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {r.vec_id: r for r in found.collect()}
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert sum(r.n_links for r in got.values()) >= 0.95 * links.sum() > 0
    assert all(got[i].n_links <= links[i] for i in range(80))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(80, 85))
    assert got[85].component_id == got[0].component_id


def test_links_are_counted_once_across_blocks_widths_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TOGETHER", 4)
    rng = np.random.default_rng(2)
    rows = []
    # Made up: ten close vectors of each width, then a row that comes twice and one without a vector.
    for width in (16, 5):
        close = rng.normal(size=width) + rng.normal(scale=1e-6, size=(10, width))
        rows += [(len(rows) + i, vector) for i, vector in enumerate(close.tolist())]
    rows += [rows[3], (20, None)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    expected = [(i, 10, 0, i == 0) for i in [*range(10), 3]] + [(i, 9, 10, i == 10) for i in range(10, 20)]
    assert sorted(map(tuple, found.collect())) == sorted([*expected, (20, 0, 20, True)])


def test_vectors_are_hashed_until_they_share_a_bucket(monkeypatch):
    rng = np.random.default_rng(3)
    one = rng.normal(size=(200, 16))
    vectors = np.concatenate([one, one + rng.normal(scale=0.1, size=one.shape)])
    i, j = np.arange(200), np.arange(200, 400)
    names = np.concatenate([embeddings.buckets(vectors, table, 12, 3) for table in range(12)])
    shared = [set(names[:, a]) & set(names[:, b]) for a, b in zip(i, j)]
    hashed = []
    whole = embeddings.buckets
    monkeypatch.setattr(embeddings, "buckets", lambda v, *rest: hashed.append(len(v)) or whole(v, *rest))
    first = embeddings.first_shared(vectors, i, j, 12, 3)
    assert first.tolist() == [min(s, default=np.iinfo(np.int64).max) for s in shared]
    assert sum(hashed) < 3 * len(vectors)


@pytest.mark.parametrize("together", [500, 3])
def test_removed_passages_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rng = random.Random(4)
    base = ["".join(rng.choice("abcdefg ") for _ in range(900)) for _ in range(3)]
    texts: list[str | None] = [None, "", "short"]
    for _ in range(30):
        at = rng.randint(0, 500)
        text = rng.choice(base)[at : at + rng.randint(100, 400)]
        cut = rng.randint(0, len(text))
        texts.append(text[:cut] + rng.choice(["", "z", "é"]) + text[cut:])
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeats.remove_repeats(docs).collect():
        text = raw[row.doc_id]
        gone = {i + k for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for k in range(200)}
        assert row.kept == bytes(b for i, b in enumerate(text) if i not in gone)


def test_contexts_of_a_common_phrase_are_not_paired(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 4)
    rng = random.Random(5)
    # Made up: one phrase too short to be removed, in surroundings of its own each time.
    phrase = "".join(rng.choice("abcdefg ") for _ in range(150))
    ranges = []
    for n in (10, 40):
        texts = ["".join(rng.choices("hijklm ", k=300)) + phrase + "".join(rng.choices("nopqrs ", k=300)) for _ in range(n)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        ranges.append(repeats._shared_ranges(docs, 200).count())
        assert repeats.repeated_passages(docs).isEmpty()
    assert 0 < ranges[1] <= 5 * ranges[0]


def test_passages_around_a_common_phrase_are_found_once(spark, monkeypatch):
    rng = random.Random(6)
    # Made up: texts that share a phrase, and each of them twice.
    phrase = "".join(rng.choice("abcdefg ") for _ in range(150))
    texts = ["".join(rng.choices("hijklm ", k=300)) + phrase + "".join(rng.choices("nopqrs ", k=300)) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    found = []
    for together in (500, 4):
        monkeypatch.setattr(repeats, "TOGETHER", together)
        found.append(sorted(map(tuple, repeats.repeated_passages(docs).collect())))
    assert found[0] == found[1] != []


def test_work_on_a_common_phrase_grows_with_its_places(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 8)
    rng = random.Random(7)
    # Made up: one phrase a little too short to be removed, in surroundings of its own each time.
    phrase = "".join(rng.choice("abcdefg ") for _ in range(190))
    texts = []
    for mark in map(chr, range(65, 95)):
        before, after = "".join(rng.choices("hijklm ", k=300)), "".join(rng.choices("nopqrs ", k=300))
        texts.append(before + mark + phrase + mark + after)
    ranges = []
    for n in (6, 30):
        docs = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string")
        ranges.append(repeats._shared_ranges(docs, 200).count())
        assert repeats.repeated_passages(docs).isEmpty()
    assert 0 < ranges[1] <= 5 * ranges[0]


@pytest.mark.parametrize("together", [500, 3])
def test_removed_lines_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(lines, "TOGETHER", together)
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (5, 15, 16, 31, 32, 33, 64)]
    texts: list[str | None] = [None, "", "\n\n"]
    for _ in range(50):
        own = []
        for _ in range(rng.randint(0, 5)):
            line, at = rng.choice(base), rng.randint(0, 15)
            own.append(line[:at] + rng.choice(["", "q", "é"]) + line[at + rng.randint(0, 1) :])
        texts.append("\n".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    earlier: list[str] = []
    for i, text in enumerate(texts):
        expected = []
        for k, line in enumerate((text or "").split("\n")):
            if line and not line.isspace():
                near = [x for x in earlier if x == line or min(len(x), len(line)) >= 16 and _one_edit(x, line)]
                expected += [k] * bool(near)
                earlier.append(line)
        assert got[i].removed == expected


def test_lines_of_rows_that_share_an_id(spark):
    # Made up: a repeated row, two texts under one id, and rows without an id.
    rows = [(7, "one\ntwo"), (7, "one\ntwo"), (8, None), (8, "three\nfour\none"), (None, "five\ntwo"), (None, "six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in lines.remove_repeated_lines(docs).collect())
    assert got == Counter([(7, "one\ntwo"), (7, ""), (8, None), (8, "three\nfour"), (None, "five"), (None, "six")])


def _cleaned(spark, folder, rows):
    """Ids and texts that the cleaning stages leave of ``rows``."""
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    assert docs.columns == ["doc_id", "text"]
    return Counter((r.doc_id, r.text) for r in docs.collect() if r.text)


def _made_up_texts(n):
    rng = random.Random(6)
    return [" ".join(str(rng.randint(0, 9999)) for _ in range(90)) for _ in range(n)]


def test_cleaning_keeps_one_of_repeated_rows_and_all_texts_of_an_id(spark, scratch_dir):
    a, b, c = _made_up_texts(3)
    assert _cleaned(spark, scratch_dir, [(1, a), (1, a), (2, b), (2, c)]) == Counter([(1, a), (2, b), (2, c)])


def test_cleaning_keeps_documents_without_an_id(spark, scratch_dir):
    a, b, c = _made_up_texts(3)
    rows = [(1, a), (None, b), (None, c), (None, a)]
    assert _cleaned(spark, scratch_dir, rows) == Counter([(1, a), (None, b), (None, c)])


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_license_names_and_notices(spark):
    texts = [None, "MIT License. mit license!", "Licensed under CC BY-NC 4.0.", "license mit", "filler " * 90 + "released under the MIT license"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].n_words for i in range(5)] == [0, 4, 7, 2, 95]
    assert [n.start for n in rows[1].names] == [0, 2] and [n.start for n in rows[4].names] == [93]
    assert {b.label for b in rows[2].blocks} == {"cc-by-nc"} and not rows[3].blocks
    assert "mit" in {b.label for b in rows[4].blocks}


def test_license_texts_and_similar_notices(spark):
    def whole(name):
        return (resources.files("freightflow.llm") / "license_texts" / f"{name}.txt").read_text()

    # Made up around real licence texts, which stand without a name or among other words.
    cases = [
        ("some code " * 300 + whole("mit") + " more code" * 300, {"mit"}),
        ("Copyright 2020 A. Nobody\n" + whole("isc"), {"isc"}),
        ("Licensed under the Mozilla Public License, Version 2.0", {"mpl"}),
        ("Released under the Apache License", {"apache"}),
        ("Licensed under CC BY 4.0.", {"cc-by"}),
        ("This program is under the terms of nothing at all.", set()),
        *((whole(name), set(labels)) for name, labels in licenses.TEXTS.items() if name.startswith(("bsd", "zlib", "unl"))),
        (whole("gpl-3"), {"gpl"}),
        (whole("apache-2.0"), {"apache"}),
        (whole("mpl-2.0"), {"mpl"}),
        (whole("cc-by-sa-4.0"), {"cc-by-sa"}),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    for row in licenses.scan_licenses(docs).collect():
        found = {b.label for b in row.blocks}
        expected = cases[row.doc_id][1]
        if cases[row.doc_id][0] == "Released under the Apache License":
            found |= {n.label for n in row.names}
        assert found == expected, cases[row.doc_id][0][:60]


def test_toxicity_chain_on_unseen_documents(spark):
    # Made up: every third document holds one of a few marked words.
    rng = random.Random(8)
    rows = []
    for i in range(600):
        text = [rng.choice(["sun", "rain", "snow", "wind", "cloud"]) for _ in range(20)]
        if i % 3 == 0:
            text[rng.randrange(20)] = rng.choice(["badword", "badwordy", "vileness"])
        rows.append((i, " ".join(text), int(i % 3 == 0), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, severe int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 400"), ["severe", "toxic"])
    scored = chain.predict(table.where("doc_id >= 400")).collect()
    assert all((r.toxic >= 0.5) == (r.doc_id % 3 == 0) for r in scored)
    empty = toxicity.fit_chain(table, table.limit(0), ["severe", "toxic"]).predict(table.limit(3))
    assert [r.toxic for r in empty.collect()] == [0.0] * 3
