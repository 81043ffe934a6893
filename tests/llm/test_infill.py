"""Fill-in-the-middle examples equal a plain cut of the list of units."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from freightflow.llm import infill


def _plain(doc_id, text):
    """Units, form, lengths and output by looking at every unit."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_cut(spark):
    # Made up: texts of many lengths from a few characters, with marks, emoji, digits and line ends.
    rng = random.Random(4)
    texts = [None, "", "a", "<P>x", "x <M", "....", "\n\r\n", "012 120", "word " * 30_000, "é" * 70_001]
    texts += ["".join(rng.choices("abZ  .\n1é\U0001f600<>PSM", k=rng.randrange(200))) for _ in range(150)]
    rows = [(None if i == 2 else i // 2, text, "x", 1) for i, text in enumerate(texts + texts[:6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    examples = infill.infill_examples(docs)
    restored = examples.withColumn("restored", infill.restored_text(F.col("output"), F.col("form"))).collect()
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in restored]
    assert {r.form for r in restored} == {"plain", "psm", "spm"}
    assert sorted(got, key=str) == sorted(((d, *_plain(d, t)) for d, t, *_ in rows), key=str)
    assert sorted(r.restored for r in restored) == sorted(t or "" for _, t, *_ in rows)
    assert infill.infill_examples(docs.limit(0)).count() == 0


def test_ranks_and_ends_of_units(spark):
    text = "To be, or not 2B"
    matrix = F.col("matrix")
    row = (
        spark.createDataFrame([(text,)], "text string")
        .select(infill.wavelet_matrix(infill.character_classes(F.col("text"))).alias("matrix"))
        .select(
            *(
                F.array(*(infill.rank(matrix, c, F.lit(i)) for i in range(len(text) + 1))).alias(f"rank{c}")
                for c in (0, 1, 2)
            ),
            infill.units_before(matrix, matrix["size"], (infill.FIRST,)).alias("words"),
            infill.end_of_unit(matrix, F.lit(2), (infill.FIRST,)).alias("two_words"),
        )
        .first()
    )
    classes = ["1" if c.isalpha() and not (i and text[i - 1].isalpha()) else "2" if c.isalpha() else "0" for i, c in enumerate(text)]
    for c in (0, 1, 2):
        assert row[f"rank{c}"] == [classes[:i].count(str(c)) for i in range(len(text) + 1)]
    assert row.words == 5
    assert text[: row.two_words] == "To be, "
