"""Document fingerprints as Merkle trees.

The leaves are a document's paragraphs, its lines.  Runs of paragraphs form
sections, and the root covers the sections, so two texts are equal if their
roots are, and where they differ the tree leads to the edited paragraphs.  A
section ends at an empty line or after a paragraph whose own hash says so;
inserting text therefore moves only the borders next to it.

Below the paragraphs, short pieces of text are hashed to tell how alike two
texts are even if they have few lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a piece at most; pieces also end with a sentence.
PIECE = 32

_EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def merkle_tree(text: Column) -> Column:
    """The tree of a whole text; a null text is an empty one.

    ``root`` is a SHA-256 over the hashes of ``sections``; each has its own
    ``hash`` over those of its ``paragraphs``.  ``pieces`` holds the distinct
    hashes of short pieces.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), lambda line: F.sha2(line, 256))
    # About one hash in sixteen ends in a zero and closes its section.
    marked = F.transform(
        paragraphs,
        lambda h: F.when((h == _EMPTY) | h.endswith("0"), F.concat(h, F.lit("/"))).otherwise(h),
    )
    runs = F.split(F.array_join(marked, " "), "/ ?")
    sections = F.transform(
        runs, lambda run: F.struct(F.sha2(run, 256).alias("hash"), F.split(run, " ").alias("paragraphs"))
    )
    pieces = F.regexp_extract_all(text, F.lit(rf"[^.!?\n]{{1,{PIECE}}}[.!?\n]*|[.!?\n]+"), F.lit(0))
    return F.struct(
        F.sha2(F.array_join(F.transform(runs, lambda run: F.sha2(run, 256)), " "), 256).alias("root"),
        sections.alias("sections"),
        F.array_distinct(F.transform(pieces, lambda piece: F.hash(piece))).alias("pieces"),
    )


def fingerprint(tree: Column) -> Column:
    """A tree as one string: its root, and the hashes that tell likeness."""
    return F.concat(
        tree["root"], F.lit(":"), F.array_join(F.transform(tree["pieces"], lambda x: F.hex(x)), ".")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two trees have in common, from 0 to 1 for equal texts."""
    shared = 2 * F.size(F.array_intersect(a["pieces"], b["pieces"]))
    total = F.size(a["pieces"]) + F.size(b["pieces"])
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(shared.cast("double"), total), F.lit(0.0))
    )


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Hashes of the paragraphs of ``a`` in branches that ``b`` lacks.

    Equal roots end the search at once, and equal sections are skipped.
    """
    known = F.transform(b["sections"], lambda s: s["hash"])
    changed = F.filter(a["sections"], lambda s: ~F.array_contains(known, s["hash"]))
    own = F.flatten(F.transform(changed, lambda s: s["paragraphs"]))
    other = F.flatten(F.transform(b["sections"], lambda s: s["paragraphs"]))
    return F.when(a["root"] == b["root"], F.array().cast("array<string>")).otherwise(
        F.array_except(own, other)
    )
