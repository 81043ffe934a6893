"""Fill-in-the-middle examples, cut between words.

A text is a sequence of units: each word is one, and so is every other
character.  Two cuts part it into prefix, middle and suffix.  An example puts
the middle last, so that a model learns to fill it in.

Cuts are drawn in units but made in characters.  A wavelet matrix over the
classes of the characters translates between the two: the ranks of the classes
that begin a unit add up to the number of units up to any position, and
bisection finds the position where a cut lies.  Everything is a Spark
expression over one row, so the work stays in the JVM however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks in front of the parts of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Character classes: outside words, first letter of a word, later letter.
OTHER, FIRST, LATER = 0, 1, 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def character_classes(text: Column) -> Column:
    """The class of every character of ``text``, as one digit each."""
    letters = F.translate(F.regexp_replace(text, "[^A-Za-z]", "0"), ascii_letters, "2" * len(ascii_letters))
    return F.substring(F.replace(F.concat(F.lit("0"), letters), F.lit("02"), F.lit("01")), F.lit(2), F.length(text))


def _ones(bits: Column) -> Column:
    return F.length(F.replace(bits.cast("string"), F.lit("0"), F.lit("")))


def _level(bits: Column, size: Column, block: Column) -> Column:
    """One level: its bits in blocks, the ones before each block, and the zeros in all.

    There are about as many blocks as bits in a block, so both steps of a
    rank, to the block and inside it, stay short in very long texts.
    """
    blocks = _let(
        bits.cast("binary"),
        lambda b: F.transform(
            F.sequence(F.lit(0), F.floor(size / block).cast("int")),
            lambda i: F.substring(b, i * block + 1, block),
        ),
    )
    def with_ranks(parts: Column) -> Column:
        sums = F.aggregate(
            parts, F.array(F.lit(0)), lambda sums, part: F.concat(sums, F.array(sums[F.size(sums) - 1] + _ones(part)))
        )
        return _let(
            sums,
            lambda sums: F.struct(
                parts.alias("blocks"), sums.alias("before"), (size - sums[F.size(sums) - 1]).alias("zeros")
            ),
        )

    return _let(blocks, with_ranks)


def wavelet_matrix(classes: Column) -> Column:
    """Wavelet matrix over a string of class digits: two levels of bits with their ranks.

    The upper level holds the upper bit of every class in text order.  The
    lower level holds the lower bits, those of classes with an upper bit of 0
    first.
    """

    def build(classes: Column) -> Column:
        size = F.length(classes)
        block = F.greatest(F.lit(64), F.ceil(F.sqrt(size))).cast("int")
        # All classes with an upper bit of 1 have a lower bit of 0.
        lower = F.rpad(F.replace(classes, F.lit(str(LATER)), F.lit("")), size, F.lit("0"))
        return F.struct(
            size.alias("size"),
            block.alias("block"),
            _level(F.translate(classes, "012", "001"), size, block).alias("upper"),
            _level(lower, size, block).alias("lower"),
        )

    return _let(classes, build)


def _follow(matrix: Column, level: Column, bit: int) -> Callable[[Column], Column]:
    """The step of a position through one level, to the side of ``bit``."""

    def follow(at: Column) -> Column:
        block = F.floor(at / matrix["block"]).cast("int")
        inside = F.substring(level["blocks"][block], F.lit(1), at - block * matrix["block"])
        ones = level["before"][block] + _ones(inside)
        return level["zeros"] + ones if bit else at - ones

    return follow


def _place(matrix: Column, character_class: int, position: Column) -> Column:
    """Where the characters of a class before ``position`` end in the order of the matrix."""
    upper = _let(position, _follow(matrix, matrix["upper"], character_class >> 1))
    return _let(upper, _follow(matrix, matrix["lower"], character_class & 1))


def rank(matrix: Column, character_class: int, position: Column) -> Column:
    """How many of the first ``position`` characters are of ``character_class``."""
    return _place(matrix, character_class, position) - _place(matrix, character_class, F.lit(0))


def units_before(matrix: Column, position: Column, begins: tuple[int, ...] = (OTHER, FIRST)) -> Column:
    """How many units begin among the first ``position`` characters."""
    return sum((rank(matrix, c, position) for c in begins), F.lit(0))


def end_of_unit(matrix: Column, unit: Column, begins: tuple[int, ...] = (OTHER, FIRST)) -> Column:
    """The position where the first ``unit`` units end, found by bisection on ranks."""
    # What ranks subtract is the same at every position: add it to the number sought.
    sought = sum((_place(matrix, c, F.lit(0)) for c in begins), unit)

    def halve(range_: Column, _: Column) -> Column:
        def decide(middle: Column) -> Column:
            low_enough = sum((_place(matrix, c, middle) for c in begins), F.lit(0)) <= range_["sought"]
            return F.struct(
                F.when(low_enough, middle).otherwise(range_["low"]).alias("low"),
                F.when(low_enough, range_["high"]).otherwise(middle - 1).alias("high"),
                range_["sought"].alias("sought"),
            )

        return _let(F.floor((range_["low"] + range_["high"] + 1) / 2).cast("int"), decide)

    whole = F.struct(F.lit(0).alias("low"), matrix["size"].alias("high"), sought.cast("int").alias("sought"))
    steps = F.sequence(F.lit(1), F.length(F.bin(matrix["size"])))
    return F.aggregate(steps, whole, halve, lambda range_: range_["low"])


def infill_examples(docs: DataFrame, moved: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """One example per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of units, and ``form`` tells how ``output`` is built:

    * ``psm``: prefix, suffix, middle, each behind its mark;
    * ``spm``: suffix, prefix, middle, for ``suffix_first`` of a hundred examples;
    * ``plain``: the text as it is, for all but ``moved`` of a hundred
      documents, for empty texts and for texts that hold a mark themselves.
      The two lengths are null then.

    Cuts and forms follow from ``seed`` and the document's id alone.  A null
    text is an empty one.  Repeated rows give repeated examples, rows without
    an id draw alike, and other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    text, matrix = F.col("text"), F.col("matrix")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    counted = (
        docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"), *draws)
        .withColumn("matrix", wavelet_matrix(character_classes(text)))
        .withColumn("n", units_before(matrix, matrix["size"]))
    )
    cuts = [F.col(f"draw{i}") % (F.col("n") + 1) for i in range(2)]
    cut = (
        counted.withColumn("first", end_of_unit(matrix, F.least(*cuts)))
        .withColumn("second", end_of_unit(matrix, F.greatest(*cuts)))
        .withColumn(
            "form",
            F.when((text == "") | marked | (F.col("draw2") % 100 >= moved), "plain")
            .when(F.col("draw3") % 100 < suffix_first, "spm")
            .otherwise("psm"),
        )
    )
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), F.col("first")))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, F.col("first") + 1, F.col("second") - F.col("first")))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, F.col("second") + 1, matrix["size"]))
    moves = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("n").cast("long").alias("n"),
        "form",
        F.when(moves, F.col("first").cast("long")).alias("prefix_chars"),
        F.when(moves, (F.col("second") - F.col("first")).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
