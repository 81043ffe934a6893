"""Formatting conversations as training windows of bounded size.

Prefix sums of the turns' token counts cut a conversation into spans of whole
turns.  Each span becomes a window that opens with the conversation's system
turn and a limited stretch of the turns before it.  What is repeated lies
outside the loss mask, so every assistant turn is learned exactly once.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Control strings inside a text get a backslash after their
first character, which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Control strings of common chat templates, cut after their first character.
# Backslashes in between belong to the text and are counted, not replaced.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|<?/?SYS>>|/?INST\])"

#: Turns of a conversation that one task sums up at most, if turns are numbered.
BLOCK = 512


def escape(text: Column) -> Column:
    """Put a backslash into every control string of a text."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def _with_positions(turns: DataFrame, budget: int) -> DataFrame:
    """Add ``before``, the tokens before a turn, and ``span``, which names its span.

    Totals of blocks of turns are summed first, so a very long conversation is
    not summed in one task.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    alone = (F.col("tokens") > budget / 2).cast("long")
    turns = turns.withColumn("alone", alone).withColumn("block", F.floor(F.col("turn") / BLOCK))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = earlier.partitionBy("conv_id", "block").orderBy(*order)
    of_blocks = earlier.partitionBy("conv_id").orderBy(F.col("block").asc_nulls_first())

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    blocks = (
        turns.groupBy("conv_id", "block")
        .agg(F.sum("tokens").alias("tokens"), F.sum("alone").alias("alone"))
        .select(
            F.col("conv_id").alias("c"),
            F.col("block").alias("b"),
            before("tokens", of_blocks).alias("tokens_before"),
            before("alone", of_blocks).alias("alone_before"),
        )
    )
    summed = turns.withColumn("tokens_in", before("tokens", in_block)).withColumn(
        "alone_in", before("alone", in_block)
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b"))
    position = F.col("tokens_before") + F.col("tokens_in")
    # A long turn starts a span, and so does the turn after it.
    cuts = 2 * (F.col("alone_before") + F.col("alone_in")) + F.col("alone")
    return summed.join(blocks, same).select(
        "conv_id",
        "role",
        "text",
        "tokens",
        position.alias("before"),
        F.struct(F.floor(position / (budget / 2)).alias("part"), cuts.alias("cuts")).alias("span"),
    )


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of whole turns, ready for training.

    Returns one row per window: ``conv_id``; ``window``, the tokens before its
    first new turn, which puts windows in order; ``text``; ``loss``, the
    stretches of ``text`` (start from 0, length) to learn; and ``repeated``,
    the number of leading turns that other windows hold as new ones.

    New turns take at most ``budget`` tokens, unless a single turn is longer,
    and repeated ones at most ``history`` besides the system turn.  Four bytes
    count as a token.  Turns are ordered by ``turn``, null first, then by role
    and text; repeated rows are turns of their own.  A null text or role is
    empty.  Other columns are ignored.
    """
    turns = _with_positions(
        conversations.select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).withColumn("tokens", 8 + F.ceil(F.octet_length("text") / 4)),
        budget,
    )
    window = F.min("before").over(Window.partitionBy("conv_id", "span")).alias("window")
    new = turns.select("conv_id", "role", "text", "tokens", "before", window)

    # A turn is repeated in the windows that start up to ``history`` tokens later.
    starts = new.where("before = window AND window > 0").select("conv_id", "window")
    lately = F.floor(F.col("window") / history)
    wanted = starts.withColumn("near", F.explode(F.array(lately, lately - 1)))
    repeatable = new.where("before > 0 OR role <> 'system'").drop("window")
    close = (F.col("before") < F.col("window")) & (F.col("before") >= F.col("window") - history)
    lines = ["conv_id", "window", "before", "role", "text"]
    context = (
        repeatable.withColumn("near", F.floor(F.col("before") / history))
        .join(wanted, ["conv_id", "near"])
        .where(close)
        .select(*lines)
    )
    system = new.where("before = 0 AND role = 'system'").drop("window").join(starts, "conv_id")

    written = F.concat(
        F.lit(START), F.url_encode("role"), F.lit("\n"), escape(F.col("text")), F.lit(f"{END}\n")
    )
    in_window = Window.partitionBy("conv_id", "window").orderBy("before")
    start = F.sum(F.length("written")).over(in_window) - F.length("written")
    header = F.length(F.url_encode("role")) + len(START) + 1
    turn = F.struct(
        "before",
        "written",
        (F.col("before") < F.col("window")).alias("old"),
        F.when(
            (F.col("role") == "assistant") & (F.col("before") >= F.col("window")),
            F.struct(
                (start + header).alias("start"),
                (F.length("written") - header - len(END) - 1).cast("long").alias("length"),
            ),
        ).alias("loss"),
    )
    return (
        new.select(*lines)
        .unionByName(context)
        .unionByName(system.select(*lines))
        .withColumn("written", written)
        .select("conv_id", "window", turn.alias("turn"))
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            "window",
            F.array_join("turns.written", "").alias("text"),
            F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"),
            F.size(F.filter("turns.old", lambda x: x)).alias("repeated"),
        )
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """New turns and learned texts, read back from formatted windows.

    Returns ``conv_id, window``, ``turns`` (role and text of every new turn)
    and ``learned`` (the texts under the loss mask).
    """
    pieces = F.split(F.col("text"), r"\<\|im_start\|\>")
    new = F.slice(pieces, F.col("repeated") + 2, F.greatest(F.size(pieces) - 1 - F.col("repeated"), F.lit(0)))

    def turn(piece: Column) -> Column:
        head = F.instr(piece, "\n")
        text = F.substring(piece, head + 1, F.length(piece) - head - len(END) - 1)
        return F.struct(
            F.url_decode(F.substring(piece, F.lit(1), head - 1)).alias("role"),
            unescape(text).alias("text"),
        )

    def learned(span: Column) -> Column:
        return unescape(
            F.substring(F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int"))
        )

    return windows.select(
        "conv_id", "window", F.transform(new, turn).alias("turns"), F.transform("loss", learned).alias("learned")
    )
