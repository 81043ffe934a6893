"""Cleaning a document corpus and packing it for training.

The stages run in order over the whole table.  Each writes its result to the
shared checkpoint folder, from which the next one reads, so a lost executor
costs no more than the stage at hand.  Every row counts as a document of its
own, also if it has no ``doc_id`` or shares it with others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.llm import jobs, lines, packing, repeats, simhash
from freightflow.llm.rows import by_row, with_own_ids
from freightflow.session import new_run_dir

#: Documents from this probability on are taken as toxic.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity chain does not reject."""
    docs = with_own_ids(docs)
    toxic = jobs.score_toxicity(by_row(docs), spark, sf_dir).where(F.col("toxic") >= TOXIC)
    return _without(docs, toxic)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest of equal and nearly equal lines."""
    docs = with_own_ids(docs)
    return _with_texts(docs, lines.remove_repeated_lines(by_row(docs)))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    docs = with_own_ids(docs)
    return _without(docs, simhash.near_duplicates(by_row(docs)).where("doc_id <> component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long passages that stand in several places."""
    docs = with_own_ids(docs)
    return _with_texts(docs, repeats.remove_repeats(by_row(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row`` is a ``doc_id`` of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias("row")), "row", "left_anti").drop("row")


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with new texts and character counts, in the same columns but ``row``."""
    new = docs.drop("text").join(texts.select(F.col("doc_id").alias("row"), "text"), "row")
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast(dict(docs.dtypes)["n_chars"]))
    return new.select([c for c in docs.columns if c != "row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
