"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes a session and a folder with ``documents.parquet`` and the other
tables, and returns one row per document (or vector, or packed piece) with a
digest of the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.llm import alignment, bpe, embeddings, infill, licenses, lines, packing, repeats, simhash, toxicity, webtext


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count and hashes of ids and decoded text."""
    encoded = bpe.encode_documents(table(spark, data_dir, "documents"))
    return bpe.decode_documents(encoded).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices per document, with the labels that they give."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    n_base = F.size("names").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "blocks.label")).alias("labels"),
        F.when(n_base > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)))
        .alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def score_toxicity(docs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and probabilities of two categories for ``docs``: toxic junk, and toxic.

    The chain is fitted on the labelled rows of the folder's own documents.
    """
    labels = table(spark, data_dir, "labels").select(
        "doc_id",
        (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"),
        "toxic",
    )
    chain = toxicity.fit_chain(table(spark, data_dir, "documents"), labels, ["toxic_junk", "toxic"])
    return chain.predict(docs)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it is taken as toxic."""
    scores = score_toxicity(table(spark, data_dir, "documents"), spark, data_dir)
    return scores.select(
        "doc_id",
        F.col("toxic_junk").alias("junk_probability"),
        F.col("toxic").alias("probability"),
        (F.col("toxic") >= 0.5).alias("toxic"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates that it is in."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embeddings.near_duplicates(table(spark, data_dir, "embeddings"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes and more that stand in several places."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that equal an earlier one or are one edit away from it."""
    cut = lines.remove_repeated_lines(table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_lines",
        F.size("removed").cast("long").alias("n_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle example of every document, and the text read back from it."""
    examples = infill.infill_examples(table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    documents = table(spark, data_dir, "documents")
    # Texts without tokens keep an empty string.
    found = alignment.align_documents(
        documents, groups=lambda written: F.when(written == "", "").otherwise(F.sha2(written, 256))
    )
    return found.withColumnRenamed("groups", "groups_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = webtext.extract_texts(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
