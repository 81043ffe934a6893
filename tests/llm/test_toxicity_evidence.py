"""The toxicity stage keeps documents that the labels say nothing about."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Made up: toxic labels by document, for 18 labelled documents out of 40.
LABELS = {
    "no labels": {},
    "two toxic labels": {i: int(i in (3, 11)) for i in range(18)},
    "only toxic labels": {i: 1 for i in range(18)},
    "only clean labels": {i: 0 for i in range(18)},
}


@pytest.mark.parametrize("case", list(LABELS))
def test_clean_documents_stay(spark, scratch_dir, case):
    rng = random.Random(5)
    words = ["sun", "rain", "snow", "wind", "cloud", "hill", "lake", "tree"]
    texts = [(i, " ".join(rng.choices(words, k=30)) if i % 10 else None) for i in range(40)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1 - toxic, toxic) for i, toxic in LABELS[case].items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch_dir).count() == 40
