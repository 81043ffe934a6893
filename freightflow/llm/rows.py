"""Telling the rows of a table apart when their ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.session import new_run_dir


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number that no two rows share, in the order of ``doc_id``.

    Rows with the same ``doc_id`` follow each other, and rows without one come
    last.  If all ids are there and differ, ``row`` is the ``doc_id``.
    Otherwise the rows are numbered once and kept in the shared folder, so that
    they have the same numbers however often the result is read.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    folder = new_run_dir(docs.sparkSession, "rows")
    # The place in the table parts equal ids, so that many of them spread over the tasks.
    placed = docs.withColumn("row", F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), "row")
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``with_own_ids`` with ``row`` as their ``doc_id``."""
    return docs.select(F.col("row").alias("doc_id"), "text")
