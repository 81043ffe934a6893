"""Ordering helpers: top-k tables and numbered listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, number_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, numbered from 1 in ``number_col``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k followed by a
    merge of at most ``n`` rows per partition, so the full table is never
    sorted.  The numbering window then runs over those ``n`` rows only.
    ``order`` must be a total order for the numbering to be stable.
    """
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(number_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(number_col, *[c for c in df.columns])
