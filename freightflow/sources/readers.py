"""Readers for the freight datasets.

Each reader takes a path and a format.  ``csv`` is the headerless,
positional export format; ``parquet`` is a columnar copy of the same
layout.  Either way the columns are taken by position and renamed and typed
by the dataset's layout, so a file's own header names never matter.  Column
pruning and filters still reach a Parquet scan because the renaming is a
plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightflow.sources import layouts


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``data_dir``: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    base = data_dir.rstrip("/")
    return f"{base}/{name}.parquet" if fmt == "parquet" else f"{base}/{name}"


#: How texts are read: quotes are doubled inside quotes, as the sink writes
#: them, and no text of an export stands for NULL (this is a private character).
CSV_TEXT = {"escape": '"', "nullValue": "\ue000"}


def _guess_format(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def read_positional(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None
) -> DataFrame:
    """Read ``path`` and map its leading columns, by position, onto ``schema``.

    CSV is read with the explicit schema: short rows are padded with NULL and
    extra fields are dropped.  An unquoted empty field is NULL and a quoted
    empty field (``""``) is the empty text, which is how the sink writes
    them, so text survives a round trip exactly, line breaks included.  Parquet columns are renamed by position and
    cast to the layout's types; a file with fewer columns than the layout is
    an error, extra trailing columns are ignored.
    """
    fmt = _guess_format(path, fmt)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .options(**CSV_TEXT, multiLine="true")
            .csv(path)
        )
    return by_position(spark.read.format(fmt).load(path), schema, path)


def by_position(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """The leading columns of ``df`` (read from ``path``) under the names and types of ``schema``."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"{path} has {len(df.columns)} columns; the layout needs {len(schema.fields)}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def read_waybills(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The 14-column waybill export, all text (type it with ``cast_measures``)."""
    return read_positional(spark, path, layouts.WAYBILLS_RAW, fmt)


def read_waybills_compact(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The 12-column compact waybill export, all text."""
    return read_positional(spark, path, layouts.WAYBILLS_COMPACT_RAW, fmt)


def read_gazetteer(
    spark: SparkSession, path: str, fmt: str | None = None, with_bureau: bool = False
) -> DataFrame:
    """The wide gazetteer, keeping only station, city, lng and lat, and the bureau on request."""
    return read_positional(spark, path, layouts.GAZETTEER, fmt).select(
        "station", "city", "lng", "lat", *(["bureau"] if with_bureau else [])
    )


def read_station_review(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The hand-reviewed station list: station, bureau, city."""
    return read_positional(spark, path, layouts.STATION_REVIEW, fmt)


def read_extra_coords(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Hand-supplied city coordinates, stored latitude first, as city, lng, lat."""
    return read_positional(spark, path, layouts.EXTRA_COORDS, fmt).select("city", "lng", "lat")


def read_station_dim(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The station dimension (city, station, lng, lat) from a file or part-file folder."""
    return read_positional(spark, path, layouts.STATION_DIM, fmt)


def read_flows(
    spark: SparkSession, path: str, with_date: bool = False, fmt: str | None = None
) -> DataFrame:
    """City-to-city flows in the 11-column layout, or 12 with ``with_date``.

    A 12-column file read without the date simply loses its last field.
    """
    schema = layouts.FLOWS_DATED if with_date else layouts.FLOWS
    return read_positional(spark, path, schema, fmt)


def read_city_tonnage(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Per-city tonnage, reordered for clustering: city, wagons, tons, revenue, lng, lat."""
    return read_positional(spark, path, layouts.CITY_TONNAGE, fmt).select(
        "city", "wagons", "tons", "revenue", "lng", "lat"
    )
