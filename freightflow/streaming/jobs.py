"""Waybill jobs over a stream of arriving export files.

Waybill files land in a folder; each job reads the folder as a file stream
with the export's explicit layout and keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off: every file is
processed exactly once.

* ``stream_geocoded_flows`` appends city-to-city flows to a Parquet
  folder.  The file sink commits each micro-batch atomically in its own
  log, so a restart neither loses nor repeats output rows.
* ``stream_station_totals`` keeps running wagons, tons and revenue per
  origin station in streaming state and upserts the changed stations into
  a result table after every micro-batch.  The table is an append-only log:
  each micro-batch adds its changed stations' running totals, tagged with
  the batch id, in a folder of its own, and the current totals are each
  station's row of the highest batch.  Nothing is ever overwritten: a
  replayed batch adds a second copy of the same rows, which changes no
  result.  Late rows count like any other: nothing is windowed by date.
* ``stream_unique_lines`` passes every distinct line on once.  Its state is
  a hash per line seen and is never forgotten, since exports repeat lines
  however late; on a cluster, keep it in the RocksDB state store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators.curation import dedupe_station_dim, station_dimension
from freightflow.operators.geocode import geocode_both_ends
from freightflow.operators.ingest import cast_measures
from freightflow.plans.tables import FLOWS_SQL, TYPED_WAYBILLS_SQL
from freightflow.session import new_run_dir
from freightflow.sources import layouts, readers

# DuckDB statements of the final results: the stream ends where the batch jobs do.
WAYBILL_STREAM_GEOCODED_FLOWS_SQL = FLOWS_SQL
WAYBILL_STREAM_UNIQUE_LINES_SQL = TYPED_WAYBILLS_SQL.replace("FROM waybills", "FROM (SELECT DISTINCT * FROM waybills)")
WAYBILL_STREAM_STATION_TOTALS_SQL = (
    f"SELECT origin_station, sum(wagons)::BIGINT AS wagons, sum(tons) AS tons, sum(revenue) AS revenue "
    f"FROM ({TYPED_WAYBILLS_SQL}) GROUP BY origin_station"
)

_TOTALS_SCHEMA = "origin_station string, wagons bigint, tons double, revenue double"

# How Spark names the errors of a folder that is missing or holds no files.
_NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_waybill_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int = 100
) -> DataFrame:
    """The 14-column waybill export as a stream of the files arriving at ``source``.

    ``source`` is a folder or a glob.  Columns are taken by position, as the
    batch reader takes them.  For formats that carry names, the files present
    at the start tell how the columns are called; before the first file
    arrives they are taken to bear the layout's names.  A backlog is read in
    micro-batches of ``max_files_per_trigger`` files, so a failure repeats
    one of them and not all.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        # Empty and missing fields read as the batch reader reads them.
        reader = reader.schema(layouts.WAYBILLS_RAW).option("header", "false")
        return reader.options(**readers.CSV_TEXT, multiLine="true").csv(source)
    try:
        present = spark.read.format(fmt).load(source).schema
    except AnalysisException as error:
        if error.getCondition() not in _NO_FILES:
            raise
        present = layouts.WAYBILLS_RAW
    return readers.by_position(reader.schema(present).format(fmt).load(source), layouts.WAYBILLS_RAW, source)


def stream_geocoded_flows(
    waybills: DataFrame, dim: DataFrame, out_dir: str, checkpoint_dir: str
):
    """Start appending the flows of a waybill stream to ``out_dir``; returns the query.

    ``dim`` is the fixed station dimension (deduplicated); the stream-static
    join broadcasts it to the micro-batches.  The query processes what is
    available and stops.
    """
    flows = geocode_both_ends(cast_measures(waybills), dim)
    return (
        flows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def upsert_totals(table_dir: str, key: str = "origin_station"):
    """A ``foreachBatch`` function that upserts a batch of updated totals by ``key``.

    The batch's rows are appended below ``table_dir`` in a new folder
    ``batch=<id>/attempt=<uuid>``, tagged with the batch id.  A replayed
    batch recomputes the same rows from the same state, so its second
    attempt duplicates the first and the upsert stays idempotent.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The attempt name starts with a letter so it always reads back as text.
        target = f"{table_dir}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    return upsert


def current_totals(log: DataFrame, key: str = "origin_station") -> DataFrame:
    """The latest totals per ``key`` of an upsert log: each key's row of its highest batch.

    ``max_by`` combines partially before the shuffle, so a key changed in
    every batch costs one row per task, not one row per batch.  The NULL
    key is a key like any other.
    """
    values = [c for c in log.columns if c not in (key, "batch", "attempt")]
    latest = log.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch").cast("long")).alias("_latest")
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in values])


def stream_station_totals(waybills: DataFrame, table_dir: str, checkpoint_dir: str):
    """Start keeping running totals per origin station of a waybill stream; returns the query."""
    totals = (
        cast_measures(waybills)
        .groupBy("origin_station")
        .agg(
            F.sum("wagons").alias("wagons"),
            F.sum("tons").alias("tons"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert_totals(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_station_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current station totals of a result table written by ``stream_station_totals``.

    Before the first micro-batch has written anything the totals are empty.
    """
    try:
        log = spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() not in _NO_FILES:
            raise
        return spark.createDataFrame([], _TOTALS_SCHEMA)
    return current_totals(log)


def stream_unique_lines(waybills: DataFrame, out_dir: str, checkpoint_dir: str):
    """Start appending each distinct line of a waybill stream to ``out_dir``, typed; returns the query.

    Lines are the same when the raw texts of all columns are; case and white
    space count, and a missing text equals only a missing one.
    """
    # Missing texts are left out of the JSON form, so they differ from empty ones.
    line = F.unhex(F.sha2(F.to_json(F.struct(*waybills.columns)), 256))
    unique = cast_measures(waybills.withColumn("_line", line).dropDuplicates(["_line"]).drop("_line"))
    return (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def _waybill_source(data_dir: str) -> str:
    # A one-name glob: the waybill file of the folder is the stream's only input.
    return f"{data_dir.rstrip('/')}/{{waybills.parquet}}"


def waybill_stream_geocoded_flows(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Stream the folder's waybills through geocoding into a flows folder; return its content.

    ``run_dir`` holds the output and the checkpoint; running again with the
    same folder resumes and adds only rows of new files.
    """
    run_dir = run_dir or new_run_dir(spark, "waybill_stream_geocoded_flows")
    dim = dedupe_station_dim(
        station_dimension(
            readers.read_station_review(spark, readers.table_path(data_dir, "station_review")),
            readers.read_gazetteer(spark, readers.table_path(data_dir, "gazetteer")),
            readers.read_extra_coords(spark, readers.table_path(data_dir, "extra_coords")),
        )
    )
    query = stream_geocoded_flows(
        read_waybill_stream(spark, _waybill_source(data_dir)),
        dim,
        f"{run_dir}/flows",
        f"{run_dir}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run_dir}/flows")


def waybill_stream_station_totals(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Stream the folder's waybills into running origin-station totals; return the result table."""
    run_dir = run_dir or new_run_dir(spark, "waybill_stream_station_totals")
    query = stream_station_totals(
        read_waybill_stream(spark, _waybill_source(data_dir)),
        f"{run_dir}/totals",
        f"{run_dir}/checkpoint",
    )
    query.awaitTermination()
    return read_station_totals(spark, f"{run_dir}/totals")


def waybill_stream_unique_lines(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Stream the folder's waybills into a folder that holds each distinct line once; return its content."""
    run_dir = run_dir or new_run_dir(spark, "waybill_stream_unique_lines")
    query = stream_unique_lines(
        read_waybill_stream(spark, _waybill_source(data_dir)), f"{run_dir}/lines", f"{run_dir}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run_dir}/lines")
