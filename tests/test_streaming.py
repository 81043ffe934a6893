"""Streaming jobs end where the batch jobs do, across restarts."""

from __future__ import annotations

import os
import shutil

from freightflow.plans.geocoding import flows
from freightflow.plans.tables import FreightTables
from freightflow.streaming import jobs
from freightflow.operators.curation import dedupe_station_dim
from freightflow.sources import readers
from freightflow.sources.sinks import write_csv
from tests.conftest import data_dir


def _split_waybills(spark, folder, target, parts=4):
    """Write the folder's waybills as ``parts`` files and return their paths in order."""
    staged = os.path.join(target, "staged")
    spark.read.parquet(readers.table_path(folder, "waybills")).repartition(parts).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _arrive(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(inbox, os.path.basename(f)))


def test_stream_flows_survive_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    files = _split_waybills(spark, folder, scratch_dir)
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "flows", "ckpt"))
    t = FreightTables(spark, folder)
    dim = dedupe_station_dim(t.station_dim())

    _arrive(files[:2], inbox)
    jobs.stream_geocoded_flows(jobs.read_waybill_stream(spark, inbox), dim, out, ckpt).awaitTermination()
    _arrive(files[2:], inbox)
    jobs.stream_geocoded_flows(jobs.read_waybill_stream(spark, inbox), dim, out, ckpt).awaitTermination()
    jobs.stream_geocoded_flows(jobs.read_waybill_stream(spark, inbox), dim, out, ckpt).awaitTermination()

    got = sorted(spark.read.parquet(out).collect(), key=str)
    want = sorted(flows(t).collect(), key=str)
    assert got == want


def test_stream_station_totals_survive_restart(spark, scratch_dir):
    folder = data_dir("odd")
    files = _split_waybills(spark, folder, scratch_dir, parts=3)
    inbox, table, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "totals", "ckpt"))

    for batch in (files[:1], files[1:2], files[2:], []):
        _arrive(batch, inbox)
        jobs.stream_station_totals(jobs.read_waybill_stream(spark, inbox), table, ckpt).awaitTermination()

    got = {r.origin_station: (r.wagons, r.tons, r.revenue) for r in jobs.read_station_totals(spark, table).collect()}
    typed = FreightTables(spark, folder).typed_waybills()
    want = {
        r.origin_station: (r.w, r.t, r.r)
        for r in typed.groupBy("origin_station").agg({"wagons": "sum", "tons": "sum", "revenue": "sum"})
        .withColumnRenamed("sum(wagons)", "w").withColumnRenamed("sum(tons)", "t").withColumnRenamed("sum(revenue)", "r")
        .collect()
    }
    assert got.keys() == want.keys()
    for k, (w, t, r) in want.items():
        gw, gt, gr = got[k]
        assert gw == w
        assert (gt is None and t is None) or abs(gt - t) <= 1e-6 * max(1.0, abs(t))
        assert (gr is None and r is None) or abs(gr - r) <= 1e-6 * max(1.0, abs(r))


def test_replayed_batch_changes_no_total(spark, scratch_dir):
    table = os.path.join(scratch_dir, "totals")
    upsert = jobs.upsert_totals(table)
    schema = "origin_station string, wagons bigint, tons double, revenue double"
    upsert(spark.createDataFrame([("a", 1, 1.0, 1.0), (None, 2, 2.0, 2.0)], schema), 0)
    batch = spark.createDataFrame([("a", 5, 5.0, 5.0)], schema)
    upsert(batch, 1)
    upsert(batch, 1)
    got = sorted(jobs.read_station_totals(spark, table).collect(), key=str)
    assert sorted(got, key=str) == sorted(
        spark.createDataFrame([("a", 5, 5.0, 5.0), (None, 2, 2.0, 2.0)], schema).collect(), key=str
    )


def test_totals_before_any_batch_are_empty(spark, scratch_dir):
    assert jobs.read_station_totals(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_csv_stream_reads_like_the_batch_reader(spark, scratch_dir):
    folder = data_dir("odd")
    inbox = os.path.join(scratch_dir, "inbox")
    write_csv(spark.read.parquet(readers.table_path(folder, "waybills")), inbox, single_file=False)
    out, ckpt = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ckpt")
    stream = jobs.read_waybill_stream(spark, inbox, fmt="csv")
    stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(
        out
    ).awaitTermination()
    batch = readers.read_waybills(spark, inbox, fmt="csv")
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(batch.collect(), key=str)


def test_stream_takes_parquet_columns_by_position(spark, scratch_dir):
    waybills = spark.read.parquet(readers.table_path(data_dir("odd"), "waybills"))
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "raw", "ckpt"))
    waybills.toDF(*[f"field {i}" for i in range(len(waybills.columns))]).repartition(3).write.parquet(inbox)
    stream = jobs.read_waybill_stream(spark, inbox, max_files_per_trigger=1)
    query = stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(waybills.collect(), key=str)


def test_unique_lines_count_once_across_files_and_restarts(spark, scratch_dir):
    folder = data_dir("odd")
    files = _split_waybills(spark, folder, scratch_dir, parts=3)
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "lines", "ckpt"))
    again = os.path.join(scratch_dir, "again.parquet")
    shutil.copy(files[0], again)
    for batch in (files[:2], files[2:], [again]):
        _arrive(batch, inbox)
        jobs.stream_unique_lines(jobs.read_waybill_stream(spark, inbox), out, ckpt).awaitTermination()
    raw = FreightTables(spark, folder).waybills()
    assert raw.count() > raw.distinct().count() == spark.read.parquet(out).count()
