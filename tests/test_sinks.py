"""The headerless CSV sink, the readers, and the jobs that publish files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freightflow.plans import corridors, handoffs, lanes, rankings
from freightflow.plans.geocoding import flows
from freightflow.plans.tables import FreightTables
from freightflow.sources import layouts, readers, sinks
from freightflow.sources.sinks import write_csv
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, spark_rows


def _part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_sink_never_overwrites(spark, scratch_dir):
    df = spark.range(3)
    target = os.path.join(scratch_dir, "out")
    write_csv(df, target)
    with pytest.raises(Exception):
        write_csv(df, target)


def test_dirty_text_round_trip(spark, scratch_dir):
    # Made-up values with the separators, quotes and blanks that exports carry.
    rows = [
        ("钢材, 袋装", "a\"b", " padded ", ""),
        (None, "'", "x\ny", "N"),
        ("", None, "\t", "Y"),
    ]
    schema = "commodity string, commodity_code string, origin_city string, is_turnkey string"
    df = spark.createDataFrame(rows, schema)
    target = os.path.join(scratch_dir, "text")
    write_csv(df, target)
    back = readers.read_positional(spark, target, df.schema, fmt="csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_large_partitions_are_written_in_several_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 10)
    df = spark.range(25).coalesce(1)
    parts, single = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "single")
    write_csv(df, parts, single_file=False)
    write_csv(df, single)
    assert len(_part_files(parts)) == 3
    assert len(_part_files(single)) == 1
    back = readers.read_positional(spark, parts, df.schema, fmt="csv")
    assert sorted(r.id for r in back.collect()) == list(range(25))


def test_one_file_per_report_sorted(spark, scratch_dir):
    out = os.path.join(scratch_dir, "rankings")
    rankings.waybill_rankings(spark, data_dir("sf0.001"), out_dir=out)
    folders = sorted(os.listdir(out))
    assert len(folders) == 12
    for folder in folders:
        assert len(_part_files(os.path.join(out, folder))) == 1
    totals = readers.read_positional(
        spark,
        os.path.join(out, "shipper_totals"),
        layouts.StructType(
            layouts._text("shipper") + [layouts.StructField("w", layouts.LongType())] + layouts._double("t", "r")
        ),
        fmt="csv",
    ).collect()
    revenue = [r.r for r in totals if r.r is not None]
    assert revenue == sorted(revenue, reverse=True)
    with pytest.raises(Exception):
        rankings.waybill_rankings(spark, data_dir("sf0.001"), out_dir=out)


def test_flows_round_trip_equals_flows(spark):
    folder = data_dir("odd")
    back = handoffs.flows_csv_roundtrip(spark, folder)
    source = flows(FreightTables(spark, folder)).drop("work_date")
    assert back.schema == layouts.FLOWS
    assert sorted(back.collect(), key=str) == sorted(source.collect(), key=str)


def test_round_trip_target_must_be_new(spark, scratch_dir):
    target = os.path.join(scratch_dir, "flows")
    handoffs.flows_csv_roundtrip(spark, data_dir("sf0.001"), target=target)
    with pytest.raises(Exception):
        handoffs.flows_csv_roundtrip(spark, data_dir("sf0.001"), target=target)


def test_station_dim_reload_reads_part_files(spark, scratch_dir):
    target = os.path.join(scratch_dir, "dim")
    back = handoffs.station_dim_reload(spark, data_dir("odd"), target=target)
    source = FreightTables(spark, data_dir("odd")).station_dim()
    assert sorted(back.collect(), key=str) == sorted(source.collect(), key=str)


def test_city_tonnage_reload_layout(spark):
    back = handoffs.city_tonnage_reload(spark, data_dir("sf0.001"))
    assert [f.name for f in back.schema.fields] == ["city", "wagons", "tons", "revenue", "lng", "lat"]
    assert back.schema["wagons"].dataType == layouts.LongType()


def test_corridor_job_writes_its_outputs(spark, scratch_dir):
    out = os.path.join(scratch_dir, "corridors")
    result = corridors.corridor_pooling(spark, data_dir("sf0.001"), out_dir=out, threshold=30_000)
    assert sorted(os.listdir(out)) == ["corridors", "stage_counts", "viable"]
    schema = "origin_center string, dest_center string, tons double"
    viable = spark.read.schema(schema).csv(os.path.join(out, "viable")).collect()
    assert len(viable) == result.filter(F.col("tons") > 30_000).count()
    tons = [r.tons for r in viable]
    assert tons == sorted(tons, reverse=True)


def test_csv_and_parquet_layouts_read_alike(spark, scratch_dir):
    folder = data_dir("sf0.001")
    parquet = readers.read_gazetteer(spark, readers.table_path(folder, "gazetteer"))
    target = os.path.join(scratch_dir, "gazetteer")
    spark.read.parquet(readers.table_path(folder, "gazetteer")).write.option("header", "false").csv(target)
    csv = readers.read_gazetteer(spark, target, fmt="csv")
    assert sorted(parquet.collect(), key=str) == sorted(csv.collect(), key=str)


def test_csv_export_folder_gives_the_same_flows(spark, scratch_dir):
    # The odd folder's tables, re-exported as headerless CSV folders.
    folder = data_dir("odd")
    for name in ("waybills", "gazetteer", "station_review", "extra_coords"):
        write_csv(spark.read.parquet(readers.table_path(folder, name)), os.path.join(scratch_dir, name), single_file=False)
    from_csv = FreightTables(spark, scratch_dir, fmt="csv")
    from_parquet = FreightTables(spark, folder)
    assert sorted(from_csv.typed_waybills().collect(), key=str) == sorted(
        from_parquet.typed_waybills().collect(), key=str
    )
    assert sorted(flows(from_csv).collect(), key=str) == sorted(flows(from_parquet).collect(), key=str)
    # Lane sums may differ in the last bits: the two formats partition differently.
    assert_same_rows(spark_rows(lanes.lane_report(spark, from_csv)), spark_rows(lanes.lane_report(spark, folder)))
