"""Texts of flows come back unchanged through the CSV sink and reader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightflow.operators.lanes import lookup_flows
from freightflow.sources.readers import read_positional
from freightflow.sources.sinks import write_csv

# Made up: texts that CSV files tend to break.
TEXTS = ["a\nb", "a\rb", "a\r\nb", "\\N", 'say "hi"', '"', "a,b", "back\\", '\\"', " padded ", "", None, "煤,炭"]


@pytest.mark.parametrize("single_file", [True, False])
def test_texts_survive_the_round_trip(spark, scratch_dir, single_file):
    df = spark.createDataFrame([(i, t, "end") for i, t in enumerate(TEXTS)], "id int, text string, last string")
    write_csv(df, f"{scratch_dir}/texts", single_file=single_file, order_by=["id"])
    back = read_positional(spark, f"{scratch_dir}/texts", df.schema, "csv")
    assert [tuple(r) for r in back.orderBy("id").collect()] == [tuple(r) for r in df.collect()]


def test_every_given_value_narrows_the_lookup(spark):
    rows = [("coal", "A", "B"), ("coal", "A", "C"), ("ore", "A", "B")]
    flows = spark.createDataFrame(rows, "commodity string, origin_city string, dest_city string")
    assert lookup_flows(flows, commodity="coal").count() == 2
    assert lookup_flows(flows, origin_city="A", dest_city="B").count() == 2
    assert lookup_flows(flows, "coal", "A", "C").collect() == flows.where(F.col("dest_city") == "C").collect()
    assert lookup_flows(flows, commodity="none").count() == 0
