"""Station-name keys of waybills and of the gazetteer."""

from __future__ import annotations

from freightflow.functions.stations import gazetteer_key, station_key

# Station names here are made up for the test.
WAYBILL_KEYS = [
    ("北京西", "北京"),
    ("济南", "济"),
    ("满洲里境", "满洲里"),
    ("东", ""),
    ("甲乙'", "甲乙"),
    ("甲乙,", "甲乙"),
    ("甲乙东东", "甲乙东"),
    (" 甲乙 ", " 甲乙 "),
    ("甲乙站", "甲乙站"),
    ("", ""),
    (None, None),
]

GAZETTEER_KEYS = [
    ("甲乙站", "甲乙"),
    ("甲乙站'", "甲乙站"),
    ("甲乙'", "甲乙"),
    ("甲乙", "甲乙"),
    ("站站", "站"),
    (None, None),
]


def test_waybill_key(spark):
    df = spark.createDataFrame(WAYBILL_KEYS, "s string, k string")
    for r in df.select("k", station_key("s").alias("got")).collect():
        assert r.got == r.k


def test_gazetteer_key(spark):
    df = spark.createDataFrame(GAZETTEER_KEYS, "s string, k string")
    for r in df.select("k", gazetteer_key("s").alias("got")).collect():
        assert r.got == r.k
