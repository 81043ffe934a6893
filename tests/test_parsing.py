"""Rules W (wagons) and D (tons, revenue), blank detection and working days."""

from __future__ import annotations

import datetime as dt

import pytest

from freightflow.functions.parsing import is_blank, parse_decimal, parse_wagons, parse_work_day
from freightflow.operators.ingest import measure_outliers

WAGONS = [
    ("3", 3),
    (" 3 ", 3),
    ("3.0", 3),
    ("3.7", 3),
    ("-3.7", -3),
    ("3.", 3),
    ("+12", 12),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("99999999999", None),
    (".5", None),
    ("1e2", None),
    ("", None),
    ("   ", None),
    ("x", None),
    ("N/A", None),
    ("12,480.00", None),
    ("三", None),
    ("3\n", 3),
    ("0\x85", None),
    ("7\u2028", None),
    (None, None),
]

DECIMALS = [
    ("3", 3.0),
    ("  218.8 ", 218.8),
    ("2.1880E+02", 218.8),
    ("1e2", 100.0),
    (".5", 0.5),
    ("-0.25", -0.25),
    ("3.", 3.0),
    ("12,480.00", None),
    ("", None),
    ("N/A", None),
    ("三", None),
    ("1e", None),
    ("--1", None),
    ("1e10\x85", None),
    (None, None),
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


@pytest.mark.parametrize("text, expected", WAGONS)
def test_rule_w(spark, text, expected):
    row = _one_column(spark, [text]).select(parse_wagons("s").alias("v")).first()
    assert row.v == expected


@pytest.mark.parametrize("text, expected", DECIMALS)
def test_rule_d(spark, text, expected):
    row = _one_column(spark, [text]).select(parse_decimal("s").alias("v")).first()
    assert row.v == pytest.approx(expected) if expected is not None else row.v is None


def test_blank(spark):
    rows = _one_column(spark, ["", "  ", "x", None]).select(is_blank("s").alias("b")).collect()
    assert [r.b for r in rows] == [True, True, False, None]


def test_work_day_layouts(spark):
    texts = ["2016-03-07", "2016-3-7", "20160307", "2016/3/7", "2016/03/07", "2016-02-30", "07/03/2016", "2016-03-07\n", None]
    rows = _one_column(spark, texts).select(parse_work_day("s").alias("d")).collect()
    march7 = dt.date(2016, 3, 7)
    assert [r.d for r in rows] == [march7] * 5 + [None, None, None, None]


def test_outliers_are_above_the_limit_for_their_wagons(spark):
    lines = [("at", "2", "400", "200000"), ("above", "2", "-400.5", "200001"), ("none", None, "20000", "x"), ("zero", "0", "20001", None)]
    rows = measure_outliers(spark.createDataFrame(lines, "id string, wagons string, tons string, revenue string"))
    assert sorted((r.id, r.measure, r.raw_text, r.value, r.wagons, r.plausible_max) for r in rows.collect()) == [
        ("above", "revenue", "200001", 200001.0, 2, 200000.0),
        ("above", "tons", "-400.5", -400.5, 2, 400.0),
        ("zero", "tons", "20001", 20001.0, 0, 20000.0),
    ]
