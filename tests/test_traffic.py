"""Empty wagon moves and the clean waybill table on hand-worked rows, with their reports."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np

from freightflow.functions.geo import haversine_m
from freightflow.operators.empties import distances_m, empty_moves, wagon_balances, wagons_left_out
from freightflow.operators.ingest import agreed_lines, clean_fields, line_counts, lines_by_id
from freightflow.plans import ingest, traffic
from tests.conftest import data_dir

JAN, FEB = dt.date(2016, 1, 1), dt.date(2016, 2, 1)


def test_moves_worked_by_hand(spark):
    # Made up: a, b and c lie on the equator; b has a second point beside c; d has none.
    flows = spark.createDataFrame(
        [("a", "b", 10, "2016-01-05"), ("a", "c", 4, "20160120"), ("c", "a", 1, "2016/1/9"), ("b", "d", 3, "2016-02-01"),
         ("a", "b", None, "2016-01-05"), ("a", "b", 7, "soon"), ("c", "c", 5, "2016-01-02")],
        "origin_city string, dest_city string, wagons int, work_date string",
    )
    points = spark.createDataFrame(
        [("a", 100.0, 0.0), ("b", 101.0, 0.0), ("b", 110.0, 0.0), ("c", 110.5, 0.0)], "city string, lng double, lat double"
    )
    balances = wagon_balances(flows)
    got = {(r.month, r.city): r.balance for r in balances.collect()}
    assert got == {(JAN, "a"): -13, (JAN, "b"): 10, (JAN, "c"): 3, (FEB, "b"): -3, (FEB, "d"): 3, (None, "a"): -7, (None, "b"): 7}
    moves = [(r.month, r.from_city, r.to_city, r.wagons, round(r.distance_m)) for r in empty_moves(balances, points).collect()]
    assert sorted(moves) == [(JAN, "b", "a", 10, 111319), (JAN, "c", "a", 3, 1168855)]
    assert {r.reason: r.wagons for r in wagons_left_out(flows, balances, points).collect()} == {"no month": 7, "no coordinates": 3}


def _search_anew(balance, apart):
    """Search the nearest pair again after every move."""
    while True:
        pairs = [(apart[a, b], a, b) for a in balance for b in balance if balance[a] > 0 > balance[b] and (a, b) in apart]
        if not pairs:
            return
        distance, a, b = min(pairs)
        wagons = min(balance[a], -balance[b])
        balance[a] -= wagons
        balance[b] += wagons
        yield a, b, wagons, distance


def test_moves_of_the_tables_equal_a_plain_search(spark, scratch_dir):
    folder = data_dir("sf0.001")
    moves = defaultdict(Counter)
    for r in traffic.empty_wagon_moves(spark, folder, scratch_dir).collect():
        moves[r.month][r.from_city, r.to_city, r.wagons, r.distance_m] += 1
    t = traffic.FreightTables(spark, folder)
    p = traffic.located_points(t.station_dim())
    ends = p.toDF("a", "lng1", "lat1").join(p.toDF("b", "lng2", "lat2"))
    apart = {}
    for r in ends.select("a", "b", haversine_m("lng1", "lat1", "lng2", "lat2").alias("m")).collect():
        apart[r.a, r.b] = min(r.m, apart.get((r.a, r.b), r.m))
    balances = defaultdict(dict)
    for r in spark.read.parquet(f"{scratch_dir}/balances").collect():
        balances[r.month][r.city] = r.balance
    del balances[None]
    months = sorted(balances)[:3]
    for month in months:
        expected = Counter((a, b, n, m) for a, b, n, m in _search_anew(balances[month], apart))
        assert moves[month] == expected and expected
    assert spark.read.parquet(f"{scratch_dir}/left_out").count() == 2


def test_distances_equal_the_column_expression(spark):
    rows = spark.range(400).selectExpr("id % 7 * 50.5 - 170 lng1", "id % 11 * 15.1 - 80 lat1", "id * 0.9 - 180 lng2", "id % 170 - 85.0 lat2")
    rows = rows.selectExpr(*(f"cast({c} as double) {c}" for c in rows.columns))
    for r in rows.withColumn("m", haversine_m("lng1", "lat1", "lng2", "lat2")).collect():
        got = distances_m(*(np.array([float(x)]) for x in r[:4]))[0, 0]
        assert abs(got - r.m) <= 2e-4


COLUMNS = "id string, ticket_no string, work_date string, commodity string, commodity_code string, origin_bureau string, origin_station string, dest_bureau string, dest_station string, shipper string, is_turnkey string, wagons string, tons string, revenue string"


def _line(id_, tons="5", station="X' ,", date="2016-01-02"):
    return (id_, " t ", date, "coal\t", "", "甲铁路局", station, "乙局", " Y东\n", None, "y", "2", tons, "7")


def test_clean_lines_worked_by_hand(spark):
    # Made up: 1 repeats in another spelling, 2 has two different lines, 3 stands once.
    rows = [_line("1"), _line("1", tons=" 5.0 ", station="X", date="20160102"), _line("2"), _line("2", tons="6"), _line("3", date="?")]
    by_id = lines_by_id(clean_fields(spark.createDataFrame(rows, COLUMNS)))
    clean = {r.id: tuple(r)[1:] for r in agreed_lines(by_id).collect()}
    rest = ("coal", None, "甲局", "X", "乙局", "Y东", None, "Y", 2, 5.0, 7.0)
    assert clean == {"1": ("t", dt.date(2016, 1, 2), *rest), "3": ("t", None, *rest)}
    assert tuple(line_counts(by_id).first()) == (5, 1, 2, 2)


def test_clean_table_and_quarantine_hold_every_id(spark, scratch_dir):
    raw = spark.read.parquet(f"{data_dir('odd')}/waybills.parquet")
    clean = {r.id for r in ingest.clean_waybill_table(spark, data_dir("odd"), scratch_dir).collect()}
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    set_aside = {r.id for r in quarantine.select("id").collect()}
    assert not clean & set_aside and clean | set_aside == {r.id for r in raw.select("id").collect()}
    counts = spark.read.parquet(f"{scratch_dir}/counts").first()
    assert (counts.read, counts.quarantined, counts.kept) == (raw.count(), quarantine.count(), len(clean))
    assert spark.read.parquet(f"{scratch_dir}/waybills").count() == counts.kept == counts.read - counts.repeats - counts.quarantined
