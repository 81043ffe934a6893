"""Audits on small hand-made tables."""

from __future__ import annotations

from freightflow.operators.audits import repeated_waybill_ids, station_key_collisions
from freightflow.sources.layouts import WAYBILLS_RAW


def _row(id_, tons="10", shipper="甲公司", origin="甲乙东", dest="丙丁"):
    # Made-up waybill lines for the test.
    return (id_, "T1", "2016-01-02", "煤", "1000001", "甲局", origin, "乙局", dest, shipper, "N", "1", tons, "100")


def test_repeats_and_rekeyed_lines(spark):
    rows = [
        _row("1"), _row("1"),
        _row("2"), _row("2", tons="11"),
        _row("3", shipper=None), _row("3", shipper=""), _row("3", shipper=None),
        _row("4"),
    ]
    df = spark.createDataFrame(rows, WAYBILLS_RAW)
    got = {r.id: (r.rows, r.distinct_rows) for r in repeated_waybill_ids(df).collect()}
    assert got == {"1": (2, 1), "2": (2, 2), "3": (3, 2)}


def test_key_collisions(spark):
    rows = [_row("1", origin="甲乙东"), _row("2", origin="甲乙西", dest="甲乙"), _row("3", origin="戊己")]
    df = spark.createDataFrame(rows, WAYBILLS_RAW)
    got = {(r.station_key, r.raw_station): r.waybills for r in station_key_collisions(df).collect()}
    assert got == {("甲乙", "甲乙东"): 1, ("甲乙", "甲乙西"): 1, ("甲乙", "甲乙"): 1}
