"""Unusual months of a lane, worked by hand."""

from __future__ import annotations

import datetime as dt

from freightflow.operators.lanes import unusual_months


def _month(i):
    return dt.date(2015 + i // 12, i % 12 + 1, 1)


def test_surges_and_months_without_flows(spark):
    # Made up: a-b carries 5,000 t a month, nothing in month 8 and a surge in month 10; c-d starts in month 9.
    rows = [(_month(i), "a", "b", 2, 9_000.0 if i == 10 else 5_000.0) for i in range(12) if i != 8]
    rows += [(_month(9), "c", "d", 1, 3_000.0), (_month(10), "c", "d", 1, 3_500.5)]
    totals = spark.createDataFrame(rows, "month date, origin_city string, dest_city string, flows bigint, tons double")
    got = {(r.origin_city, r.month): (r.flows, r.tons, round(r.change, 3)) for r in unusual_months(totals).collect()}
    # After month 8 the lane's months differ so much that its surge is usual; exactly 3,000 t is usual too.
    assert got == {("a", _month(8)): (0, 0.0, -5000.0)}
    assert ("c", _month(10)) in {
        (r.origin_city, r.month) for r in unusual_months(totals, spreads=2, least_tons=2_999).collect()
    }
    assert unusual_months(totals.limit(0)).count() == 0
