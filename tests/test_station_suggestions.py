"""Suggestions for unmatched station names, against comparing every pair of names."""

from __future__ import annotations

from collections import Counter

import pytest

from freightflow.operators.audits import station_suggestions
from freightflow.plans import audits
from freightflow.plans.tables import FreightTables
from tests.conftest import data_dir


def _one_edit(a, b):
    """Edits between two texts if there are at most one, else None."""
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b, strict=True)) == 1 else None
    a, b = sorted((a, b), key=len)
    return 1 if len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b))) else None


def _plain(waybills, gazetteer):
    def bureau(text):
        text = (text or "").strip(" \t\r\n")
        return (text[:-3] + "局" if text.endswith("铁路局") else text) or None

    listed = {(s[:-1] if s[-1:] in ("站", "'") and s else s, city, b) for s, city, b in gazetteer}
    known = {s for s, _, _ in listed}
    ends = Counter((s, bureau(b)) for row in waybills for s, b in (row[:2], row[2:]) if s is not None)
    ends = {k: n for k, n in ends.items() if (k[0][:-1] if k[0][-1:] in tuple("东西南北境',") else k[0]) not in known}
    rows = set()
    for name in {s for s, _ in ends}:
        total = sum(n for (s, _), n in ends.items() if s == name)
        near = {(s, c, e) for s, c, _ in listed if (e := _one_edit(name.strip(" \t\r\n"), s)) is not None}
        for s, c, e in near:
            same = sum(n for (x, b), n in ends.items() if x == name and b is not None and (s, c, b) in listed)
            rows.add((name, s, c, e, total, same))
        if not near:
            rows.add((name, None, None, None, total, 0))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_of_the_tables(spark, folder):
    t = FreightTables(spark, data_dir(folder))
    waybills = t.waybills().select("origin_station", "origin_bureau", "dest_station", "dest_bureau").collect()
    gazetteer = t.gazetteer(with_bureau=True).select("station", "city", "bureau").collect()
    got = [tuple(r) for r in audits.station_name_suggestions(spark, data_dir(folder)).collect()]
    expected = _plain([tuple(r) for r in waybills], [tuple(r) for r in gazetteer])
    assert len(got) == len(expected) and set(got) == expected
    checklist = audits.station_match_checklist(spark, data_dir(folder))
    assert {r[0] for r in got} == {r.station for r in checklist.where("city IS NULL").collect()}


def test_suggestions_for_made_up_names(spark):
    # Made up: an inserted, a missing and a wrong character, an empty name, and one far from all.
    names = [" abcd\t", "ab", "abx", "", "zzzz", None]
    waybills = spark.createDataFrame(
        [(n, "甲铁路局", "abc", "x") for n in names],
        "origin_station string, origin_bureau string, dest_station string, dest_bureau string",
    )
    gazetteer = spark.createDataFrame([("abc站", "c", "甲局"), ("q站", "d", None)], "station string, city string, bureau string")
    got = {tuple(r) for r in station_suggestions(waybills, gazetteer).collect()}
    assert got == {
        (" abcd\t", "abc", "c", 1, 1, 1), ("ab", "abc", "c", 1, 1, 1), ("abx", "abc", "c", 1, 1, 1),
        ("", "q", "d", 1, 1, 0), ("zzzz", None, None, None, 1, 0),
    }
