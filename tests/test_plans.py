"""Physical plans: built-in expressions only, no all-pairs joins, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from freightflow.plans import audits, corridors, geocoding, lanes, rankings
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        rankings.waybill_rankings,
        geocoding.city_traffic_reports,
        geocoding.geocoded_flows_export,
        audits.repeated_waybill_ids,
        audits.unmatched_station_traffic,
        lanes.dated_lane_totals,
        corridors.radius_city_pairs,
        corridors.corridor_pooling,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_or_all_pairs_operators(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan


def test_lane_scan_reads_only_the_columns_it_needs(spark):
    plan = _plan(lanes.lane_report(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    waybill_scans = [s for s in schemas if "origin_station" in s]
    assert waybill_scans
    for s in waybill_scans:
        assert set(f.split(":")[0] for f in s.split(",")) == {"origin_station", "dest_station", "tons"}
    assert "PushedFilters: [IsNotNull(origin_station), IsNotNull(dest_station)]" in plan


def test_lookups_are_broadcast(spark):
    plan = _plan(geocoding.geocoded_flows_export(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_rankings_aggregate_once_with_a_partial_step(spark):
    # The operator tree comes first in a formatted plan, then one block per node.
    tree = _plan(rankings.waybill_rankings(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert tree.count("HashAggregate") == 2
    assert tree.count("Exchange") == 1
