"""The corridor service plan and its shippers, against choosing one corridor at a time."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from freightflow.operators.service import served_lanes, service_plan
from freightflow.plans import corridors
from tests.conftest import data_dir


def _one_at_a_time(members, threshold):
    """(origin_center, dest_center, lanes taken) in order."""
    tons, lanes = {}, defaultdict(set)
    for o, d, a, b, t in members:
        tons[a, b] = t
        lanes[o, d].add((a, b))
    plan, taken = [], set()
    while True:
        left = {c: round(sum(tons[x] for x in own - taken), 3) for c, own in lanes.items()}
        best = min(left, key=lambda c: (-left[c], c), default=None)
        if best is None or left[best] <= threshold:
            return plan
        plan.append((*best, lanes[best] - taken))
        taken |= lanes[best]


@pytest.mark.parametrize("least", [0, -5])
def test_plan_equals_one_choice_at_a_time(spark, least):
    # Made up: 40 corridors over 60 lanes, with many equal sums.
    rng = random.Random(least)
    tons = {(f"a{i % 8}", f"b{i}"): float(rng.randint(least, 9)) for i in range(60)}
    corridor = [(f"o{i % 7}", f"d{i}") for i in range(40)]
    members = [(*c, *lane, tons[lane]) for c in corridor for lane in rng.sample(sorted(tons), rng.randint(1, 12))]
    schema = "origin_center string, dest_center string, origin_city string, dest_city string, tons double"
    served = served_lanes(spark.createDataFrame(members, schema), threshold=6)
    expected = _one_at_a_time(members, 6)
    plan = service_plan(served).orderBy("position").collect()
    assert [(r.position, r.origin_center, r.dest_center, r.lanes) for r in plan] == [
        (i, o, d, len(lanes)) for i, (o, d, lanes) in enumerate(expected, 1)
    ]
    taken = defaultdict(set)
    for r in served.collect():
        taken[r.origin_center, r.dest_center].add((r.origin_city, r.dest_city))
    assert taken == {(o, d): lanes for o, d, lanes in expected}
    assert served_lanes(spark.createDataFrame([], schema)).count() == 0


def test_plan_of_the_tables_and_its_shippers(spark, scratch_dir):
    folder = data_dir("sf0.01")
    members = [tuple(r) for r in corridors.corridor_lane_expansion(spark, folder).select(
        "origin_center", "dest_center", "origin_city", "dest_city", "tons").distinct().collect()]
    plan = corridors.corridor_service_plan(spark, folder, scratch_dir, threshold=100_000).orderBy("position").collect()
    expected = _one_at_a_time(members, 100_000)
    assert [(r.origin_center, r.dest_center, r.lanes) for r in plan] == [(o, d, len(lanes)) for o, d, lanes in expected]
    assert spark.read.parquet(f"{scratch_dir}/lanes").count() == sum(r.lanes for r in plan)
    share, tons = defaultdict(float), defaultdict(float)
    for r in corridors.corridor_plan_shippers(spark, folder, threshold=100_000).collect():
        share[r.origin_center, r.dest_center] += r.share or 0
        tons[r.origin_center, r.dest_center] += r.tons or 0
        assert 0 <= r.turnkey_tons <= (r.tons or 0) + 1e-6
    assert tons == {(r.origin_center, r.dest_center): pytest.approx(r.tons) for r in plan}
    assert all(total == pytest.approx(1) for total in share.values())
