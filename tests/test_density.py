"""Density clusters, against following every chain of neighbours."""

from __future__ import annotations

import random

import pytest

from freightflow.operators.density import density_clusters
from freightflow.operators.lanes import located_points
from freightflow.operators.spatial import radius_pairs
from freightflow.plans.tables import FreightTables
from tests.conftest import data_dir


def _plain(points, pairs, min_points):
    near = {p: [] for p in points}
    for a, b, distance in pairs:
        near[a].append((distance, b))
    core = sorted(p for p in points if len(near[p]) >= min_points)
    cluster, n = {}, 0
    for start in core:
        if start in cluster:
            continue
        reached = [start]
        while reached:
            p = reached.pop()
            if p not in cluster:
                cluster[p] = n
                reached += [q for _, q in near[p] if q in core]
        n += 1
    joined = {p: min((x for x in near[p] if x[1] in core), default=None) for p in points}
    return {(*p, cluster.get(p, cluster[joined[p][1]] if joined[p] else -1), p in cluster) for p in points}


def _pairs(points_df, radius_m):
    return [(tuple(r[:3]), tuple(r[3:6]), r[6]) for r in radius_pairs(points_df, radius_m).collect()]


@pytest.mark.parametrize("min_points", [1, 3, 5])
def test_clusters_of_made_up_points(spark, min_points):
    # Made up: a long chain, a dense patch, two points at one place and scattered ones.
    rng = random.Random(min_points)
    rows = [(f"chain{i:02}", 100 + i * 0.1, 30.0) for i in range(40)] + [("x", 80.0, 10.0), ("y", 80.0, 10.0)]
    rows += [(f"p{i}", 110 + rng.random(), 40 + rng.random()) for i in range(30)]
    df = spark.createDataFrame(rows + rows[:5], "city string, lng double, lat double")
    got = density_clusters(df, 20_000, min_points).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _plain(rows, _pairs(df.distinct(), 20_000), min_points)
