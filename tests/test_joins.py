"""The lookup join gives the same rows broadcast or salted."""

from __future__ import annotations

import pytest

from freightflow.operators.geocode import waybill_ends
from freightflow.operators.joins import lookup_join
from freightflow.plans.tables import FreightTables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, spark_rows


@pytest.fixture()
def frames(spark):
    # Made-up facts with one hot key holding most rows, a NULL key and a key with no match.
    facts = [(i, "hot" if i % 3 else f"k{i % 7}", float(i)) for i in range(300)]
    facts += [(1000, None, 1.0), (1001, "missing", 2.0)]
    lookup = [("hot", "H1"), ("hot", "H2"), ("k0", "Z"), ("k3", "T"), (None, "N")]
    return (
        spark.createDataFrame(facts, "id int, key string, v double"),
        spark.createDataFrame(lookup, "lk string, label string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_broadcast(frames, how):
    facts, lookup = frames
    broadcast = lookup_join(facts, lookup, ["key"], ["lk"], how)
    salted = lookup_join(facts, lookup, ["key"], ["lk"], how, max_rows=0, salts=8)
    assert broadcast.columns == salted.columns
    assert_same_rows(spark_rows(salted), spark_rows(broadcast))


def test_salted_join_spreads_a_hot_key(frames):
    facts, lookup = frames
    salted = lookup_join(facts, lookup, ["key"], ["lk"], "inner", max_rows=0, salts=8)
    plan_rows = salted.filter("key = 'hot'").count()
    assert plan_rows == 2 * facts.filter("key = 'hot'").count()


def test_salted_geocoding_on_real_tables(spark):
    t = FreightTables(spark, data_dir("sf0.01"))
    ends = waybill_ends(t.typed_waybills(), carry=["id", "tons"])
    dim = t.station_dim().select("station", "city")
    for how in ("inner", "left_anti"):
        broadcast = lookup_join(ends, dim, ["station"], ["station"], how)
        salted = lookup_join(ends, dim, ["station"], ["station"], how, max_rows=0)
        assert_same_rows(spark_rows(salted), spark_rows(broadcast))
