"""Measure parsing and station keys against plain-Python statements of their rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freightflow.functions.parsing import parse_decimal, parse_wagons
from freightflow.functions.stations import gazetteer_key, station_key

# White space as the JVM's regular expressions define \s.
_WS = " \t\n\x0b\f\r"
_W = re.compile(r"[+-]?([0-9]+)(\.[0-9]*)?")
_D = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def rule_w(text):
    if text is None:
        return None
    core = text.strip(_WS)
    m = _W.fullmatch(core)
    if not m:
        return None
    value = int(core.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


def rule_d(text):
    if text is None:
        return None
    core = text.strip(_WS)
    return float(core) if _D.fullmatch(core) else None


TEXTS = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789+-.eE ,\t\n\x85\u2028三x", max_size=12),
        st.from_regex(r"\s?[+-]?[0-9]{1,12}(\.[0-9]{0,3})?\s?", fullmatch=True),
        st.from_regex(r"[+-]?(\.[0-9]{1,3}|[0-9]{1,4}\.?[0-9]{0,2})([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    ),
    min_size=1,
    max_size=300,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_rules_match_their_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_wagons("s").alias("w"), parse_decimal("s").alias("d")).collect()
    for r in rows:
        assert r.w == rule_w(r.s), r.s
        want = rule_d(r.s)
        assert (r.d is None and want is None) or r.d == want, r.s


def waybill_key(s):
    if s is None:
        return None
    return s[:-1] if s and s[-1] in "东西南北境'," else s


def gazetteer_key_of(s):
    if s is None:
        return None
    return s[:-1] if s and s[-1] in "站'" else s


NAMES = st.lists(st.one_of(st.none(), st.text(alphabet="甲乙丙东西南北境站',  ", max_size=6)), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=NAMES)
def test_keys_match_their_statement(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    for r in df.select("s", station_key("s").alias("k"), gazetteer_key("s").alias("g")).collect():
        assert r.k == waybill_key(r.s)
        assert r.g == gazetteer_key_of(r.s)
