"""Column expressions against plain-Python statements of the same rules, on generated input."""

import math
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from crimescope.functions import currency_int, haversine_km, part_of_day, whole_int

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet="0123456789 +-.$,\tx", max_size=9)


def _py_part(t):
    if t is None:
        return None
    if 500 <= t <= 1159:
        return "Morning"
    if 1200 <= t <= 1659:
        return "Afternoon"
    if 1700 <= t <= 2059:
        return "Evening"
    return "Night"


def _py_whole(s):
    if s is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", s):
        return None
    v = int(s.strip())
    return v if -(2**31) <= v < 2**31 else None


def _py_currency(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*", s.replace("$", "").replace(",", ""))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _py_haversine(a, b, c, d):
    dphi, dlam = math.radians(c - a), math.radians(d - b)
    h = math.sin(dphi / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(dlam / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3000, 3000)), min_size=1, max_size=40))
def test_part_of_day_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t int")
    assert [r[0] for r in df.select(part_of_day("t")).collect()] == [_py_part(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_whole_int_and_currency_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(whole_int("t"), currency_int("t")).collect()
    assert [r[0] for r in rows] == [_py_whole(v) for v in values]
    assert [r[1] for r in rows] == [_py_currency(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(*[st.floats(-89.9, 89.9), st.floats(-179.9, 179.9)] * 2), min_size=1, max_size=40))
def test_haversine_formula(spark, quads):
    df = spark.createDataFrame(quads, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for g, q in zip(got, quads):
        assert abs(g - _py_haversine(*q)) <= 1e-9 * max(1.0, g)
