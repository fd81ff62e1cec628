"""Text that only looks like numbers or JSON is unreadable; all rows are made up for the tests."""

import math

import pytest

from crimescope import sources
from crimescope.functions.numbers import text_double
from crimescope.plans import profiles


@pytest.mark.parametrize("text, value", [
    ("1.5", 1.5), (" -2 ", -2.0), (".5", 0.5), ("1e3", 1000.0), ("1d", None), ("1.5f", None), ("0x1p3", None), ("1d \t", None), (" 2F", None), ("inf", math.inf), ("-Infinity", -math.inf), ("1,5", None), ("", None), ("--", None), (None, None),
])
def test_text_double(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(text_double("t")).first()[0] == value


def test_text_double_keeps_nan(spark):
    assert math.isnan(spark.createDataFrame([("NaN",)], "t string").select(text_double("t")).first()[0])


LINES = pytest.mark.parametrize("change, zip_code", [
    (lambda t: t, "90210"), (lambda t: t + ",", "90210"), (lambda t: t + ",,", None), (lambda t: t + " and more", None), (lambda t: t + t, None),
    (lambda t: t.replace('"ZCTA20": "90210"', "'ZCTA20': '90210'"), None), (lambda t: t[:-1], None),
])


@LINES
def test_profile_counts_the_lines_that_load(spark, change, zip_code):
    text = '{ "type": "Feature", "properties": { "ZCTA20": "90210" }, "geometry": null }'
    lines = spark.createDataFrame([(change(text),)], "value string")
    names = {r.name for r in profiles.geojson_profile(sources.feature_lines(lines)).collect()}
    assert names == ({"type", "properties", "geometry", "ZCTA20", "null"} if zip_code else set())


@LINES
def test_block_lines_hold_one_object(spark, change, zip_code):
    text = '{ "type": "Feature", "properties": { "ZCTA20": "90210", "POP20": 7, "HOUSING20": 3 }, "geometry": null }'
    lines = spark.createDataFrame([(change(text),)], "value string")
    (row,) = sources.type_blocks(sources.feature_lines(lines)).collect()
    assert tuple(row) == ((zip_code, 7, 3) if zip_code else (None, None, None))
