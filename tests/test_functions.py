"""Column expressions on made-up values, odd ones included."""

import datetime

from pyspark.sql import functions as F

from crimescope.functions import (
    currency_int,
    haversine_km,
    parse_report_date,
    part_of_day,
    text_double,
    usable_point,
    whole_int,
)


def test_part_of_day_bounds(spark):
    cases = {
        500: "Morning", 1159: "Morning", 1200: "Afternoon", 1659: "Afternoon",
        1700: "Evening", 2059: "Evening", 2100: "Night", 2359: "Night", 0: "Night", 459: "Night",
        1175: "Night", 2400: "Night", -5: "Night", 675: "Morning", None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t int")
    got = {r[0]: r[1] for r in df.select("t", part_of_day("t")).collect()}
    assert got == cases


def test_whole_int_text(spark):
    cases = {"0845": 845, "845": 845, " 12 ": 12, "12.5": None, "---": None, "": None, None: None,
             "2400": 2400, "99999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", whole_int("t")).collect()}
    assert got == cases


def test_currency_text(spark):
    cases = {"$52,806": 52806, "$52,806.75": 52806, "---": None, "": None, None: None,
             "$1,204,500": 1204500, "$99,999,999,999": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", currency_int("t")).collect()}
    assert got == cases


def test_report_date_layouts(spark):
    cases = {
        "2010 Feb 20 12:00:00 AM": datetime.date(2010, 2, 20),
        "2010 FEB 20 12:00:00 PM": datetime.date(2010, 2, 20),
        "2010 Feb 30 12:00:00 AM": None,
        "02/24/2021 12:00:00 AM": None,
        "junk": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_report_date(F.col("t"))).collect()}
    assert got == cases


def test_text_double_and_usable_point(spark):
    rows = [("34.05", "-118.25", True), ("0", "0", False), ("34", "0", False), (None, "-118", False),
            ("NaN", "-118", False), ("x", "-118", False)]
    df = spark.createDataFrame(rows, "lat string, lon string, ok boolean")
    typed = df.select(text_double("lat").alias("lat"), text_double("lon").alias("lon"), "ok")
    for r in typed.select(F.coalesce(usable_point("lat", "lon"), F.lit(False)).alias("u"), "ok").collect():
        assert r["u"] == r["ok"]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (34.05, -118.25, 34.05, -118.25)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.19) < 0.5
    assert abs(got[1]) < 1e-9


def test_part_of_day_sql_function(spark):
    from crimescope.functions import register_part_of_day

    register_part_of_day(spark)
    got = spark.sql(
        "SELECT part_of_day(t) FROM VALUES (700), (1300), (1800), (2400), (CAST(NULL AS INT)) AS v(t)"
    ).collect()
    assert [r[0] for r in got] == ["Morning", "Afternoon", "Evening", "Night", None]
