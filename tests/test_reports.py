"""Hand-checked cases for the four core reports, including odd rows.

All rows here (premises, times, ZIP codes, incomes, stations, points) are
made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from crimescope import jobs
from crimescope.plans import daypart, income, months, sites, stations

Q1_SCHEMA = "premis_desc string, time_occ int"


def _share(spark, rows, form):
    df = spark.createDataFrame(rows, Q1_SCHEMA)
    if form == "columns":
        return daypart.daypart_share(df)
    if form == "udf":
        return daypart.daypart_share_udf(spark, df)
    return daypart.daypart_share_rdd(spark, df)


@pytest.mark.parametrize("form", ["columns", "udf", "rdd"])
def test_daypart_share_counts_streets_against_all_timed_rows(spark, form):
    # Eight timed rows: streets at 05:15 and 11:59, 17:00, 20:45, 21:10, 23:30 and 04:40.
    times = [515, 1159, 1700, 2045, 2110, 2330, 440]
    rows = [("STREET", t) for t in times] + [("PARKING LOT", 1630)]
    got = [tuple(r) for r in _share(spark, rows, form).collect()]
    assert got == [("Night", 3, 8, 37.5), ("Evening", 2, 8, 25.0), ("Morning", 2, 8, 25.0), ("Afternoon", 0, 8, 0.0)]


@pytest.mark.parametrize("form", ["columns", "udf", "rdd"])
def test_daypart_share_odd_rows(spark, form):
    # A street without a time is left out; other spellings and a missing premise count
    # only in the total; times that no clock shows fall in the range that holds them, or in Night.
    rows = [("STREET", None), ("STREET", 899), ("Street", 905), (" STREET", 2500), (None, -1), ("BANK", None)]
    got = [tuple(r) for r in _share(spark, rows, form).collect()]
    assert got == [("Morning", 1, 4, 25.0), ("Night", 0, 4, 0.0)]


def test_daypart_counts_and_empty(spark):
    df = spark.createDataFrame([("STREET", 1815), ("ALLEY", 1900), ("ALLEY", 1930), ("STREET", None)], Q1_SCHEMA)
    assert [tuple(r) for r in daypart.daypart_counts(df).collect()] == [("Evening", 1, 3)]
    empty = spark.createDataFrame([], Q1_SCHEMA)
    out = daypart.daypart_share(empty)
    assert out.count() == 0
    assert out.columns == ["part", "street_crimes", "total_records", "pct"]


def _month_rows():
    spec = [(2017, 11, 5), (2017, 9, 4), (2017, 10, 4), (2017, 1, 3), (2021, 8, 1), (2023, 3, 2), (2023, 2, 6), (None, 4, 7)]
    return [(y, m) for y, m, copies in spec for _ in range(copies)]


@pytest.mark.parametrize("form", ["columns", "sql"])
def test_top_months_with_ties(spark, form):
    df = spark.createDataFrame(_month_rows(), "year int, month int")
    out = months.top_months(df) if form == "columns" else months.top_months_sql(spark, df)
    # September and October 2017 tie, so the earlier month comes first and January is left out.
    assert [tuple(r) for r in out.collect()] == [
        (2017, 11, 5, 1), (2017, 9, 4, 2), (2017, 10, 4, 3), (2021, 8, 1, 1), (2023, 2, 6, 1), (2023, 3, 2, 2),
    ]


BLOCKS = "zip string, pop int, households int"
INCOME = "zip string, income int"


@pytest.mark.parametrize("strategy", [None, "", "DEFAULT", "none", "broadcast", "merge", "shuffle_hash",
                                      "shuffle_replicate_nl", "rdd"])
def test_per_capita_income(spark, strategy):
    # 91301: 30 + 50 people in 16 + 4 homes; 91302 has no people; 91303 no homes on record;
    # 91304 and 91305 lack a partner; 91306 is listed with two incomes.
    blocks = spark.createDataFrame(
        [("91301", 30, 16), ("91301", 50, 4), ("91302", 0, 7), ("91303", 12, None), ("91304", 9, 3), (None, 70, 30),
         ("91306", 500, 250)],
        BLOCKS,
    )
    inc = spark.createDataFrame(
        [("91301", 48000), ("91302", 51000), ("91303", 39000), ("91305", 62000), (None, 1000), ("91304", None),
         ("91306", 90000), ("91306", 70000), ("91301 ", 5)],
        INCOME,
    )
    if strategy == "rdd":
        out = income.per_capita_income_rdd(spark, blocks, inc)
    else:
        out = income.per_capita_income(blocks, inc, strategy)
    assert [tuple(r) for r in out.collect()] == [
        ("91306", 500, 90000, 45000.0), ("91306", 500, 70000, 35000.0), ("91301", 80, 48000, 12000.0), ("91303", 12, 39000, None),
    ]


def test_join_strategy_picks_operator(spark):
    blocks = spark.createDataFrame([("90755", 830, 290)], BLOCKS)
    inc = spark.createDataFrame([("90755", 71300)], INCOME)
    expect = {
        "broadcast": "BroadcastHashJoin",
        "merge": "SortMergeJoin",
        "shuffle_hash": "ShuffledHashJoin",
        "shuffle_replicate_nl": "CartesianProduct",
    }
    for strategy, operator in expect.items():
        plan = income.per_capita_income(blocks, inc, strategy)._jdf.queryExecution().executedPlan().toString()
        assert operator in plan, (strategy, plan)
    with pytest.raises(ValueError):
        income.per_capita_income(blocks, inc, "fastest")


STATIONS = "division string, lat double, lon double"
POINTS = "dr_no bigint, lat double, lon double"


@pytest.mark.parametrize("strategy", [None, "broadcast", "shuffle_replicate_nl"])
def test_station_load_two_stations(spark, strategy):
    # Along a meridian, 0.01 degrees are 6371 * pi / 18000 = 1.1119 km: NORTH has incidents
    # 0.01 and 0.03 degrees away, SOUTH three at 0.02.
    st = spark.createDataFrame([("NORTH", 34.30, -118.40), ("SOUTH", 33.80, -118.40)], STATIONS)
    pts = spark.createDataFrame([(i, lat, -118.40) for i, lat in enumerate([34.31, 34.27, 33.82, 33.78, 33.82])], POINTS)
    got = [tuple(r) for r in stations.station_load(pts, st, strategy).collect()]
    assert got == [("SOUTH", 3, 2.224), ("NORTH", 2, 2.224)]


@pytest.mark.parametrize("strategy", [None, "broadcast", "shuffle_replicate_nl"])
def test_station_load_odd_points(spark, strategy):
    # Zero, single-zero, NULL and NaN points are dropped; two incidents at one spot both count;
    # stations at one spot tie and the smaller name wins; a station without coordinates is never chosen.
    st = spark.createDataFrame(
        [("ZED", 34.00, -118.20), ("ALPHA", 34.00, -118.20), ("NOWHERE", None, None), ("NAN", float("nan"), -118.2),
         ("FAR", 35.0, -117.0), ("ENDLESS", float("inf"), -118.2)],
        STATIONS,
    )
    pts = spark.createDataFrame(
        [(1, 34.00, -118.19), (1, 34.00, -118.19), (2, 0.0, 0.0), (3, 34.0, 0.0), (4, None, -118.0),
         (5, float("nan"), -118.0), (6, 34.9, -117.1)],
        POINTS,
    )
    got = [(r[0], r[1]) for r in stations.station_load(pts, st, strategy).collect()]
    assert got == [("ALPHA", 2), ("FAR", 1)]
    near = stations.nearest_station(pts, st, strategy).orderBy("dr_no").collect()
    assert [(r["dr_no"], r["division"]) for r in near] == [(1, "ALPHA"), (1, "ALPHA"), (6, "FAR")]


def test_station_load_without_stations(spark):
    st = spark.createDataFrame([("NOWHERE", None, None)], STATIONS)
    pts = spark.createDataFrame([(1, 34.0, -118.19)], POINTS)
    for strategy in (None, "broadcast"):
        out = stations.station_load(pts, st, strategy)
        assert out.count() == 0
        assert out.columns == ["division", "incident_count", "average_distance"]


def test_pairing_strategies_in_plan(spark):
    st = spark.createDataFrame([("A", 34.00, -118.20), ("B", 34.00, -118.00)], STATIONS)
    pts = spark.createDataFrame([(1, 34.00, -118.19)], POINTS)
    b = stations.nearest_station(pts, st, "broadcast")._jdf.queryExecution().executedPlan().toString()
    r = stations.nearest_station(pts, st, "shuffle_replicate_nl")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in b
    assert "CartesianProduct" in r
    inline = stations.nearest_station(pts, st)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in inline and "Cartesian" not in inline


def test_nearest_matches_brute_force(spark, mid_dir):
    """Every plan agrees with ranking all pairs by haversine distance, ties by name."""
    from crimescope import sources

    inc = sources.load_incidents(spark, mid_dir)
    st = sources.load_stations(spark, mid_dir)
    pairs = stations.station_distances(inc, st)
    best = (
        pairs.groupBy("dr_no")
        .agg(F.min(F.struct("distance_km", "division")).alias("b"))
        .select("dr_no", "b.division", F.col("b.distance_km"))
    )
    # dr_no repeats only with identical coordinates here, so one nearest per dr_no.
    want = {(r[0], r[1], round(r[2], 9)) for r in best.collect()}
    for strategy in (None, "broadcast", "shuffle_replicate_nl"):
        got = {(r[0], r[1], round(r[2], 9)) for r in stations.nearest_station(inc, st, strategy).collect()}
        assert got == want


@pytest.mark.parametrize("strategy", [None, "broadcast", "shuffle_replicate_nl"])
def test_equal_distances_in_opposite_directions(spark, strategy):
    # Two stations exactly as far east as west of the points (the offsets are
    # exact in binary, so the distances are equal): the smaller name wins.
    st = spark.createDataFrame([("WEST", 34.0, -118.5), ("EAST", 34.0, -118.0), ("FAR", 35.0, -118.25)], STATIONS)
    pts = spark.createDataFrame([(1, 34.0, -118.25), (2, 34.0, -118.25), (3, 34.0, -118.4)], POINTS)
    got = [(r["dr_no"], r["division"]) for r in stations.nearest_station(pts, st, strategy).orderBy("dr_no").collect()]
    assert got == [(1, "EAST"), (2, "EAST"), (3, "WEST")]


def test_places_stay_where_they_are_while_sites_are_looked_up(spark, small_dir, capsys):
    jobs.station_sites(spark, small_dir).explain()
    assert "BroadcastHashJoin [cell" in capsys.readouterr().out


def test_site_search_reads_incidents_once_for_sites_and_once_for_places(spark, capsys):
    # Repeats count, a missing district is one of its own, and incidents without a place offer and join none.
    rows = [("0101", 34.0, -118.25), ("0101", 34.0, -118.25), ("0101", 34.0, -118.25), (None, 34.0, -118.5), ("0102", 34.25, -118.0)]
    rows += [("0103", None, -118.0), ("0104", 0.0, -118.0), ("0105", float("nan"), -118.0), ("0106", 34.0, None)]
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    inc = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(seen), "rpt_dist_no string, lat double, lon double")
    found = sites.station_sites(inc, spark.createDataFrame([("WEST", 34.0, -118.5), ("LOST", None, 34.0)], STATIONS))
    got = [(r.rpt_dist_no, r.lat, r.lon, r.incidents, round(r.saved_km, 3)) for r in found.collect()]
    # The station's own place gains nothing; a station at 0101 would also be nearer to the incident of 0102, but not the other way round.
    assert got == [("0101", 34.0, -118.25, 4, 86.819), ("0102", 34.25, -118.0, 1, 53.768), (None, 34.0, -118.5, 0, 0.0)]
    assert read.value == 2 * len(rows)
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "HashJoin [cell" in line]
    assert joins and "ASIN" not in "".join(joins)  # a distance in the join's condition would be computed again for the sums
