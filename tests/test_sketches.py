import math

from pyspark.sql import functions as F

from crimescope import sources
from crimescope.operators.sketches import frequent_items
from crimescope.plans import approx, stations


def test_approx_distinct_within_bounds(spark, mid_dir):
    inc = sources.load_incidents(spark, mid_dir)
    exact = {
        (r[0], r[1]): r[2]
        for r in inc.where(F.col("year").isNotNull()).groupBy("area", "year").agg(F.count_distinct("dr_no")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_records(inc).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        tol = 5 if n < 100 else 0.05 * n
        assert abs(got[k] - n) <= tol, (k, got[k], n)


def test_approx_quantiles_ranks(spark, mid_dir):
    inc = sources.load_incidents(spark, mid_dir)
    st = sources.load_stations(spark, mid_dir)
    dists = {}
    for r in stations.nearest_station(inc, st).collect():
        dists.setdefault(r["division"], []).append(r["distance_km"])
    for r in approx.approx_distance_quantiles(inc, st).collect():
        values = sorted(dists[r["division"]])
        n = len(values)
        assert r["n"] == n
        for q, p in ((r["p50"], 0.5), (r["p90"], 0.9)):
            assert q in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_frequent_items_guarantees(spark, mid_dir):
    raw = sources.read_raw_incidents(spark, mid_dir)
    exact = {r[0]: r[1] for r in raw.where(F.col("premis_desc").isNotNull()).groupBy("premis_desc").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_top_premises(raw).collect()}
    for value, c in exact.items():
        if c >= 0.02 * n:
            assert value in got
    for value, est in got.items():
        assert exact[value] >= 0.01 * n
        assert abs(est - exact[value]) <= 0.005 * n


def test_frequent_items_with_few_counters_and_no_python(spark):
    # Skewed made-up values: one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 400}",) for i in range(6000)] + [(None,)] * 50
    found = frequent_items(spark.createDataFrame(rows, "v string").repartition(6), "v", 0.2, 100)
    assert [r[0] for r in found.collect()] == ["hot"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapIn" not in plan and "Python" not in plan
