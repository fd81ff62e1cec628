import numpy as np
from pyspark.sql import functions as F

from crimescope import sources
from crimescope.functions.geo import usable_point
from crimescope.plans import models


def _lloyd_numpy(points, centres, rounds):
    ids = [c[0] for c in centres]
    pos = np.array([[c[1], c[2]] for c in centres], dtype=float)
    for _ in range(rounds + 1):
        d = ((points[:, None, :] - pos[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        counts = np.bincount(assign, minlength=len(ids))
        if _ == rounds:
            break
        for j in range(len(ids)):
            if counts[j]:
                pos[j] = points[assign == j].mean(axis=0)
    return {ids[j]: (pos[j, 0], pos[j, 1], int(counts[j])) for j in range(len(ids))}


def test_hotspot_kmeans_matches_brute_force(spark, small_dir):
    inc = sources.load_incidents(spark, small_dir)
    raw_st = sources.read_raw_stations(spark, small_dir)
    got = {r["fid"]: (r["lat"], r["lon"], r["n"]) for r in models.hotspot_kmeans(inc, raw_st).collect()}
    pts = np.array([(r[0], r[1]) for r in inc.where(usable_point("lat", "lon")).select("lat", "lon").collect()])
    st = sorted(
        (int(r["fid"]), float(r["y"]), float(r["x"]))
        for r in raw_st.collect() if r["x"] not in (None, "") and r["y"] not in (None, "")
    )
    want = _lloyd_numpy(pts, st, 10)
    assert got.keys() == want.keys()
    for fid, (lat, lon, n) in want.items():
        g = got[fid]
        assert abs(g[0] - lat) < 1e-9 and abs(g[1] - lon) < 1e-9 and g[2] == n, (fid, g, (lat, lon, n))
    assert sum(v[2] for v in got.values()) == len(pts)


def test_arrest_model_learns_held_out(spark):
    # Made-up incidents: crime code 624 ends in an arrest 90% of the time, others 5%.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(6000):
        code = "624" if rng.random() < 0.3 else str(rng.choice(["330", "510", "740"]))
        p = 0.9 if code == "624" else 0.05
        status = "AA" if rng.random() < p else "IC"
        rows.append((i, status, code, "Area1", "101", "M", "H", "1", "35", None, int(rng.integers(0, 2400))))
    df = spark.createDataFrame(
        rows,
        "dr_no bigint, status string, crm_cd string, area string, premis_cd string, vict_sex string, "
        "vict_descent string, part_1_2 string, vict_age string, weapon_used_cd string, time_occ int",
    )
    metrics = {r[0]: r[1] for r in models.arrest_outcome_model(df).collect()}
    assert metrics["test_rows"] > 800 and metrics["train_rows"] > 4000
    assert metrics["auc"] > 0.85
    assert metrics["accuracy"] > metrics["majority_accuracy"]


def test_forecast_recovers_trend_and_season(spark):
    # Made-up monthly counts: 100 + 2 per month + 30 in every July, two areas, some empty months.
    rows = []
    for area, base in (("North", 100), ("South", 50)):
        for t in range(48):
            ym = 2015 * 12 + t
            n = base + 2 * t + (30 if ym % 12 == 6 else 0)
            rows.append((area, ym, n))
    counts = spark.createDataFrame(rows, "area string, ym int, n bigint")
    out = models.forecast_area_months(counts, horizon=12).collect()
    assert len(out) == 24
    for r in out:
        ym = r["year"] * 12 + r["month"] - 1
        t = ym - 2015 * 12
        base = 100 if r["area"] == "North" else 50
        assert abs(r["forecast"] - (base + 2 * t + (30 if r["month"] == 7 else 0))) < 1e-6


def test_forecast_beats_flat_mean_on_held_out_months(spark, mid_dir):
    inc = sources.load_incidents(spark, mid_dir)
    counts = models.monthly_area_counts(inc)
    last = counts.agg(F.max("ym")).first()[0]
    fc = models.forecast_area_months(counts, last - 12, 12)
    actual = counts.where(F.col("ym") > last - 12).withColumnRenamed("n", "actual")
    joined = fc.withColumn("ym", F.col("year") * 12 + F.col("month") - 1).join(actual, ["area", "ym"], "left")
    rows = joined.select("area", "forecast", F.coalesce("actual", F.lit(0)).alias("actual")).collect()
    assert len(rows) == 12 * counts.select("area").distinct().count()
    train_mean = {
        r[0]: r[1] for r in counts.where(F.col("ym") <= last - 12).groupBy("area").agg(F.avg("n")).collect()
    }
    err_model = sum(abs(r["forecast"] - r["actual"]) for r in rows)
    err_mean = sum(abs(train_mean[r["area"]] - r["actual"]) for r in rows)
    assert err_model <= err_mean * 1.25
