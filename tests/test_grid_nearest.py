"""The grid search for large station tables against ranking every pair."""

import numpy as np
from pyspark.sql import functions as F

from crimescope.operators.grid_nearest import grid_assign
from crimescope.operators.nearest import all_station_distances, assign_nearest


def _brute(points, stations):
    pairs = all_station_distances(points, stations)
    return {
        (r[0], r[1], round(r[2], 9))
        for r in pairs.groupBy("pid").agg(F.min(F.struct("distance_km", "division")).alias("b"))
        .select("pid", "b.division", "b.distance_km").collect()
    }


def test_grid_matches_all_pairs(spark):
    rng = np.random.default_rng(11)
    # Made-up stations: a dense cluster, a sparse spread and a few far away, plus exact duplicates.
    st = [(f"S{i:04d}", float(34 + rng.normal(0, 0.05)), float(-118.3 + rng.normal(0, 0.05))) for i in range(300)]
    st += [(f"T{i:04d}", float(rng.uniform(33.5, 34.5)), float(rng.uniform(-118.8, -118.0))) for i in range(200)]
    st += [("FAR1", 40.0, -100.0), ("FAR2", -33.9, 151.2), ("DUPB", 34.2, -118.6), ("DUPA", 34.2, -118.6),
           ("EAST", -17.0, 179.95), ("WEST", -17.0, -179.2)]
    stations = spark.createDataFrame(st, "division string, lat double, lon double")
    pts = [(i, float(rng.uniform(33.4, 34.6)), float(rng.uniform(-118.9, -117.9))) for i in range(1500)]
    pts += [(9001, 34.2, -118.6), (9002, 60.0, 10.0), (9003, -40.0, 170.0), (9004, -17.0, -179.99)]
    points = spark.createDataFrame(pts, "pid bigint, lat double, lon double")
    want = _brute(points, stations)
    for size in (None, 0.001, 0.5):
        got = {(r["pid"], r["division"], round(r["distance_km"], 9)) for r in grid_assign(points, stations, size=size).collect()}
        assert got == want, size
    via = {
        (r["pid"], r["division"], round(r["distance_km"], 9))
        for r in assign_nearest(points, stations, max_inline=10).collect()
    }
    assert via == want
    assert (9001, "DUPA", 0.0) in via
    assert any(p == 9004 and d == "EAST" for p, d, _ in via)


def test_grid_shuffled_stations_match(spark, monkeypatch):
    from crimescope.operators import grid_nearest

    rng = np.random.default_rng(5)
    st = [(f"S{i:03d}", float(rng.uniform(33.5, 34.5)), float(rng.uniform(-118.8, -118.0))) for i in range(150)]
    stations = spark.createDataFrame(st, "division string, lat double, lon double")
    pts = [(i, float(rng.uniform(33.5, 34.5)), float(rng.uniform(-118.8, -118.0))) for i in range(400)]
    points = spark.createDataFrame(pts, "pid bigint, lat double, lon double")
    want = _brute(points, stations)
    monkeypatch.setattr(grid_nearest, "MAX_BROADCAST_STATIONS", 0)
    got = {(r["pid"], r["division"], round(r["distance_km"], 9)) for r in grid_assign(points, stations).collect()}
    assert got == want
