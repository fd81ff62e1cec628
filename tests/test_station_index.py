"""The index of many stations against ranking every pair; places are made up for the tests."""

import numpy as np
import pytest

from crimescope.operators import station_index
from crimescope.operators.nearest import assign_nearest


@pytest.mark.parametrize("n", [1, 9, 700])
def test_nearest_of_all(n):
    rng = np.random.default_rng(n)
    lat, lon = np.round(rng.uniform(-90, 90, n), 1), np.round(rng.uniform(-180, 180, n), 1)
    near = rng.random(n) < 0.7
    lat[near], lon[near] = np.round(34 + lat[near] / 500, 3), np.round(-118 + lon[near] / 500, 3)
    points = np.concatenate([np.stack([lat, lon], 1), np.stack([rng.uniform(-90, 90, 2500), rng.uniform(-180, 180, 2500)], 1), [[90, 0], [-90, 7], [0, 180], [0, -180]]])
    point, station = station_index.StationIndex(lat, lon).nearest(points[:, 0], points[:, 1])
    every = station_index._km(points[:, :1], points[:, 1:], lat, lon)
    assert set(point) == set(range(len(points)))
    np.testing.assert_allclose(every[point, station], every.min(axis=1)[point], atol=1e-8)
    # Stations at one place are all found.
    assert set(zip(point, station)) >= set(zip(*np.nonzero(every == every.min(axis=1, keepdims=True))))


def test_streams_use_the_index(spark, tmp_path):
    rows = [(i, 34 + i % 37 / 100, -118 - i % 41 / 100) for i in range(500)]
    spark.createDataFrame(rows, "id int, lat double, lon double").write.parquet(str(tmp_path / "points"))
    stations = spark.createDataFrame([(f"S{i % 90:02d}", 34 + i % 90 / 200, -118 - i % 7 / 20) for i in range(180)], "division string, lat double, lon double")
    stream = spark.readStream.schema("id int, lat double, lon double").parquet(str(tmp_path / "points"))
    query = assign_nearest(stream, stations).writeStream.format("memory").queryName("placed").trigger(availableNow=True)
    query.option("checkpointLocation", str(tmp_path / "progress")).start().awaitTermination()
    want = assign_nearest(spark.createDataFrame(rows, "id int, lat double, lon double"), stations, "broadcast")
    got = {r.id: (r.division, round(r.distance_km, 9)) for r in spark.table("placed").collect()}
    assert got == {r.id: (r.division, round(r.distance_km, 9)) for r in want.collect()}
