"""Lloyd's k-means on (lat, lon) with a fixed number of rounds and any number of centres.

Equal points are counted once and weighted, which shrinks every round.  A
round compares each task's points with all centres, a block at a time, and
returns one weighted sum per centre and task; only the new centres go back to
the driver, so the lineage never grows across rounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

# Distances computed at once.
BLOCK = 1 << 20


def _sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Per centre: points, and the sums of their lat and lon; ties go to the first centre."""
    rows = max(1, BLOCK // len(centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, len(centres)))
        for batch in batches:
            lat, lon, n = (batch.column(i).to_numpy() for i in range(3))
            for at in range(0, len(lat), rows):
                y, x, weight = (v[at : at + rows] for v in (lat, lon, n))
                near = ((y[:, None] - centres[:, 0]) ** 2 + (x[:, None] - centres[:, 1]) ** 2).argmin(axis=1)
                total += [np.bincount(near, w, len(centres)) for w in (weight, weight * y, weight * x)]
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in total)], ["i", "n", "lat", "lon"])

    found = points.mapInArrow(assign, "i long, n double, lat double, lon double")
    sums = np.zeros((3, len(centres)))
    for i, *values in found.groupBy("i").agg(F.sum("n"), F.sum("lat"), F.sum("lon")).collect():
        sums[:, i] = values
    return sums


def lloyd(points: DataFrame, centres: list[tuple[int, float, float]], rounds: int = 10) -> DataFrame:
    """Final centres after ``rounds`` moves, then one more assignment.

    ``points`` has lat and lon; ``centres`` are (id, lat, lon).  Ties go to the
    smaller id; a centre without points stays where it is.  Returns id, lat,
    lon, n (points in the last assignment).
    """
    spark = points.sparkSession
    if not centres:
        return spark.createDataFrame([], "id int, lat double, lon double, n bigint")
    centres = sorted(centres)
    places = np.array([c[1:] for c in centres], float)
    counted = points.groupBy("lat", "lon").agg(F.count("*").cast("double").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rounds):
            n, lat, lon = _sums(counted, places)
            moved = n > 0
            places[moved] = np.stack([lat[moved], lon[moved]], axis=1) / n[moved, None]
        n = _sums(counted, places)[0]
    finally:
        counted.unpersist()
    rows = [(c[0], float(lat), float(lon), int(k)) for c, (lat, lon), k in zip(centres, places, n, strict=True)]
    return spark.createDataFrame(rows, "id int, lat double, lon double, n bigint")
