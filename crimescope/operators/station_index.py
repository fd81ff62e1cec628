"""Nearest station among many, by an index that each task holds.

Stations lie on the unit sphere and are split, half by half, into caps of about as
many stations as there are caps.  A point looks through the cap that could hold the
nearest station, then the next, until no other cap can hold a nearer one.  Points
are neither copied nor shuffled, so streams can use the index as well.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crimescope.functions.geo import EARTH_RADIUS_KM, haversine_km

#: The most the stations may take up, in bytes, to be sent to all tasks.
MAX_BYTES = 64 << 20
# More than rounding changes dot products, angles between points and caps (radians), and distances.
DOT_MARGIN, ANGLE_MARGIN, KM_MARGIN = 1e-12, 1e-6, 1e-9
_AT_ONCE = 2000


def _vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1)


def _angles(dots: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.sqrt(np.clip(2 - 2 * dots, 0, 4)) / 2)


def _km(lat1, lon1, lat2, lon2) -> np.ndarray:
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(a)))


class StationIndex:
    """Finds the nearest of some stations."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray):
        self.lat, self.lon, self.vectors = lat, lon, _vectors(lat, lon)
        self.caps = self._split(np.arange(len(lat)), max(8, int(len(lat) ** 0.5)))
        centres = np.stack([self.vectors[cap].mean(axis=0) for cap in self.caps])
        lengths = np.linalg.norm(centres, axis=1, keepdims=True)
        # Any centre will do for stations all around the globe.
        self.centres = np.where(lengths > 1e-9, centres / np.maximum(lengths, 1e-9), [1.0, 0.0, 0.0])
        self.radii = np.array([_angles(self.vectors[cap] @ centre).max() for cap, centre in zip(self.caps, self.centres)])

    def _split(self, some: np.ndarray, size: int) -> list[np.ndarray]:
        if len(some) <= size:
            return [some]
        vectors = self.vectors[some]
        some = some[np.argsort(vectors[:, np.ptp(vectors, axis=0).argmax()])]
        return self._split(some[: len(some) // 2], size) + self._split(some[len(some) // 2 :], size)

    def nearest(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """Numbers of points and, below them, of their nearest stations, in order of the points.

        A point has several stations if rounding could decide between them, and none if it is NaN."""
        parts = [self._nearest(lat[i : i + _AT_ONCE], lon[i : i + _AT_ONCE]) + [[i], [0]] for i in range(0, len(lat), _AT_ONCE)]
        return np.concatenate([np.empty((2, 0), int), *parts], axis=1)

    def _nearest(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        points = _vectors(lat, lon)
        least_km = (_angles(points @ self.centres.T) - self.radii - ANGLE_MARGIN) * EARTH_RADIUS_KM
        order = np.argsort(least_km, axis=1)
        km, still, seen = np.full(len(lat), np.inf), np.arange(len(lat)), [np.empty((3, 0))]
        for turn in range(len(self.caps)):
            still = still[least_km[still, order[still, turn]] <= km[still]]
            if not len(still):
                break
            still = still[np.argsort(order[still, turn], kind="stable")]
            for some in np.split(still, np.flatnonzero(np.diff(order[still, turn])) + 1):
                cap = self.caps[order[some[0], turn]]
                dots = points[some] @ self.vectors[cap].T
                point, station = np.nonzero(dots >= dots.max(axis=1, keepdims=True) - DOT_MARGIN)
                point, station = some[point], cap[station]
                away = _km(lat[point], lon[point], self.lat[station], self.lon[station])
                np.minimum.at(km, point, away)
                seen.append(np.stack([point, station, away]))
        point, station, away = np.concatenate(seen, axis=1)
        found = np.stack([point, station]).astype(int)[:, away <= km[point.astype(int)] + KM_MARGIN]
        return found[:, np.argsort(found[0], kind="stable")]


def index_fits(stations: DataFrame) -> bool:
    """Whether the stations are few enough to be sent to all tasks."""
    size = F.octet_length(F.coalesce("division", F.lit(""))) + 100
    return (stations.agg(F.sum(size)).first()[0] or 0) <= MAX_BYTES


def index_assign(points: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``points`` plus division and distance_km of the nearest station; see ``index_fits``.

    ``stations`` (division, lat, lon) are usable, and there is at least one.  Equal
    distances go to the smaller division name."""
    rows = stations.select("division", F.col("lat").cast("double"), F.col("lon").cast("double")).toArrow()
    index = StationIndex(rows["lat"].to_numpy(), rows["lon"].to_numpy())
    table = rows.to_struct_array().combine_chunks()

    @F.arrow_udf("array<struct<division: string, lat: double, lon: double>>")
    def nearest(lat: pa.Array, lon: pa.Array) -> pa.Array:
        point, station = index.nearest(lat.to_numpy(zero_copy_only=False), lon.to_numpy(zero_copy_only=False))
        ends = np.cumsum(np.bincount(point, minlength=len(lat)))
        return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), table.take(pa.array(station)))

    # The same formula as everywhere decides, so that all plans agree on ties.
    found = points.withColumn("_near", nearest(F.col(lat).cast("double"), F.col(lon).cast("double")))
    distances = F.transform("_near", lambda s: F.struct(haversine_km(lat, lon, s["lat"], s["lon"]).alias("km"), s["division"].alias("division")))
    found = found.withColumn("_near", F.array_min(distances))
    return found.select(*points.columns, F.col("_near.division").alias("division"), F.col("_near.km").alias("distance_km"))
