"""Load on each police station.

Every incident with usable coordinates is assigned to its nearest station
(see ``operators.nearest``).  The reports count incidents and average their
distance per division, optionally split by year or part of day.  Stations
that share a division name count as one division.
"""

from pyspark.sql import DataFrame, functions as F

from crimescope.functions.daypart import part_of_day
from crimescope.functions.geo import usable_point
from crimescope.operators.nearest import all_station_distances, assign_nearest
from crimescope.operators.partitioning import spread
from crimescope.sources.incidents import TYPED_INCIDENTS_SQL
from crimescope.sources.stations import TYPED_STATIONS_SQL


def valid_coordinates(incidents: DataFrame) -> DataFrame:
    """Incidents whose lat and lon are non-NULL, not NaN and each non-zero."""
    return incidents.where(usable_point("lat", "lon"))


def nearest_station(
    incidents: DataFrame, stations: DataFrame, strategy: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """dr_no (and ``keep`` columns), division and unrounded distance_km per usable incident."""
    cols = ["dr_no"] + list(keep or [])
    points = spread(valid_coordinates(incidents).select(*cols, "lat", "lon"))
    assigned = assign_nearest(points, stations, strategy)
    return assigned.select(*cols, "division", "distance_km")


def _load(assigned: DataFrame, keys: list[str]) -> DataFrame:
    return assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.round(F.avg("distance_km"), 3).alias("average_distance"),
    )


def station_load(incidents: DataFrame, stations: DataFrame, strategy: str | None = None) -> DataFrame:
    """division, incident_count, average_distance (km, 3 places), busiest first."""
    out = _load(nearest_station(incidents, stations, strategy), ["division"])
    return out.select("division", "incident_count", "average_distance").orderBy(
        F.desc("incident_count"), F.asc("division")
    )


def station_year_load(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Station load per division and occurrence year (NULL years left out)."""
    assigned = nearest_station(incidents.where(F.col("year").isNotNull()), stations, keep=["year"])
    return _load(assigned, ["division", "year"]).select(
        "division", "year", "incident_count", "average_distance"
    )


def station_daypart_load(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents per division and part of day (NULL times left out)."""
    timed = incidents.where(F.col("time_occ").isNotNull())
    assigned = nearest_station(timed, stations, keep=["time_occ"])
    return assigned.groupBy("division", part_of_day("time_occ").alias("part")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def coverage_gaps(incidents: DataFrame, stations: DataFrame, threshold_km: float = 5.0) -> DataFrame:
    """Per area: located incidents, those farther than ``threshold_km`` from
    their nearest station, their share (4 places) and the largest distance.

    Points to where new stations or patrol posts would shorten distances.
    """
    assigned = nearest_station(incidents, stations, keep=["area"])
    located = F.count(F.lit(1))
    far = F.count_if(F.col("distance_km") > F.lit(float(threshold_km)))
    return assigned.groupBy("area").agg(
        located.alias("located"),
        far.alias("far"),
        F.round(far / located, 4).alias("far_share"),
        F.max("distance_km").alias("max_distance_km"),
    )


def station_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """dr_no, division, distance_km for every usable incident and usable station."""
    points = valid_coordinates(incidents).select("dr_no", "lat", "lon")
    return all_station_distances(points, stations).select("dr_no", "division", "distance_km")


# DuckDB checks over the raw tables.
_HAVERSINE_SQL = """2 * 6371.0088 * asin(least(1, sqrt(
    pow(sin(radians(s.lat - p.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2))))"""

VALID_COORDINATES_SQL = f"""
WITH incidents AS ({TYPED_INCIDENTS_SQL})
SELECT * FROM incidents
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat <> 0 AND lon <> 0
"""

STATION_DISTANCES_SQL = f"""
WITH p AS ({VALID_COORDINATES_SQL}),
s AS (SELECT * FROM ({TYPED_STATIONS_SQL})
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))
SELECT p.dr_no, s.division, {_HAVERSINE_SQL} AS distance_km FROM p CROSS JOIN s
"""

_NEAREST_ASSIGNMENTS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({VALID_COORDINATES_SQL})),
s AS (SELECT * FROM ({TYPED_STATIONS_SQL})
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
d AS (SELECT p.rid, p.dr_no, p.year, p.time_occ, s.division, {_HAVERSINE_SQL} AS distance_km
      FROM p CROSS JOIN s),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, division) AS k FROM d)
SELECT dr_no, division, distance_km, year, time_occ FROM r WHERE k = 1
"""

NEAREST_STATION_SQL = f"""
SELECT dr_no, division, distance_km FROM ({_NEAREST_ASSIGNMENTS_SQL})
"""

STATION_LOAD_SQL = f"""
WITH n AS ({_NEAREST_ASSIGNMENTS_SQL})
SELECT division, CAST(count(*) AS BIGINT) AS incident_count, round(avg(distance_km), 3) AS average_distance
FROM n GROUP BY division ORDER BY incident_count DESC, division
"""

STATION_YEAR_LOAD_SQL = f"""
WITH n AS ({_NEAREST_ASSIGNMENTS_SQL})
SELECT division, year, CAST(count(*) AS BIGINT) AS incident_count,
       round(avg(distance_km), 3) AS average_distance
FROM n WHERE year IS NOT NULL GROUP BY division, year
"""

COVERAGE_GAPS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({VALID_COORDINATES_SQL})),
s AS (SELECT * FROM ({TYPED_STATIONS_SQL})
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
d AS (SELECT p.rid, p.area, {_HAVERSINE_SQL} AS distance_km FROM p CROSS JOIN s),
n AS (SELECT rid, area, min(distance_km) AS distance_km FROM d GROUP BY rid, area)
SELECT area, CAST(count(*) AS BIGINT) AS located,
       CAST(count(*) FILTER (WHERE distance_km > 5) AS BIGINT) AS far,
       round(count(*) FILTER (WHERE distance_km > 5) / count(*), 4) AS far_share,
       max(distance_km) AS max_distance_km
FROM n GROUP BY area
"""

STATION_DAYPART_LOAD_SQL = f"""
WITH n AS ({_NEAREST_ASSIGNMENTS_SQL})
SELECT division,
       CASE WHEN time_occ BETWEEN 500 AND 1159 THEN 'Morning'
            WHEN time_occ BETWEEN 1200 AND 1659 THEN 'Afternoon'
            WHEN time_occ BETWEEN 1700 AND 2059 THEN 'Evening' ELSE 'Night' END AS part,
       CAST(count(*) AS BIGINT) AS incident_count
FROM n WHERE time_occ IS NOT NULL GROUP BY 1, 2
"""
