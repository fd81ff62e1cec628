"""Where a further police station would shorten the way to incidents most.

Every reporting district offers one site, the mean place of its incidents.  A new
station there serves all incidents of the city that are closer to it than to any
present station.

Such incidents lie within their present distance of the site, so each place
looks for sites only that far around.  It does so on a grid whose cells are at
least as wide as that distance and less than twice as wide, which leaves at most
nine cells to look at however far the nearest station is.  Incidents at one place
are counted first and looked up together.
"""

from pyspark.sql import Column, DataFrame, functions as F

from crimescope.functions.geo import EARTH_RADIUS_KM, haversine_km, usable_point
from crimescope.operators.nearest import assign_nearest, usable_stations
from crimescope.operators.partitioning import spread
from crimescope.session import ensure_checkpoint_dir
from crimescope.plans.stations import VALID_COORDINATES_SQL
from crimescope.sources.stations import TYPED_STATIONS_SQL

#: Cells are 2 to the power of their level wide, in degrees: from about 100 m to more than the globe.
FINEST, WIDEST = -10, 9
#: Up to so many sites are copied to every task, so that places stay where they are.
MOST_COPIED = 50_000


def station_sites(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """rpt_dist_no, lat, lon, incidents and saved_km of each district's site, the best first."""
    located = incidents.where(usable_point("lat", "lon"))
    sites = located.groupBy("rpt_dist_no").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    if usable_stations(stations).isEmpty():
        sites = sites.limit(0)
    ensure_checkpoint_dir(incidents.sparkSession)
    sites = sites.withColumn("site", F.monotonically_increasing_id()).checkpoint()
    # Stored, since the planner would otherwise copy the search for the nearest station into every use of the distance.
    places = assign_nearest(located.groupBy("lat", "lon").agg(F.count("*").alias("n")), stations).drop("division").checkpoint()
    # Spread only now: counting the partitions of places not yet stored would read all incidents once more.
    places = spread(places)

    # How many degrees the present distance spans at most; all of them near a pole or the 180th meridian.
    angle = F.col("distance_km") / EARTH_RADIUS_KM
    ratio = F.sin(angle) / F.cos(F.radians("lat"))
    wide = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * 1.0001 + 1e-9
    around = (angle > 1.5) | (ratio > 0.99) | (F.abs("lon") + wide >= 180)
    reach = F.when(around, F.lit(360.0)).otherwise(F.greatest(wide, F.degrees(angle) * 1.0001))
    places = places.select("n", "distance_km", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), reach.alias("reach"))
    places = places.withColumn("level", F.greatest(F.ceil(F.log2("reach")), F.lit(FINEST)).cast("int"))

    def cell(degrees: Column) -> Column:
        return F.floor(degrees / F.pow(F.lit(2.0), F.col("level")))

    def cells_around(column: str) -> Column:
        return F.explode(F.sequence(cell(F.col(column) - F.col("reach")), cell(F.col(column) + F.col("reach"))))

    looked = places.withColumn("cell_y", cells_around("p_lat")).withColumn("cell_x", cells_around("p_lon"))
    listed = sites.select("site", "lat", "lon", F.explode(F.sequence(F.lit(FINEST), F.lit(WIDEST))).alias("level"))
    listed = listed.withColumns({"cell_y": cell(F.col("lat")), "cell_x": cell(F.col("lon"))})
    if sites.count() <= MOST_COPIED:
        listed = F.broadcast(listed)
    # Two comparisons spare most of the exact distances.
    near = (F.abs(F.col("p_lat") - F.col("lat")) <= F.col("reach")) & (F.abs(F.col("p_lon") - F.col("lon")) <= F.col("reach"))
    pairs = looked.join(listed, ["cell_y", "cell_x", "level"]).where(near)
    pairs = pairs.select("site", "n", (F.col("distance_km") - haversine_km("p_lat", "p_lon", "lat", "lon")).alias("saved"))
    # Places that save nothing are left out of the sums, as a filter would compute each distance twice.
    served = F.col("saved") > 0
    totals = pairs.groupBy("site").agg(
        F.sum(F.when(served, F.col("n"))).alias("incidents"), F.sum(F.when(served, F.col("n") * F.col("saved"))).alias("saved_km")
    )
    return sites.join(totals, "site", "left").select(
        "rpt_dist_no", "lat", "lon", F.coalesce("incidents", F.lit(0)).alias("incidents"), F.coalesce("saved_km", F.lit(0.0)).alias("saved_km")
    ).orderBy(F.desc("saved_km"), "rpt_dist_no")


# The same sites from the raw tables by comparing all pairs, in DuckDB's SQL dialect.
_KM = "2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians({a}.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians({a}.lat)) * pow(sin(radians({a}.lon - p.lon) / 2), 2))))"
STATION_SITES_SQL = f"""
WITH located AS ({VALID_COORDINATES_SQL}),
p AS (SELECT lat, lon, count(*) AS n FROM located GROUP BY ALL),
s AS (SELECT * FROM ({TYPED_STATIONS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
d AS (SELECT p.lat, p.lon, n, min({_KM.format(a="s")}) AS d FROM p CROSS JOIN s GROUP BY ALL),
site AS (SELECT rpt_dist_no, avg(lat) AS lat, avg(lon) AS lon FROM located GROUP BY ALL),
pair AS (SELECT rpt_dist_no, n, d - {_KM.format(a="site")} AS saved FROM site CROSS JOIN d AS p),
total AS (SELECT rpt_dist_no, sum(n) AS incidents, sum(n * saved) AS saved_km FROM pair WHERE saved > 0 GROUP BY ALL)
SELECT site.rpt_dist_no, lat, lon, CAST(coalesce(incidents, 0) AS BIGINT) AS incidents, coalesce(saved_km, 0) AS saved_km
FROM site LEFT JOIN total ON site.rpt_dist_no IS NOT DISTINCT FROM total.rpt_dist_no
WHERE (SELECT count(*) FROM s) > 0 ORDER BY saved_km DESC, rpt_dist_no
"""
