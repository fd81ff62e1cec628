"""Places for incidents published without usable coordinates.

An incident without a place gets the mean place of those at the same address,
or else of those in the same reporting district.  Both are averaged before the
join, so a busy address meets the missing rows as a single row.
"""

from pyspark.sql import Column, DataFrame, functions as F

from crimescope.functions.geo import usable_point


def address_key(location: Column) -> Column:
    """An address without regard to case and the amount of white space."""
    return F.lower(F.trim(F.regexp_replace(location, r"\s+", " ")))


def fill_locations(incidents: DataFrame) -> DataFrame:
    """dr_no, lat, lon and basis (``address``, ``district`` or ``none``) of every row without usable coordinates."""
    usable = F.coalesce(usable_point("lat", "lon"), F.lit(False))
    rows = incidents.withColumn("address", address_key(F.col("location")))
    placed, missing = rows.where(usable), rows.where(~usable)

    def means(keys: list[str], name: str) -> DataFrame:
        return placed.groupBy(*keys).agg(F.struct(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).alias(name))

    found = missing.join(means(["area_name", "address"], "near"), ["area_name", "address"], "left")
    found = found.join(means(["rpt_dist_no"], "around"), "rpt_dist_no", "left")
    place = F.coalesce("near", "around")
    basis = F.when(F.col("near").isNotNull(), "address").when(F.col("around").isNotNull(), "district").otherwise("none")
    return found.select("dr_no", place["lat"].alias("lat"), place["lon"].alias("lon"), basis.alias("basis"))


# The same places from the raw table, in DuckDB's SQL dialect.
FILL_LOCATIONS_SQL = r"""
WITH typed AS (
  SELECT dr_no, area_name, rpt_dist_no, lower(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address,
         TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon
  FROM incident_reports
), flagged AS (
  SELECT *, coalesce(lat <> 0 AND lon <> 0 AND NOT isnan(lat) AND NOT isnan(lon), false) AS placed FROM typed
), near AS (
  SELECT area_name, address, avg(lat) AS lat, avg(lon) AS lon FROM flagged WHERE placed GROUP BY ALL
), around AS (
  SELECT rpt_dist_no, avg(lat) AS lat, avg(lon) AS lon FROM flagged WHERE placed GROUP BY ALL
)
SELECT m.dr_no, coalesce(n.lat, a.lat) AS lat, coalesce(n.lon, a.lon) AS lon,
       CASE WHEN n.lat IS NOT NULL THEN 'address' WHEN a.lat IS NOT NULL THEN 'district' ELSE 'none' END AS basis
FROM flagged m LEFT JOIN near n USING (area_name, address) LEFT JOIN around a USING (rpt_dist_no)
WHERE NOT m.placed
"""
