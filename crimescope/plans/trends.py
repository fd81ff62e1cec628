"""Where and when: per-area and per-year breakdowns of the incidents.

All of these aggregate first -- to at most a few rows per area, year, month
or premise -- and only then rank or window, so windows never see more than
the aggregated rows and a hot area cannot overload one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from crimescope.functions.daypart import part_of_day
from crimescope.functions.dates import parse_report_date
from crimescope.operators.topk import top_k_per_group
from crimescope.sources.incidents import TYPED_INCIDENTS_SQL

STREET = "STREET"
ARREST_STATUSES = ("AA", "JA")


def report_delay_profile(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per report year: rows, mean and max delay in days, rows later than ``late_days``."""
    occ = parse_report_date(F.col("date_occ"))
    rptd = parse_report_date(F.col("date_rptd"))
    delays = raw.select(F.year(rptd).alias("report_year"), F.datediff(rptd, occ).alias("delay")).where(
        F.col("delay").isNotNull()
    )
    rows = F.count(F.lit(1))
    late = F.count_if(F.col("delay") > late_days)
    return delays.groupBy("report_year").agg(
        rows.alias("rows"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        late.alias("late_rows"),
        F.round(late / rows, 4).alias("late_share"),
    )


def area_daypart_matrix(incidents: DataFrame, target: str = STREET) -> DataFrame:
    """Timed incidents and street incidents per area and part of day."""
    timed = incidents.where(F.col("time_occ").isNotNull())
    return timed.groupBy(F.col("area"), part_of_day("time_occ").alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("premis_desc") == target).alias("street")
    )


def top_premises_by_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent premises in each area: area, premis, n, ranking."""
    counts = (
        incidents.where(F.col("premis").isNotNull())
        .groupBy("area", "premis")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["area"], [F.desc("n"), F.asc("premis")], k, "ranking")
    return ranked.select("area", "premis", "n", F.col("ranking").cast("int").alias("ranking"))


def top_crimes_per_year(incidents: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent crime codes per occurrence year, with their description."""
    counts = (
        incidents.where(F.col("year").isNotNull())
        .groupBy("year", "crm_cd")
        .agg(F.min("crm_cd_desc").alias("crm_cd_desc"), F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["year"], [F.desc("n"), F.asc("crm_cd")], k, "ranking")
    return ranked.select(
        "year", "crm_cd", "crm_cd_desc", "n", F.col("ranking").cast("int").alias("ranking")
    )


def arrest_share_by_area(raw: DataFrame) -> DataFrame:
    """Per area name: rows, arrests (status AA or JA) and their share (4 places)."""
    rows = F.count(F.lit(1))
    arrests = F.count_if(F.col("status").isin(*ARREST_STATUSES))
    return raw.groupBy(F.col("area_name").alias("area")).agg(
        rows.alias("rows"), arrests.alias("arrests"), F.round(arrests / rows, 4).alias("arrest_share")
    )


def area_month_trend(spark: SparkSession, incidents: DataFrame) -> DataFrame:
    """Monthly counts per area from its first to its last month, zero-filled,
    with the change from the previous month (NULL for the first).

    One scan: counts per (area, month) are gathered per area into a map of
    at most one entry per calendar month, which fills the gaps.
    """
    ym = F.col("year") * 12 + F.col("month") - 1
    counts = (
        incidents.where(F.col("year").isNotNull())
        .groupBy("area", ym.alias("ym"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_area = counts.groupBy("area").agg(
        F.min("ym").alias("lo"),
        F.max("ym").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("ym", "n"))).alias("by_month"),
    )
    filled = per_area.select("area", "by_month", F.explode(F.sequence("lo", "hi")).alias("ym")).select(
        "area", "ym", F.coalesce(F.element_at("by_month", F.col("ym")), F.lit(0)).cast("bigint").alias("n")
    )
    w = Window.partitionBy("area").orderBy("ym")
    return filled.select(
        "area",
        F.floor(F.col("ym") / 12).cast("int").alias("year"),
        (F.col("ym") % 12 + 1).cast("int").alias("month"),
        "n",
        (F.col("n") - F.lag("n").over(w)).alias("change"),
    )


def normalized_location(col: str = "location"):
    """Address text upper-cased, trimmed, with runs of blanks collapsed to one space."""
    return F.upper(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))


def hot_locations(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k addresses with the most incidents in each area: area, location, n, ranking.

    Addresses are compared after normalisation (case, surrounding and
    repeated blanks), so the same street address written with different
    spacing counts once; empty addresses are left out.
    """
    loc = normalized_location()
    counts = (
        raw.select(F.col("area_name").alias("area"), loc.alias("location"))
        .where(F.col("location").isNotNull() & (F.col("location") != ""))
        .groupBy("area", "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["area"], [F.desc("n"), F.asc("location")], k, "ranking")
    return ranked.select("area", "location", "n", F.col("ranking").cast("int").alias("ranking"))


# Victim age bands: label and inclusive lower bound, in order.
AGE_BANDS = (("0-17", 1), ("18-29", 18), ("30-44", 30), ("45-64", 45), ("65+", 65))


def victim_age_bands(raw: DataFrame) -> DataFrame:
    """Incidents per victim sex and age band.

    vict_age 0, -1, NULL or unreadable is 'unknown' (the files use 0 and -1
    for an unknown age); sex is the letter as written, 'unknown' when NULL
    or empty.
    """
    from crimescope.functions.numbers import whole_int

    age = whole_int("vict_age")
    band = F.lit("unknown")
    for label, lo in AGE_BANDS:
        band = F.when(age >= lo, F.lit(label)).otherwise(band)
    sex = F.when(F.trim(F.col("vict_sex")) != "", F.trim(F.col("vict_sex"))).otherwise(F.lit("unknown"))
    return raw.groupBy(sex.alias("vict_sex"), band.alias("age_band")).agg(F.count(F.lit(1)).alias("n"))


def preview_rows(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The first n typed rows by record number (a top-n, not a full sort)."""
    return incidents.orderBy("dr_no").limit(n)


# DuckDB checks over the raw tables.

_PART_SQL = """CASE WHEN time_occ BETWEEN 500 AND 1159 THEN 'Morning'
            WHEN time_occ BETWEEN 1200 AND 1659 THEN 'Afternoon'
            WHEN time_occ BETWEEN 1700 AND 2059 THEN 'Evening' ELSE 'Night' END"""

REPORT_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(year(CAST(try_strptime(date_rptd, '%Y %b %d %I:%M:%S %p') AS DATE)) AS INTEGER) AS report_year,
         date_diff('day', CAST(try_strptime(date_occ, '%Y %b %d %I:%M:%S %p') AS DATE),
                          CAST(try_strptime(date_rptd, '%Y %b %d %I:%M:%S %p') AS DATE)) AS delay
  FROM incident_reports)
SELECT report_year, CAST(count(*) AS BIGINT) AS rows, avg(delay) AS mean_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_rows,
       round(count(*) FILTER (WHERE delay > 30) / count(*), 4) AS late_share
FROM d WHERE delay IS NOT NULL GROUP BY report_year
"""

AREA_DAYPART_MATRIX_SQL = f"""
SELECT area, {_PART_SQL} AS part, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE premis_desc = 'STREET') AS BIGINT) AS street
FROM ({TYPED_INCIDENTS_SQL}) WHERE time_occ IS NOT NULL GROUP BY 1, 2
"""

TOP_PREMISES_BY_AREA_SQL = f"""
SELECT area, premis, n, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT area, premis, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, premis) AS ranking
  FROM ({TYPED_INCIDENTS_SQL}) WHERE premis IS NOT NULL GROUP BY area, premis)
WHERE ranking <= 3
"""

TOP_CRIMES_PER_YEAR_SQL = f"""
SELECT year, crm_cd, crm_cd_desc, n, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT year, crm_cd, min(crm_cd_desc) AS crm_cd_desc, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, crm_cd) AS ranking
  FROM ({TYPED_INCIDENTS_SQL}) WHERE year IS NOT NULL GROUP BY year, crm_cd)
WHERE ranking <= 5
"""

ARREST_SHARE_BY_AREA_SQL = """
SELECT area_name AS area, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE status IN ('AA', 'JA')) AS BIGINT) AS arrests,
       round(count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*), 4) AS arrest_share
FROM incident_reports GROUP BY area_name
"""

AREA_MONTH_TREND_SQL = f"""
WITH c AS (SELECT area, year * 12 + month - 1 AS ym, count(*) AS n FROM ({TYPED_INCIDENTS_SQL})
           WHERE year IS NOT NULL GROUP BY 1, 2),
s AS (SELECT area, min(ym) AS lo, max(ym) AS hi FROM c GROUP BY area),
g AS (SELECT area, unnest(range(lo, hi + 1)) AS ym FROM s),
f AS (SELECT g.area, g.ym, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON g.area = c.area AND g.ym = c.ym)
SELECT area, CAST(floor(ym / 12) AS INTEGER) AS year, CAST(ym % 12 + 1 AS INTEGER) AS month, CAST(n AS BIGINT) AS n,
       CAST(n - lag(n) OVER (PARTITION BY area ORDER BY ym) AS BIGINT) AS change
FROM f
"""

HOT_LOCATIONS_SQL = r"""
SELECT area, location, n, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT area, location, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, location) AS ranking
  FROM (SELECT area_name AS area, upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS location
        FROM incident_reports)
  WHERE location IS NOT NULL AND location <> ''
  GROUP BY area, location)
WHERE ranking <= 5
"""

VICTIM_AGE_BANDS_SQL = r"""
WITH v AS (
  SELECT CASE WHEN trim(vict_sex) <> '' THEN trim(vict_sex) ELSE 'unknown' END AS vict_sex,
         CASE WHEN regexp_matches(vict_age, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(vict_age) AS INTEGER) END AS age
  FROM incident_reports)
SELECT vict_sex,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64' WHEN age >= 30 THEN '30-44'
            WHEN age >= 18 THEN '18-29' WHEN age >= 1 THEN '0-17' ELSE 'unknown' END AS age_band,
       CAST(count(*) AS BIGINT) AS n
FROM v GROUP BY 1, 2
"""
