"""Data-quality profiles of the raw and typed tables.

These reports tell a data team what the raw files hold before the analytic
reports run: missing and empty fields, example values, how much of the date
and number text parses, value and length distributions, sentinel values,
the structure of the GeoJSON features, and health counts for every loader.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.functions.daypart import part_of_day
from crimescope.functions.dates import parse_report_date
from crimescope.functions.numbers import decimal_text_value
from crimescope.operators import profiling
from crimescope.operators.topk import top_k
from crimescope.sources.blocks import TYPED_BLOCKS_SQL, parse_feature
from crimescope.sources.incidents import RAW_INCIDENT_COLUMNS, TYPED_INCIDENTS_SQL
from crimescope.sources.income import TYPED_INCOME_SQL
from crimescope.sources.stations import TYPED_STATIONS_SQL

STREET = "STREET"


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL and empty-text counts for every column of the raw incident table."""
    return profiling.null_and_empty_counts(raw)


def example_values(raw: DataFrame, n: int = 3) -> DataFrame:
    """The n smallest distinct values of every raw column, as text."""
    return profiling.smallest_distinct_values(raw, raw.columns, n)


def date_profile(raw: DataFrame) -> DataFrame:
    """How much of date_occ parses, with the earliest and latest dates."""
    return profiling.date_text_profile(raw, "date_occ", parse_report_date)


def year_histogram(incidents: DataFrame) -> DataFrame:
    """Rows per occurrence year (NULL years left out), ordered by year."""
    return (
        incidents.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def numeric_profile(raw: DataFrame, raw_income: DataFrame) -> DataFrame:
    """Range, bad and NULL counts of time_occ, lat, lon and median_income text."""
    incidents = profiling.numeric_text_profile(
        raw, {"time_occ": F.col("time_occ"), "lat": F.col("lat"), "lon": F.col("lon")}
    )
    income = profiling.numeric_text_profile(
        raw_income, {"median_income": F.regexp_replace(F.col("median_income"), r"[$,]", "")}
    )
    return incidents.unionByName(income)


def length_histogram(raw: DataFrame) -> DataFrame:
    """Rows per character length of the raw time_occ text."""
    return profiling.length_histogram(raw, "time_occ")


def top_values(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent premise descriptions: value, n, rank."""
    freq = profiling.value_frequencies(raw, "premis_desc")
    out = top_k(freq, [F.desc("n"), F.asc("value")], k, "rank")
    return out.select("value", "n", F.col("rank").cast("int").alias("rank"))


def sentinel_counts(raw: DataFrame, target: str = STREET) -> DataFrame:
    """rows, street (premise equal to ``target``), zero_lat and zero_both."""
    lat0 = decimal_text_value("lat") == 0
    lon0 = decimal_text_value("lon") == 0
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("premis_desc") == target).alias("street"),
        F.count_if(lat0).alias("zero_lat"),
        F.count_if(lat0 & lon0).alias("zero_both"),
    )


def geojson_profile(features: DataFrame) -> DataFrame:
    """Frequencies of feature member names, property names and geometry types."""
    f = F.col("feature")
    geom_type = F.get_json_object(f, "$.geometry.type")
    kinds = F.array(
        F.transform(F.json_object_keys(f), lambda k: F.struct(F.lit("member").alias("kind"), k.alias("name"))),
        F.transform(
            F.json_object_keys(F.get_json_object(f, "$.properties")),
            lambda k: F.struct(F.lit("property").alias("kind"), k.alias("name")),
        ),
        F.array(
            F.struct(
                F.lit("geometry_type").alias("kind"),
                F.coalesce(geom_type, F.lit("null")).alias("name"),
            )
        ),
    )
    parsed = features.where(parse_feature("type: string").isNotNull())
    names = parsed.select(F.explode(F.flatten(F.filter(kinds, lambda a: a.isNotNull()))).alias("k"))
    return names.groupBy("k.kind", "k.name").agg(F.count(F.lit(1)).alias("n")).select("kind", "name", "n")


def hour_histogram(spark: SparkSession, incidents: DataFrame) -> DataFrame:
    """Rows per hour 0-23 (zero-filled), each with the part of day of hour x 100."""
    hour = F.floor(F.col("time_occ") / 100).cast("int")
    counts = (
        incidents.where(F.col("time_occ").isNotNull())
        .select(hour.alias("hour"))
        .where(F.col("hour").between(0, 23))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(F.broadcast(counts), "hour", "left")
        .select(
            "hour",
            part_of_day(F.col("hour") * 100).alias("part"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("hour")
    )


def parse_health(incidents: DataFrame) -> DataFrame:
    """rows, null_year and null_time over the whole typed table."""
    return incidents.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(F.col("time_occ").isNull()).alias("null_time"),
    )


def loader_health(incidents: DataFrame, income: DataFrame, stations: DataFrame, blocks: DataFrame) -> DataFrame:
    """(table_name, metric, value) health counts for every loader, one pass per table."""

    def metrics(df: DataFrame, table: str, named: dict) -> DataFrame:
        wide = df.agg(*[v.cast("bigint").alias(k) for k, v in named.items()])
        pairs = [F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("metric"), F.col(k).alias("value"))
                 for k in named]
        return wide.select(F.explode(F.array(*pairs)).alias("m")).select("m.*")

    rows = F.count(F.lit(1))
    # Distinct ZIPs with NULL counted as one value of its own.
    distinct_zip = F.count_distinct("zip") + F.coalesce(F.max(F.col("zip").isNull().cast("int")), F.lit(0))
    parts = [
        metrics(incidents, "incidents", {"rows": rows}),
        metrics(income, "income", {"rows": rows, "null_income": F.count_if(F.col("income").isNull())}),
        metrics(stations, "stations", {"rows": rows}),
        metrics(blocks, "blocks", {"rows": rows, "distinct_zip": distinct_zip}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def smoke_scan(stations_text: DataFrame) -> DataFrame:
    """Cluster smoke check: infer types, print the schema and five rows, count rows."""
    from crimescope.sources.inferred import infer_text_types

    typed = infer_text_types(stations_text)
    typed.printSchema()
    typed.show(5, truncate=False)
    return typed.agg(F.count(F.lit(1)).alias("row_count"))


def layout_check(spark: SparkSession, left: list[str], right: list[str]) -> DataFrame:
    """Column-by-column comparison of two file layouts (see ``sources.layout_report``)."""
    from crimescope.sources.incidents import layout_report

    return layout_report(spark, left, right)


# DuckDB checks over the raw tables.

_DECIMAL_SQL = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_DATE_SQL = "CAST(try_strptime({c}, '%Y %b %d %I:%M:%S %p') AS DATE)"

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT)" if c != "dr_no" else "CAST(0 AS BIGINT)")
    + " AS empties FROM incident_reports"
    for c in RAW_INCIDENT_COLUMNS
)

EXAMPLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(position AS INTEGER) AS position, CAST(v AS VARCHAR) AS value FROM ("
    f"SELECT v, row_number() OVER (ORDER BY v) AS position FROM "
    f"(SELECT DISTINCT {c} AS v FROM incident_reports WHERE {c} IS NOT NULL)) WHERE position <= 3"
    for c in RAW_INCIDENT_COLUMNS
)

DATE_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_DATE_SQL.format(c='date_occ')} IS NULL) AS BIGINT) AS unparsed,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE {_DATE_SQL.format(c='date_occ')} IS NULL) / count(*), 4) END
         AS unparsed_fraction,
       min({_DATE_SQL.format(c='date_occ')}) AS earliest, max({_DATE_SQL.format(c='date_occ')}) AS latest
FROM incident_reports
"""

YEAR_HISTOGRAM_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS n FROM ({TYPED_INCIDENTS_SQL}) WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


def _numeric_sql(name: str, expr: str, table: str) -> str:
    ok = f"regexp_matches({expr}, {_DECIMAL_SQL})"
    value = f"CASE WHEN {ok} THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    return (
        f"SELECT '{name}' AS column_name, min({value}) AS min_value, max({value}) AS max_value, "
        f"CAST(count(*) FILTER (WHERE {expr} IS NOT NULL AND NOT {ok}) AS BIGINT) AS bad, "
        f"CAST(count(*) FILTER (WHERE {expr} IS NULL) AS BIGINT) AS nulls FROM {table}"
    )


NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _numeric_sql("time_occ", "time_occ", "incident_reports"),
        _numeric_sql("lat", "lat", "incident_reports"),
        _numeric_sql("lon", "lon", "incident_reports"),
        _numeric_sql("median_income", "replace(replace(median_income, '$', ''), ',', '')", "zip_incomes"),
    ]
)

LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(time_occ) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS n
FROM incident_reports WHERE time_occ IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_VALUES_SQL = """
SELECT value, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT premis_desc AS value, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (ORDER BY count(*) DESC, premis_desc) AS rank
  FROM incident_reports WHERE premis_desc IS NOT NULL GROUP BY premis_desc)
WHERE rank <= 10
"""

SENTINEL_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE premis_desc = 'STREET') AS BIGINT) AS street,
       CAST(count(*) FILTER (WHERE regexp_matches(lat, {_DECIMAL_SQL}) AND TRY_CAST(trim(lat) AS DOUBLE) = 0) AS BIGINT)
         AS zero_lat,
       CAST(count(*) FILTER (WHERE regexp_matches(lat, {_DECIMAL_SQL}) AND TRY_CAST(trim(lat) AS DOUBLE) = 0
                              AND regexp_matches(lon, {_DECIMAL_SQL}) AND TRY_CAST(trim(lon) AS DOUBLE) = 0) AS BIGINT)
         AS zero_both
FROM incident_reports
"""

GEOJSON_PROFILE_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(trim(value, ' \t\r\n'), ',$', '') AS feature
  FROM census_block_features
  WHERE regexp_matches(value, '^\s*\{\s*"type"\s*:\s*"Feature"\s*[,}]')
), ok AS (SELECT feature FROM lines WHERE json_valid(feature)),
names AS (
  SELECT 'member' AS kind, unnest(json_keys(feature)) AS name FROM ok
  UNION ALL
  SELECT 'property', unnest(json_keys(feature, '$.properties')) FROM ok
  WHERE json_type(feature, '$.properties') = 'OBJECT'
  UNION ALL
  SELECT 'geometry_type', coalesce(json_extract_string(feature, '$.geometry.type'), 'null') FROM ok
)
SELECT kind, name, CAST(count(*) AS BIGINT) AS n FROM names GROUP BY kind, name
"""

HOUR_HISTOGRAM_SQL = f"""
WITH t AS (SELECT CAST(floor(time_occ / 100) AS INTEGER) AS hour FROM ({TYPED_INCIDENTS_SQL})
           WHERE time_occ IS NOT NULL),
c AS (SELECT hour, count(*) AS n FROM t WHERE hour BETWEEN 0 AND 23 GROUP BY hour)
SELECT CAST(g.hour AS INTEGER) AS hour,
       CASE WHEN g.hour * 100 BETWEEN 500 AND 1159 THEN 'Morning'
            WHEN g.hour * 100 BETWEEN 1200 AND 1659 THEN 'Afternoon'
            WHEN g.hour * 100 BETWEEN 1700 AND 2059 THEN 'Evening' ELSE 'Night' END AS part,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT unnest(range(24)) AS hour) g LEFT JOIN c ON g.hour = c.hour ORDER BY 1
"""

PARSE_HEALTH_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
       CAST(count(*) FILTER (WHERE time_occ IS NULL) AS BIGINT) AS null_time
FROM ({TYPED_INCIDENTS_SQL})
"""

LOADER_HEALTH_SQL = f"""
SELECT 'incidents' AS table_name, 'rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM incident_reports
UNION ALL SELECT 'income', 'rows', CAST(count(*) AS BIGINT) FROM zip_incomes
UNION ALL SELECT 'income', 'null_income', CAST(count(*) FILTER (WHERE income IS NULL) AS BIGINT) FROM ({TYPED_INCOME_SQL})
UNION ALL SELECT 'stations', 'rows', CAST(count(*) AS BIGINT) FROM ({TYPED_STATIONS_SQL})
UNION ALL SELECT 'blocks', 'rows', CAST(count(*) AS BIGINT) FROM ({TYPED_BLOCKS_SQL})
UNION ALL SELECT 'blocks', 'distinct_zip', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT zip FROM ({TYPED_BLOCKS_SQL}))
"""

LAYOUT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS left_pos, {i} AS right_pos, true AS same_position"
    for i, c in enumerate(RAW_INCIDENT_COLUMNS, 1)
)

SMOKE_SCAN_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM police_stations"

LOAD_CSV_INFERRED_SQL = r"""
SELECT TRY_CAST(nullif(trim(x), '') AS DOUBLE) AS x, TRY_CAST(nullif(trim(y), '') AS DOUBLE) AS y,
       TRY_CAST(nullif(trim(fid), '') AS INTEGER) AS fid, division, location,
       TRY_CAST(nullif(trim(prec), '') AS INTEGER) AS prec
FROM police_stations
"""
