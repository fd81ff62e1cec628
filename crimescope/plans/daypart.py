"""Street incidents by part of the day.

Rows with a known time are bucketed into Morning, Afternoon, Evening and
Night.  Per part the report counts street incidents (premise exactly
``STREET``) and all incidents, and gives the street count as a percentage of
all incidents with a known time.  The grouping has four keys, so Spark
aggregates each task's rows locally and shuffles at most four rows per task.

Three forms give the same result: built-in column expressions (the fast
path), the rule as a named SQL function, and record-level keyed sums over an
RDD, kept for comparison.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from crimescope.functions.daypart import part_of_day, register_part_of_day
from crimescope.sources.incidents import TYPED_INCIDENTS_SQL

STREET = "STREET"

SHARE_SCHEMA = "part string, street_crimes bigint, total_records bigint, pct double"


def daypart_counts(incidents: DataFrame, target: str = STREET) -> DataFrame:
    """Per part of day: ``street`` (premise equal to ``target``) and ``total`` rows.

    Rows without a time are left out; both counts come from one pass.
    """
    return _counts(incidents.where(F.col("time_occ").isNotNull()), part_of_day("time_occ"), target)


def _counts(rows: DataFrame, part, target: str) -> DataFrame:
    return rows.groupBy(part.alias("part")).agg(
        F.count_if(F.col("premis_desc") == F.lit(target)).alias("street"),
        F.count(F.lit(1)).alias("total"),
    )


def share_from_counts(counts: DataFrame) -> DataFrame:
    """Turn (part, street, total) rows into the ranked share report.

    total_records is the sum of all parts' totals, pct = 100 x street /
    total_records rounded half-up to 4 places.  Runs on at most one row per
    part, so the global window is tiny.
    """
    grand = F.sum("total").over(Window.partitionBy())
    out = counts.select(
        F.col("part"),
        F.col("street").cast("bigint").alias("street_crimes"),
        grand.cast("bigint").alias("total_records"),
    ).withColumn(
        "pct", F.round(F.lit(100.0) * F.col("street_crimes") / F.col("total_records"), 4)
    )
    return out.orderBy(F.desc("street_crimes"), F.asc("part"))


def daypart_share(incidents: DataFrame, target: str = STREET) -> DataFrame:
    """Street share of all timed incidents per part of day (built-in expressions)."""
    return share_from_counts(daypart_counts(incidents, target))


def daypart_share_udf(spark: SparkSession, incidents: DataFrame, target: str = STREET) -> DataFrame:
    """The same report with the part-of-day rule as the SQL function ``part_of_day``."""
    register_part_of_day(spark)
    timed = incidents.where(F.col("time_occ").isNotNull())
    return share_from_counts(_counts(timed, F.call_function("part_of_day", F.col("time_occ")), target))


def daypart_share_rdd(spark: SparkSession, incidents: DataFrame, target: str = STREET) -> DataFrame:
    """The same report from record-level keyed sums over an RDD.

    Only the two needed columns leave Catalyst; ``reduceByKey`` combines on
    the map side, so the shuffle carries at most four keys per task.
    """
    bounds = [("Morning", 500, 1159), ("Afternoon", 1200, 1659), ("Evening", 1700, 2059)]

    def to_pair(row):
        t, premis = row[0], row[1]
        part = "Night"
        for name, lo, hi in bounds:
            if lo <= t <= hi:
                part = name
                break
        return part, (1 if premis == target else 0, 1)

    pairs = (
        incidents.select("time_occ", "premis_desc")
        .where(F.col("time_occ").isNotNull())
        .rdd.map(to_pair)
        .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        .map(lambda kv: (kv[0], kv[1][0], kv[1][1]))
    )
    counts = spark.createDataFrame(pairs, "part string, street bigint, total bigint")
    return share_from_counts(counts)


# DuckDB checks over the raw tables.
_PART_SQL = """CASE WHEN time_occ BETWEEN 500 AND 1159 THEN 'Morning'
            WHEN time_occ BETWEEN 1200 AND 1659 THEN 'Afternoon'
            WHEN time_occ BETWEEN 1700 AND 2059 THEN 'Evening' ELSE 'Night' END"""

DAYPART_COUNTS_SQL = f"""
WITH incidents AS ({TYPED_INCIDENTS_SQL})
SELECT {_PART_SQL} AS part,
       CAST(count(*) FILTER (WHERE premis_desc = 'STREET') AS BIGINT) AS street,
       CAST(count(*) AS BIGINT) AS total
FROM incidents WHERE time_occ IS NOT NULL GROUP BY 1
"""

DAYPART_SHARE_SQL = f"""
WITH counts AS ({DAYPART_COUNTS_SQL})
SELECT part, street AS street_crimes,
       CAST(sum(total) OVER () AS BIGINT) AS total_records,
       round(1e2 * street / sum(total) OVER (), 4) AS pct
FROM counts ORDER BY street_crimes DESC, part
"""
