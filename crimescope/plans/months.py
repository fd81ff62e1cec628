"""Busiest months.

Incidents are counted per occurrence year and month (at most 12 groups a
year, so the aggregation shuffles almost nothing), then the three busiest
months of each year are kept, the earlier month first on equal counts.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.operators.topk import top_k_per_group
from crimescope.sources.incidents import TYPED_INCIDENTS_SQL


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (year, month) of occurrence, NULL years left out (``n``)."""
    return (
        incidents.where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_months(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest months of each year: year, month, crime_total, ranking."""
    counts = monthly_counts(incidents).withColumnRenamed("n", "crime_total")
    ranked = top_k_per_group(
        counts, ["year"], [F.desc("crime_total"), F.asc("month")], k, "ranking"
    )
    return ranked.select(
        "year", "month", "crime_total", F.col("ranking").cast("int").alias("ranking")
    ).orderBy("year", F.desc("crime_total"), "month")


TOP_MONTHS_SQL = """
SELECT year, month, crime_total, CAST(ranking AS INT) AS ranking
FROM (
  SELECT year, month, COUNT(*) AS crime_total,
         ROW_NUMBER() OVER (PARTITION BY year ORDER BY COUNT(*) DESC, month) AS ranking
  FROM {view}
  WHERE year IS NOT NULL
  GROUP BY year, month
) ranked
WHERE ranking <= {k}
ORDER BY year, crime_total DESC, month
"""


def top_months_sql(spark: SparkSession, incidents: DataFrame, k: int = 3, view: str = "incidents") -> DataFrame:
    """The same report as a SQL statement over the named view ``view``."""
    incidents.createOrReplaceTempView(view)
    return spark.sql(TOP_MONTHS_SQL.format(view=view, k=int(k)))


# DuckDB checks over the raw tables.
MONTHLY_COUNTS_SQL = f"""
WITH incidents AS ({TYPED_INCIDENTS_SQL})
SELECT year, month, CAST(count(*) AS BIGINT) AS n
FROM incidents WHERE year IS NOT NULL GROUP BY year, month
"""

TOP_MONTHS_CHECK_SQL = f"""
WITH counts AS ({MONTHLY_COUNTS_SQL}),
ranked AS (
  SELECT year, month, n AS crime_total,
         CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, month) AS INTEGER) AS ranking
  FROM counts)
SELECT * FROM ranked WHERE ranking <= 3 ORDER BY year, crime_total DESC, month
"""
