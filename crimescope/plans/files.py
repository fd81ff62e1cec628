"""All main reports in one run from the published files.

The incident files are converted once into a typed Parquet copy; the incident
reports read that copy.  Every report is written as its own table beside it.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope import sources
from crimescope.plans import daypart, income, months, stations


def reports_from_files(
    spark: SparkSession, incident_files: list[str], block_file: str, income_file: str, station_file: str, out: str
) -> DataFrame:
    """``report``, ``item`` and ``value`` of every row of the four reports.

    ``out`` (a new folder) receives the typed incidents and one folder per
    report with all its columns.  Incident files with different headers are
    refused before anything is written.
    """
    raw = sources.read_incident_csv(spark, incident_files)
    incidents = sources.convert_to_parquet(spark, sources.type_incidents(raw), f"{out}/incidents")
    reports = {
        "daypart_share": (daypart.daypart_share(incidents), "part", "pct"),
        "top_months": (months.top_months(incidents), "format_string('%04d-%02d', year, month)", "crime_total"),
        "per_capita_income": (
            income.per_capita_income(sources.load_blocks(spark, path=block_file), sources.load_income(spark, path=income_file)),
            "zip",
            "per_capita_income",
        ),
        "station_load": (stations.station_load(incidents, sources.load_stations(spark, path=station_file)), "division", "average_distance"),
    }
    rows = []
    for name, (report, item, value) in reports.items():
        report.write.mode("errorifexists").parquet(f"{out}/{name}")
        stored = spark.read.parquet(f"{out}/{name}")
        rows.append(stored.select(F.lit(name).alias("report"), F.expr(item).alias("item"), F.col(value).cast("double").alias("value")))
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])
