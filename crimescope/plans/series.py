"""Series of like crimes: one crime code, incident after incident, close in place and time."""

from pyspark.sql import DataFrame, functions as F

from crimescope.functions.geo import usable_point
from crimescope.operators.closeness import close_groups
from crimescope.operators.partitioning import spread

MAX_KM, MAX_DAYS = 0.4, 14


def crime_series(incidents: DataFrame, folder: str) -> DataFrame:
    """crm_cd, first_dr_no (the smallest), incidents, first_day and last_day of each series of two or more.

    An incident is a record number with a crime code; rows without a day or a
    usable place don't count.  ``folder``, a new one, holds steps of the search."""
    known = incidents.where(usable_point("lat", "lon") & F.col("date_occ").isNotNull())
    events = spread(known.select(F.col("crm_cd").alias("kind"), F.col("dr_no").alias("id"), F.col("date_occ").alias("day"), "lat", "lon"))
    series = close_groups(events, MAX_KM, MAX_DAYS, folder)
    found = series.groupBy("kind", "group").agg(
        F.min("id").alias("first_dr_no"), F.count("*").alias("incidents"), F.min("first").alias("first_day"), F.max("last").alias("last_day")
    )
    return found.where(F.col("incidents") > 1).select(F.col("kind").alias("crm_cd"), "first_dr_no", "incidents", "first_day", "last_day")
