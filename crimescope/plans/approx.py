"""Approximate reports for tables too large to count exactly at interactive speed.

Each runs in one pass with bounded memory per task (see
``operators.sketches``) and states its error bound.
"""

from pyspark.sql import DataFrame, functions as F

from crimescope.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from crimescope.plans.stations import nearest_station


def approx_distinct_records(incidents: DataFrame) -> DataFrame:
    """Estimated distinct record numbers per area and occurrence year (1% relative error)."""
    return approx_distinct(incidents.where(F.col("year").isNotNull()), ["area", "year"], "dr_no", 0.01)


def approx_distance_quantiles(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: n, approximate median (p50) and 90th percentile (p90) of nearest distances."""
    assigned = nearest_station(incidents, stations)
    q = approx_quantiles(assigned, ["division"], "distance_km", [0.5, 0.9], 10000)
    return q.select("division", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"))


def approx_top_premises(raw: DataFrame, support: float = 0.02) -> DataFrame:
    """Premise descriptions holding at least ``support`` of the non-NULL rows, with estimates."""
    return frequent_items(raw, "premis_desc", support).select(F.col("value").alias("premis"), "n_est")
