"""Incident rates per ZIP code by placing incidents in census-block polygons.

Each incident with usable coordinates is located in the census block whose
polygon contains it (the block with the smallest OBJECTID if a point lies on
a shared edge), and blocks carry their ZIP.  Population per ZIP is summed
over distinct blocks, with or without a geometry.  The rate is incidents per thousand residents, with the
ZIP's median household income alongside for comparison.
"""

from pyspark.sql import DataFrame, functions as F

from crimescope.functions.geo import usable_point
from crimescope.operators.polygons import block_polygons, locate_points
from crimescope.session import ensure_checkpoint_dir


def zip_incident_rate(incidents: DataFrame, features: DataFrame, income: DataFrame) -> DataFrame:
    """zip, incidents, population, incidents_per_1000, income.

    ZIPs with blocks but no located incident show 0 incidents; the rate is
    NULL when the population is not positive.  ``features`` are the GeoJSON
    feature lines (see ``sources.blocks.feature_lines``).
    """
    # Parsed once and kept in the shared checkpoint folder: both the point
    # location and the population sums read the polygons.
    ensure_checkpoint_dir(features.sparkSession)
    polygons = block_polygons(features).checkpoint()
    # Incidents at one place are located together.
    points = incidents.where(usable_point("lat", "lon")).groupBy("lat", "lon").agg(F.count("*").alias("n"))
    located = locate_points(points, polygons.select("object_id", "zip", "rings"), first=["object_id", "zip"])
    counts = located.where(F.col("zip").isNotNull()).groupBy("zip").agg(F.sum("n").alias("incidents"))
    pops = polygons.where(F.col("zip").isNotNull()).groupBy("zip").agg(
        F.sum(F.col("pop").cast("bigint")).alias("population")
    )
    inc = income.where(F.col("zip").isNotNull()).groupBy("zip").agg(F.max("income").alias("income"))
    out = pops.join(counts, "zip", "full_outer").join(inc, "zip", "left")
    return out.select(
        "zip",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        "population",
        F.when(F.col("population") > 0, F.round(F.lit(1000.0) * F.coalesce("incidents", F.lit(0)) / F.col("population"), 3)).alias(
            "incidents_per_1000"
        ),
        "income",
    )
