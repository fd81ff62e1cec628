"""Police stations.

The station CSV's header starts with a byte-order mark, so columns are taken
by position: x, y, fid, division, location, prec.  X is the longitude and Y
the latitude.  Stations are neither validated nor deduplicated here.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.functions.numbers import text_double, whole_int
from crimescope.sources.tables import STATIONS, table_path

STATION_COLUMNS = ["x", "y", "fid", "division", "location", "prec"]


def read_raw_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw station table (all text)."""
    return spark.read.parquet(table_path(folder, STATIONS))


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the station CSV by column position."""
    return spark.read.options(header=True, quote='"').csv(path).toDF(*STATION_COLUMNS)


def type_stations(raw: DataFrame) -> DataFrame:
    """division, lat (= y), lon (= x) as doubles, prec as an int."""
    return raw.select(
        F.col("division"),
        text_double("y").alias("lat"),
        text_double("x").alias("lon"),
        whole_int("prec").alias("prec"),
    )


def load_stations(spark: SparkSession, folder: str | None = None, path: str | None = None) -> DataFrame:
    """Typed stations from a data folder, or from the CSV at ``path``."""
    if path:
        return type_stations(read_station_csv(spark, path))
    return type_stations(read_raw_stations(spark, folder))


# Typed station rows in DuckDB's SQL dialect, for checks against another engine.
TYPED_STATIONS_SQL = r"""
SELECT division, TRY_CAST(y AS DOUBLE) AS lat, TRY_CAST(x AS DOUBLE) AS lon,
       CASE WHEN regexp_matches(prec, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(trim(prec) AS INTEGER) END AS prec
FROM police_stations
"""
