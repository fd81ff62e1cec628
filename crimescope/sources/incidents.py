"""Incident records: the two source files as one typed table.

The city publishes incidents in two quoted CSV files (2010-2019 and 2020 to
present) with one header layout.  Fields may hold commas and doubled quotes
but never line breaks, so the files split into parallel pieces.  The loader
reads both as one input, keeps every line (repeats included), checks that the
headers agree before the union, and types the columns without ever failing on
bad text.
"""

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crimescope.functions.dates import parse_report_date
from crimescope.functions.numbers import text_double, whole_int
from crimescope.sources.tables import INCIDENTS, table_path

# Raw incident columns, in file order, as named after header normalisation.
RAW_INCIDENT_COLUMNS = [
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name",
    "rpt_dist_no", "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age",
    "vict_sex", "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd",
    "weapon_desc", "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3",
    "crm_cd_4", "location", "cross_street", "lat", "lon", "source_file",
]


# The two published incident files, older first.
SOURCE_FILES = ("crime_data_2010_2019.csv", "crime_data_2020_present.csv")


def header_name(text: str) -> str:
    """Normalise a CSV header (``Part 1-2`` -> ``part_1_2``, ``DATE OCC`` -> ``date_occ``)."""
    return re.sub(r"[^0-9a-z]+", "_", text.strip().lstrip("﻿").lower()).strip("_")


def read_raw_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw incident table of a data folder (all text but ``dr_no``)."""
    return spark.read.parquet(table_path(folder, INCIDENTS))


def layout_report(spark: SparkSession, left: list[str], right: list[str]) -> DataFrame:
    """Compare two column layouts: one row per name in either.

    Columns: column_name, left_pos, right_pos (1-based, NULL where absent) and
    same_position.  Names compare exactly.  The layouts are file headers, so
    this is schema metadata, not table data.
    """
    names = list(dict.fromkeys(list(left) + list(right)))
    rows = []
    for name in names:
        lp = left.index(name) + 1 if name in left else None
        rp = right.index(name) + 1 if name in right else None
        rows.append((name, lp, rp, lp is not None and lp == rp))
    schema = "column_name string, left_pos int, right_pos int, same_position boolean"
    return spark.createDataFrame(rows, schema)


def check_layouts(layouts: dict[str, list[str]]) -> list[str]:
    """Raise ``ValueError`` unless every file has the first file's header layout."""
    items = list(layouts.items())
    if not items:
        raise ValueError("no incident files given")
    first_name, first = items[0]
    for name, cols in items[1:]:
        missing = [c for c in first if c not in cols] + [c for c in cols if c not in first]
        moved = [c for c in first if c in cols and first.index(c) != cols.index(c)]
        if missing or moved:
            raise ValueError(
                f"header of {name} differs from {first_name}: "
                f"missing or extra {missing}, moved {moved}"
            )
    return first


def read_incident_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read the quoted incident CSV files as one raw table.

    Headers are checked first and the load stops when any column is missing or
    moved.  Every field is read as text; ``dr_no`` becomes a long and the name
    of the file each line came from is added as ``source_file``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    options = dict(header=True, quote='"', escape='"', multiLine=False)
    layouts = {p: spark.read.options(**options).csv(p).columns for p in paths}
    header = check_layouts(layouts)
    schema = StructType([StructField(h, StringType()) for h in header])
    raw = spark.read.options(**options).schema(schema).option("enforceSchema", False).csv(paths)
    named = raw.select(
        *[F.col(f"`{h}`").alias(header_name(h)) for h in header],
        F.col("_metadata.file_name").alias("source_file"),
    )
    return named.withColumn("dr_no", F.col("dr_no").try_cast("bigint")).select(
        *RAW_INCIDENT_COLUMNS
    )


def type_incidents(raw: DataFrame) -> DataFrame:
    """Type the raw incident columns.

    date_occ becomes a DATE (NULL for other layouts, impossible days, empty
    text and junk); time_occ the text as a whole integer; area the area name;
    lat and lon doubles (``NaN`` stays NaN, unreadable text NULL).  Added:
    year and month of date_occ and premis, a copy of premis_desc.  One row per
    input row.
    """
    date_occ = parse_report_date(F.col("date_occ"))
    typed = {
        "date_occ": date_occ,
        "time_occ": whole_int("time_occ"),
        "area": F.col("area_name"),
        "lat": text_double("lat"),
        "lon": text_double("lon"),
    }
    cols = [typed[c].alias(c) if c in typed else F.col(c) for c in RAW_INCIDENT_COLUMNS]
    return raw.select(
        *cols,
        F.year(date_occ).alias("year"),
        F.month(date_occ).alias("month"),
        F.col("premis_desc").alias("premis"),
    )


def load_incidents(
    spark: SparkSession, folder: str | None = None, paths: list[str] | None = None
) -> DataFrame:
    """Typed incidents from a data folder, or from CSV files when ``paths`` is given."""
    if paths:
        return type_incidents(read_incident_csv(spark, paths))
    if folder is None:
        raise ValueError("give a data folder or the incident CSV paths")
    return type_incidents(read_raw_incidents(spark, folder))


# The typed incident table in DuckDB's SQL dialect, used to check the loaders
# and every incident report against an independent engine.
TYPED_INCIDENTS_SQL = r"""
SELECT dr_no, date_rptd,
       CAST(try_strptime(date_occ, '%Y %b %d %I:%M:%S %p') AS DATE) AS date_occ,
       CASE WHEN regexp_matches(time_occ, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(trim(time_occ) AS INTEGER) END AS time_occ,
       area_name AS area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc,
       mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
       weapon_used_cd, weapon_desc, status, status_desc,
       crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street,
       TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, source_file,
       CAST(year(try_strptime(date_occ, '%Y %b %d %I:%M:%S %p')) AS INTEGER) AS year,
       CAST(month(try_strptime(date_occ, '%Y %b %d %I:%M:%S %p')) AS INTEGER) AS month,
       premis_desc AS premis
FROM incident_reports
"""
