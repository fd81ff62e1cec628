"""Median household income per ZIP code.

The source is a ``;``-separated CSV with a header; incomes are currency text
such as ``$52,806``.  ZIP codes stay text so that leading zeros survive.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.functions.numbers import currency_int
from crimescope.sources.tables import INCOMES, table_path

INCOME_COLUMNS = ["zip_code", "community", "median_income"]


def read_raw_income(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw income table (zip_code, community, median_income)."""
    return spark.read.parquet(table_path(folder, INCOMES))


def read_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon CSV, naming its three columns by position."""
    raw = spark.read.options(header=True, sep=";", quote='"').csv(path)
    return raw.toDF(*INCOME_COLUMNS)


def type_income(raw: DataFrame) -> DataFrame:
    """zip = zip_code unchanged; income = whole dollars of median_income, else NULL."""
    return raw.select(
        F.col("zip_code").cast("string").alias("zip"),
        currency_int("median_income").alias("income"),
    )


def load_income(spark: SparkSession, folder: str | None = None, path: str | None = None) -> DataFrame:
    """Typed income rows from a data folder, or from the CSV at ``path``."""
    if path:
        return type_income(read_income_csv(spark, path))
    return type_income(read_raw_income(spark, folder))


# Typed income rows in DuckDB's SQL dialect, for checks against another engine.
TYPED_INCOME_SQL = r"""
SELECT zip_code AS zip,
       TRY_CAST(regexp_extract(replace(replace(median_income, '$', ''), ',', ''),
                               '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS income
FROM zip_incomes
"""
