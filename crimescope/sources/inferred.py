"""Reading ad-hoc delimited files with inferred column types.

``read_csv_inferred`` lets Spark's CSV reader infer types from the file.
``infer_text_types`` does the same for a table that is already loaded as text:
one distributed pass finds, per column, the narrowest type every non-NULL,
non-empty value reads as (int, bigint, double, else string).
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DOUBLE_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV with its header and let Spark infer each column's type."""
    return spark.read.options(header=True, inferSchema=True, sep=sep).csv(path)


def infer_text_types(df: DataFrame) -> DataFrame:
    """Cast each text column to the narrowest type all its values read as.

    NULL and empty values do not constrain the type and become NULL.
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    checks = []
    for c in text_cols:
        v = F.when(F.col(c) != "", F.col(c))
        is_int = v.rlike(_INT_TEXT) & F.trim(v).try_cast("int").isNotNull()
        is_long = v.rlike(_INT_TEXT) & F.trim(v).try_cast("bigint").isNotNull()
        is_double = v.rlike(_DOUBLE_TEXT)
        checks += [
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_int)), F.lit(False)).alias(f"{c}__int"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_long)), F.lit(False)).alias(f"{c}__long"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_double)), F.lit(False)).alias(f"{c}__double"),
        ]
    if not checks:
        return df
    flags = df.agg(*checks).first()
    out = []
    for f in df.schema.fields:
        c = f.name
        if c not in text_cols:
            out.append(F.col(c))
            continue
        v = F.when(F.col(c) != "", F.trim(F.col(c)))
        if flags[f"{c}__int"]:
            out.append(v.try_cast("int").alias(c))
        elif flags[f"{c}__long"]:
            out.append(v.try_cast("bigint").alias(c))
        elif flags[f"{c}__double"]:
            out.append(v.try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
