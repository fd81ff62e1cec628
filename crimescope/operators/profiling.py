"""Column profiling over whole tables.

Every profile is an aggregation that Spark computes with partial aggregates
per task, so the work is spread over the cluster and only small per-task
summaries are shuffled.  Results come back as long tables (one row per
column or value) via ``unpivot``.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import NumericType


def null_and_empty_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows where it is NULL (``nulls``) and where it is empty text (``empties``)."""
    columns = columns or df.columns
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if types[c] == "string":
            aggs.append(F.count_if(F.col(c) == "").alias(f"e__{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e__{c}"))
    wide = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"e__{c}").alias("empties"))
        for c in columns
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def smallest_distinct_values(df: DataFrame, columns: list[str] | None = None, n: int = 3) -> DataFrame:
    """The n smallest distinct non-NULL values of each column, in the column's own order.

    The table is read once: every task keeps the n smallest values that it has
    seen of each column, and only these are merged.  Columns: column_name,
    position (1..n), value (as text).
    """
    columns = columns or df.columns
    numeric = [f.name for f in df.schema if f.name in columns and isinstance(f.dataType, NumericType)]

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, pa.Array] = {}
        for batch in batches:
            for name, column in zip(columns, batch.columns, strict=True):
                values = pa.concat_arrays([kept.get(name, column[:0]), pc.unique(column).drop_null()]).unique()
                kept[name] = values.take(pc.array_sort_indices(values)[:n])
        for name, values in kept.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), values.cast(pa.string())], ["column_name", "value"])

    found = df.select(*columns).mapInArrow(smallest, "column_name string, value string").distinct()
    number = F.when(F.col("column_name").isin(numeric), F.col("value").try_cast("double"))
    order = Window.partitionBy("column_name").orderBy(number, "value")
    return found.select("column_name", F.row_number().over(order).alias("position"), "value").where(F.col("position") <= n)


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column`` (``value``, ``n``)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def length_histogram(df: DataFrame, column: str) -> DataFrame:
    """Rows per text length (characters) of ``column``, NULLs left out."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.char_length(column).cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("length")
    )


def numeric_text_profile(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Per named text expression: least and greatest readable value, bad and NULL counts.

    Readable means a finite decimal number once trimmed; other non-NULL
    text, including empty text, ``NaN`` and ``Infinity``, is bad.
    """
    from crimescope.functions.numbers import decimal_text_value, is_decimal_text

    aggs = []
    for name, expr in columns.items():
        v = decimal_text_value(expr)
        aggs += [
            F.min(v).alias(f"min__{name}"),
            F.max(v).alias(f"max__{name}"),
            F.count_if(expr.isNotNull() & ~F.coalesce(is_decimal_text(expr), F.lit(False))).alias(f"bad__{name}"),
            F.count_if(expr.isNull()).alias(f"nul__{name}"),
        ]
    wide = df.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"min__{name}").alias("min_value"),
            F.col(f"max__{name}").alias("max_value"),
            F.col(f"bad__{name}").alias("bad"),
            F.col(f"nul__{name}").alias("nulls"),
        )
        for name in columns
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def date_text_profile(df: DataFrame, column: str, parse) -> DataFrame:
    """rows, unparsed, unparsed_fraction (4 places), earliest and latest parsed date."""
    d = parse(F.col(column))
    rows = F.count(F.lit(1))
    unparsed = F.count_if(d.isNull())
    return df.agg(
        rows.alias("rows"),
        unparsed.alias("unparsed"),
        F.when(rows > 0, F.round(unparsed / rows, 4)).alias("unparsed_fraction"),
        F.min(d).alias("earliest"),
        F.max(d).alias("latest"),
    )
