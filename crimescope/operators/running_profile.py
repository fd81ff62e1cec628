"""A profile of every column, kept current while files arrive.

Each file is read once.  Its profile is stored: counts, the least and largest
values, and a sketch of the distinct values, all of a fixed size however large the
file is.  The profile of all files together is put together from the stored ones.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.sources.parquet import newest_copy

#: The sketch has two to this power slots; its standard error is about 0.6 percent.
SKETCH_BITS = 15
_PROFILE = "source_file string, column_name string, row_count bigint, missing bigint, min_value string, max_value string, sketch binary"


def profile_file(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One row per column of a file: rows, missing values, least and largest value, and the sketch."""
    measures = []
    for column in columns:
        text = F.col(f"`{column}`").cast("string")
        value = F.when(text != "", text)
        sketch = F.hll_sketch_agg(value, F.lit(SKETCH_BITS))
        measures.append(F.struct(F.lit(column).alias("column_name"), F.count("*").alias("row_count"), F.count_if(value.isNull()).alias("missing"),
                                 F.min(value).alias("min_value"), F.max(value).alias("max_value"), sketch.alias("sketch")))
    return rows.agg(F.array(*measures).alias("m")).select(F.lit(name).alias("source_file"), F.explode("m").alias("m")).select("source_file", "m.*")


def profiled_files(spark: SparkSession, store: str) -> set[str]:
    """The names of the files whose profiles are in the store."""
    if newest_copy(spark, store) is None:
        return set()
    return {r.source_file for r in _stored(spark, store).select("source_file").distinct().collect()}


def _stored(spark: SparkSession, store: str) -> DataFrame:
    if newest_copy(spark, store) is None:
        return spark.createDataFrame([], _PROFILE)
    return spark.read.option("recursiveFileLookup", True).parquet(store)


def whole_profile(spark: SparkSession, store: str) -> DataFrame:
    """The stored profile of each file, and that of all files as ``all``; distinct values are estimated."""
    files = _stored(spark, store)
    together = files.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("missing").alias("missing"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.hll_union_agg("sketch").alias("sketch"),
    )
    rows = files.unionByName(together.withColumn("source_file", F.lit("all")))
    distinct = F.hll_sketch_estimate("sketch").cast("double").alias("distinct_est")
    return rows.select("source_file", "column_name", "row_count", "missing", "min_value", "max_value", distinct)
