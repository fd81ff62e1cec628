"""Partitioning helpers.

A scan yields one task per file split or Parquet row group.  On a large table
that is far more tasks than cores, but a small or unsplittable input can
arrive as a handful of partitions, leaving CPU-heavy steps (distance
computations, polygon tests, model fitting) on one core.  ``spread`` then
redistributes the rows round-robin; on inputs that already have enough
partitions it does nothing, so it never adds a shuffle at scale.
"""

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's cores)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
