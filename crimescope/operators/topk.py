"""Top-k rows per group and overall.

Both run on already aggregated rows.  Per group, a ``row_number`` filter with
a literal k lets Spark plan a ``WindowGroupLimit`` that trims each partition
before the window shuffle.  Overall, ``orderBy().limit(k)`` becomes a
``TakeOrderedAndProject`` that keeps only k rows per task.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "ranking"
) -> DataFrame:
    """Rows numbered 1..k within each group by ``order`` (no shared numbers)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k."""
    limited = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
