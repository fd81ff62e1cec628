"""Approximate aggregates with bounded memory per task.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
  each returned value is one of the inputs and its rank is within
  n / accuracy of the exact rank.
* Frequent items use Spark's frequent-items sketch (``approx_top_k``), which
  tracks a bounded number of values.
"""

from pyspark.sql import DataFrame, functions as F


def approx_distinct(df: DataFrame, keys: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``column`` values per ``keys`` group (``distinct_records``)."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias("distinct_records")
    )


def approx_quantiles(
    df: DataFrame, keys: list[str], column: str, probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """n and approximate quantiles of ``column`` per group (``q0``, ``q1``, ...)."""
    q = F.percentile_approx(column, probs, accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def frequent_items(df: DataFrame, column: str, support: float = 0.02, tracked: int = 10_000) -> DataFrame:
    """Values with a share of about ``support`` of the non-NULL rows, with estimated counts.

    Every value at or above ``support`` appears and none below half of it: an
    estimate is off by far less than the quarter of ``support`` left on either
    side of the threshold.
    """
    least = 0.75 * support
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {int(1 / least) + 1}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    items = found.select("rows", F.explode("top").alias("top"))
    return items.where(F.col("top.count") >= least * F.col("rows")).select(
        F.col("top.item").alias("value"), F.col("top.count").cast("double").alias("n_est")
    )
