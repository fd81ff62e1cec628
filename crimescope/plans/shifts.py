"""When the level of crime in an area changed for good, apart from seasons and chance.

A month's usual count is the area's mean over all months of its name.  The months of
an area are divided into periods so that the levels of the periods, each its
count relative to the usual one, explain the counts best; every further period costs
``PENALTY``, so chance alone gives none.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

PENALTY = 10.0


def best_periods(counts: np.ndarray, usual: np.ndarray) -> list[tuple[int, int]]:
    """The division with the highest total score, as first and last places of its periods."""
    n, u = (np.concatenate([[0.0], np.cumsum(c)]) for c in (counts, usual))
    best, came = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        seen, expected = n[end] - n[:end], u[end] - u[:end]
        full = seen > 0
        gain = np.zeros(end)
        gain[full] = seen[full] * np.log(seen[full] / expected[full])
        total = best[:end] + gain - PENALTY
        came[end] = total.argmax()
        best[end] = total[came[end]]
    periods, end = [], len(counts)
    while end:
        periods.append((int(came[end]), end - 1))
        end = came[end]
    return periods[::-1]


def volume_shifts(incidents: DataFrame) -> DataFrame:
    """area, first_month, last_month, n (incidents) and level (n relative to usual) of each period."""
    months = incidents.where(F.col("date_occ").isNotNull()).groupBy("area", F.trunc("date_occ", "month").alias("month")).agg(F.count("*").alias("n"))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    schema = "area string, first_month date, last_month date, n bigint, level double"
    if first is None:
        return incidents.sparkSession.createDataFrame([], schema)

    def divided(area: pd.DataFrame) -> pd.DataFrame:
        # One row a month, however many incidents there are.
        calendar = pd.date_range(first, last, freq="MS")
        counts = pd.Series(area["n"].to_numpy(), pd.to_datetime(area["month"])).reindex(calendar, fill_value=0)
        usual = counts.groupby(calendar.month).transform("mean")
        rows = []
        for start, end in best_periods(counts.to_numpy(), usual.to_numpy()):
            n = int(counts.iloc[start : end + 1].sum())
            rows.append((area["area"].iloc[0], calendar[start].date(), calendar[end].date(), n, n / usual.iloc[start : end + 1].sum()))
        return pd.DataFrame(rows, columns=["area", "first_month", "last_month", "n", "level"])

    return months.groupBy("area").applyInPandas(divided, schema)
