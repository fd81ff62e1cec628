"""Part of the day from an HHMM time of occurrence.

Bounds are inclusive: Morning 500-1159, Afternoon 1200-1659, Evening
1700-2059.  Every other value is Night, including invalid times such as 2400,
1175 and negatives, while an equally invalid 675 falls in the Morning range.
"""

from pyspark.sql import Column, SparkSession, functions as F
from pyspark.sql.types import StringType

# The parts of the day with their inclusive HHMM bounds; all else is Night.
DAYPARTS = (
    ("Morning", 500, 1159),
    ("Afternoon", 1200, 1659),
    ("Evening", 1700, 2059),
)
NIGHT = "Night"


def part_of_day(hhmm: Column | str) -> Column:
    """Part-of-day name for an HHMM integer column; NULL in gives NULL out."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    expr = None
    for name, lo, hi in DAYPARTS:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(NIGHT)))


def part_of_day_udf():
    """The part-of-day rule as a vectorised (Arrow) user function.

    The body only uses pandas and numpy, so Python workers need nothing from
    this package to run it.
    """
    bounds = [(name, lo, hi) for name, lo, hi in DAYPARTS]
    night = NIGHT

    def classify(hhmm):
        import numpy as np
        import pandas as pd

        values = hhmm.astype("float64")
        out = np.full(len(values), night, dtype=object)
        for name, lo, hi in reversed(bounds):
            out[(values >= lo) & (values <= hi)] = name
        out[values.isna().to_numpy()] = None
        return pd.Series(out, index=hhmm.index, dtype=object)

    return F.pandas_udf(classify, StringType())


def register_part_of_day(spark: SparkSession, name: str = "part_of_day"):
    """Register the rule as a named SQL function ``part_of_day(int)``."""
    return spark.udf.register(name, part_of_day_udf())
