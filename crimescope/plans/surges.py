"""Places where incidents have lately become more frequent than usual.

The city is laid out in cells of a hundredth of a degree.  Around each cell, squares
of several sizes are looked at over the last weeks, one to twelve.  A square that
always has 2% of the city's incidents should have 2% of the latest ones; the score
is the logarithm of how much likelier the recent number is if the square is
an exception (a space-time scan statistic).

Rows are counted per cell first, so all later steps depend on the area covered only.
Squares don't reach across the 180th meridian.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from crimescope.functions.geo import usable_point
from crimescope.session import ensure_checkpoint_dir

#: How many cells squares reach out from their middle, and how many weeks windows go back.
REACH, WEEKS = 5, 12


def _cell(column: str) -> Column:
    # Decimals keep 34.29 from becoming 3428.99...; what fits no cell number is no place on earth.
    return (F.floor(F.col(column).try_cast("decimal(38,18)"), F.lit(2)) * 100).try_cast("int")


def _score(recent: Column, expected: Column, total: int) -> Column:
    others = total - recent
    rest = F.when(others > 0, others * F.ln(F.try_divide(others, total - expected))).otherwise(0.0)
    return F.when(recent > expected, recent * F.ln(recent / expected) + rest).otherwise(0.0)


def recent_hotspots(incidents: DataFrame) -> DataFrame:
    """lat_cell, lon_cell, the highest score around it, and the side (in cells) and days that reach it.

    Of equal scores the smallest square and the shortest time are given."""
    ensure_checkpoint_dir(incidents.sparkSession)
    located = incidents.where(usable_point("lat", "lon") & F.col("date_occ").isNotNull())
    located = located.select(_cell("lat").alias("y"), _cell("lon").alias("x"), "date_occ").dropna()
    age = F.datediff(F.lit(located.agg(F.max("date_occ")).first()[0]), "date_occ")
    weeks = range(1, WEEKS + 1)
    counted = {"n": F.count("*")} | {f"n{k}": F.count_if(age < 7 * k) for k in weeks}
    cells = located.groupBy("y", "x").agg(*[count.alias(name) for name, count in counted.items()]).checkpoint()
    totals = cells.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counted]).first()

    steps = range(-REACH, REACH + 1)
    around = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x"), F.lit(max(abs(y), abs(x))).alias("ring")) for y in steps for x in steps])
    rings = cells.withColumn("o", F.explode(around)).groupBy((F.col("y") + F.col("o.y")).alias("y"), (F.col("x") + F.col("o.x")).alias("x"), "o.ring")
    rings = rings.agg(*[F.sum(name).alias(name) for name in counted]).join(cells.select("y", "x"), ["y", "x"], "left_semi")
    # A square holds its ring and all within; rings without rows add nothing.
    within = Window.partitionBy("y", "x").orderBy("ring").rowsBetween(Window.unboundedPreceding, 0)
    squares = rings.select("y", "x", "ring", *[F.sum(name).over(within).alias(name) for name in counted])
    scores = [
        F.struct(_score(F.col(f"n{k}"), F.col("n") * totals[f"n{k}"] / max(totals["n"], 1), totals["n"]).alias("score"), (-F.col("ring")).alias("ring"), F.lit(-k).alias("weeks"))
        for k in weeks
    ]
    best = squares.groupBy("y", "x").agg(F.max(F.greatest(*scores)).alias("best"))
    side, days = 1 - 2 * F.col("best.ring"), -7 * F.col("best.weeks")
    return best.select(F.col("y").alias("lat_cell"), F.col("x").alias("lon_cell"), "best.score", side.alias("side"), days.alias("days"))
