"""Habits of offenders: sets of modus-operandi codes that keep occurring together."""

from pyspark.sql import DataFrame, functions as F

from crimescope.operators.partitioning import spread
from crimescope.session import ensure_checkpoint_dir

#: A set counts if it is in this many incidents, and in one of so many.
LEAST_INCIDENTS, ONE_IN = 5, 20_000


def _frequent_sets(baskets: DataFrame, least: float) -> list[DataFrame]:
    """``codes`` and ``incidents`` of all sets in at least ``least`` baskets, by size.

    ``baskets`` has ascending arrays ``items`` without repeats.  A set can only be
    frequent if the one without its last code is, so each round adds a later code of
    the same basket to the sets that the round before found.  These are copied to
    every task: a share of all baskets has room for so many sets only, however many
    baskets there are."""
    ensure_checkpoint_dir(baskets.sparkSession)
    found, held = [], baskets.select(F.lit(None).cast("string").alias("before"), F.col("items").alias("rest"))
    while True:
        longer = held.select("before", "rest", F.posexplode("rest").alias("place", "code")).select(
            F.concat_ws(" ", "before", "code").alias("codes"), F.expr("slice(rest, place + 2, size(rest))").alias("rest")
        )
        sets = longer.groupBy("codes").agg(F.count("*").alias("incidents")).where(F.col("incidents") >= least).checkpoint()
        if sets.isEmpty():
            return found
        found.append(sets)
        held = longer.where(F.size("rest") > 0).join(F.broadcast(sets.select("codes")), "codes", "left_semi").withColumnRenamed("codes", "before")


def mo_patterns(incidents: DataFrame) -> DataFrame:
    """codes (ascending, joined by blanks), size, incidents and lift of each set of two or more codes.

    A set must occur in at least 5 incidents and one in 20,000.  Its lift is its
    share of the incidents, relative to what independent codes would give."""
    words = F.filter(F.split("mocodes", r"\s+"), lambda code: code != "")
    rows = spread(incidents.select("dr_no", words.alias("codes")).where(F.size("codes") > 0))
    baskets = rows.groupBy("dr_no").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("items")).select("items").persist()
    try:
        total = baskets.count()
        found = _frequent_sets(baskets, max(LEAST_INCIDENTS, total / ONE_IN))
    finally:
        baskets.unpersist()
    if len(found) < 2:
        return baskets.sparkSession.createDataFrame([], "codes string, size int, incidents bigint, lift double")
    sets = found[1]
    for larger in found[2:]:
        sets = sets.union(larger)
    alone = found[0].select(F.col("codes").alias("code"), (F.col("incidents") / total).alias("share"))
    shares = sets.select("codes", "incidents", F.explode(F.split("codes", " ")).alias("code")).join(alone, "code")
    chance = shares.groupBy("codes", "incidents").agg(F.count("*").cast("int").alias("size"), F.product("share").alias("chance"))
    return chance.select("codes", "size", "incidents", (F.col("incidents") / total / F.col("chance")).alias("lift"))
