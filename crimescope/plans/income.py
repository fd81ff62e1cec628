"""Per-capita income per ZIP code.

Census blocks are summed per ZIP before the join (tens of thousands of block
rows become a few hundred ZIP rows), ZIPs without people are dropped, and the
totals are joined to the income table on the exact ZIP text.  Per-capita
income is the median household income scaled by housing units per resident.
The join strategy can be chosen for timing; the result is the same.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.operators.joins import with_strategy
from crimescope.operators.topk import top_k
from crimescope.sources.blocks import TYPED_BLOCKS_SQL
from crimescope.sources.income import TYPED_INCOME_SQL

PER_CAPITA_SCHEMA = "zip string, pop bigint, income int, per_capita_income double"


def zip_totals(blocks: DataFrame) -> DataFrame:
    """Summed pop and households per ZIP (NULL ZIP is one group), pop > 0 kept."""
    return (
        blocks.groupBy("zip")
        .agg(
            F.sum(F.col("pop").cast("bigint")).alias("pop"),
            F.sum(F.col("households").cast("bigint")).alias("households"),
        )
        .where(F.col("pop") > 0)
    )


def _per_capita(joined: DataFrame) -> DataFrame:
    value = F.col("income").cast("bigint") * F.col("households") / F.col("pop")
    return joined.select(
        "zip", "pop", "income", F.round(value.cast("double"), 2).alias("per_capita_income")
    ).orderBy(F.desc_nulls_last("per_capita_income"), F.asc("zip"), F.asc("income"))


def per_capita_income(blocks: DataFrame, income: DataFrame, strategy: str | None = None) -> DataFrame:
    """zip, pop, income, per_capita_income; one row per matching income row.

    ``strategy`` is a join strategy name applied to the income side, or
    None / '' / 'default' / 'none' for no preference.
    """
    totals = zip_totals(blocks).where(F.col("zip").isNotNull())
    known = income.where(F.col("zip").isNotNull() & F.col("income").isNotNull())
    joined = totals.join(with_strategy(known, strategy), "zip", "inner")
    return _per_capita(joined)


def per_capita_income_rdd(spark: SparkSession, blocks: DataFrame, income: DataFrame) -> DataFrame:
    """The same report from keyed sums and a keyed join over RDDs.

    Sums run through ``reduceByKey`` (combined on the map side); the pair
    join co-groups both sides.  Rounding happens once, at the end, in Spark.
    """

    def add(a, b):
        def plus(x, y):
            if x is None:
                return y
            if y is None:
                return x
            return x + y

        return plus(a[0], b[0]), plus(a[1], b[1])

    sums = (
        blocks.select("zip", "pop", "households")
        .where(F.col("zip").isNotNull())
        .rdd.map(lambda r: (r[0], (r[1], r[2])))
        .reduceByKey(add)
        .filter(lambda kv: kv[1][0] is not None and kv[1][0] > 0)
    )
    incomes = (
        income.select("zip", "income")
        .where(F.col("zip").isNotNull() & F.col("income").isNotNull())
        .rdd.map(lambda r: (r[0], r[1]))
    )
    joined = sums.join(incomes).map(lambda kv: (kv[0], kv[1][0][0], kv[1][1], kv[1][0][1]))
    df = spark.createDataFrame(joined, "zip string, pop bigint, income int, households bigint")
    return _per_capita(df)


def zip_match_report(blocks: DataFrame, income: DataFrame) -> DataFrame:
    """Per ZIP in either table: block rows, their pop, income rows and whether both have it."""
    b = (
        blocks.where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("block_rows"), F.sum(F.col("pop").cast("bigint")).alias("block_pop"))
    )
    i = income.where(F.col("zip").isNotNull()).groupBy("zip").agg(F.count(F.lit(1)).alias("income_rows"))
    both = b.join(i, "zip", "full_outer")
    return both.select(
        "zip",
        F.coalesce("block_rows", F.lit(0)).cast("bigint").alias("block_rows"),
        "block_pop",
        F.coalesce("income_rows", F.lit(0)).cast("bigint").alias("income_rows"),
        ((F.coalesce("block_rows", F.lit(0)) > 0) & (F.coalesce("income_rows", F.lit(0)) > 0)).alias(
            "in_both"
        ),
    )


def top_zips(blocks: DataFrame, k: int = 5) -> DataFrame:
    """The k most populous ZIPs by summed block population: zip, pop, rank."""
    sums = (
        blocks.where(F.col("zip").isNotNull() & F.col("pop").isNotNull())
        .groupBy("zip")
        .agg(F.sum(F.col("pop").cast("bigint")).alias("pop"))
    )
    out = top_k(sums, [F.desc("pop"), F.asc("zip")], k, "rank")
    return out.select("zip", "pop", F.col("rank").cast("int").alias("rank"))


def population_summary(blocks: DataFrame) -> DataFrame:
    """Over blocks with a ZIP and a population: blocks, zips, population, households."""
    kept = blocks.where(F.col("zip").isNotNull() & F.col("pop").isNotNull())
    return kept.agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("zip").alias("zips"),
        F.sum(F.col("pop").cast("bigint")).alias("population"),
        F.sum(F.col("households").cast("bigint")).alias("households"),
    )


# DuckDB checks over the raw tables.
ZIP_TOTALS_SQL = f"""
WITH blocks AS ({TYPED_BLOCKS_SQL})
SELECT zip, CAST(sum(pop) AS BIGINT) AS pop, CAST(sum(households) AS BIGINT) AS households
FROM blocks GROUP BY zip HAVING sum(pop) > 0
"""

PER_CAPITA_INCOME_SQL = f"""
WITH totals AS ({ZIP_TOTALS_SQL}),
income AS ({TYPED_INCOME_SQL})
SELECT t.zip, t.pop, i.income,
       round(CAST(CAST(i.income AS BIGINT) * t.households AS DOUBLE) / t.pop, 2) AS per_capita_income
FROM totals t JOIN income i ON t.zip = i.zip
WHERE t.zip IS NOT NULL AND i.income IS NOT NULL
ORDER BY per_capita_income DESC NULLS LAST, t.zip, i.income
"""

ZIP_MATCH_REPORT_SQL = f"""
WITH blocks AS ({TYPED_BLOCKS_SQL}), income AS ({TYPED_INCOME_SQL}),
b AS (SELECT zip, count(*) AS block_rows, CAST(sum(pop) AS BIGINT) AS block_pop
      FROM blocks WHERE zip IS NOT NULL GROUP BY zip),
i AS (SELECT zip, count(*) AS income_rows FROM income WHERE zip IS NOT NULL GROUP BY zip)
SELECT coalesce(b.zip, i.zip) AS zip,
       CAST(coalesce(block_rows, 0) AS BIGINT) AS block_rows, block_pop,
       CAST(coalesce(income_rows, 0) AS BIGINT) AS income_rows,
       coalesce(block_rows, 0) > 0 AND coalesce(income_rows, 0) > 0 AS in_both
FROM b FULL OUTER JOIN i ON b.zip = i.zip
"""

TOP_ZIPS_SQL = f"""
WITH blocks AS ({TYPED_BLOCKS_SQL}),
sums AS (SELECT zip, CAST(sum(pop) AS BIGINT) AS pop FROM blocks
         WHERE zip IS NOT NULL AND pop IS NOT NULL GROUP BY zip),
ranked AS (SELECT zip, pop, CAST(row_number() OVER (ORDER BY pop DESC, zip) AS INTEGER) AS rank FROM sums)
SELECT * FROM ranked WHERE rank <= 5
"""

POPULATION_SUMMARY_SQL = f"""
WITH blocks AS ({TYPED_BLOCKS_SQL})
SELECT CAST(count(*) AS BIGINT) AS blocks, CAST(count(DISTINCT zip) AS BIGINT) AS zips,
       CAST(sum(pop) AS BIGINT) AS population, CAST(sum(households) AS BIGINT) AS households
FROM blocks WHERE zip IS NOT NULL AND pop IS NOT NULL
"""
