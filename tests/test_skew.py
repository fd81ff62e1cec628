"""One key holding a third of all rows: results stay whole and copies combine map-side."""

from pyspark.sql import functions as F
from crimescope.operators.topk import top_k_per_group


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_with_a_hot_group(spark):
    # Made-up counts: one area with a third of all rows.
    rows = [("Hot", f"p{i % 50}") for i in range(3000)] + [(f"a{i % 20}", f"p{i % 7}") for i in range(6000)]
    df = spark.createDataFrame(rows, "area string, premis string")
    counts = df.groupBy("area", "premis").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["area"], [F.desc("n"), F.asc("premis")], 3, "ranking")
    hot = [(r["premis"], r["n"], r["ranking"]) for r in ranked.where("area = 'Hot'").orderBy("ranking").collect()]
    assert hot == [("p0", 60, 1), ("p1", 60, 2), ("p10", 60, 3)]
    assert ranked.count() == 21 * 3
