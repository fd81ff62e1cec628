"""Connected groups of a graph given as a table of links."""

from pyspark.sql import DataFrame, functions as F


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` read back from ``path``, a new folder they are written to."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them: the larger ones, or the smaller ones and the node."""
    pairs = links.union(links.select("low", "node")).toDF("node", "low") if large else links
    least = pairs.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("root"))
    hung = pairs.join(least, "node")
    if large:
        return hung.where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
    return hung.where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low")).union(least).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``root``, for all nodes with links but the roots.

    ``links`` has two columns with the ids of linked nodes, of any type that can
    be ordered.  Each round hangs neighbours on smaller nodes, which halves long
    chains, until all links lead to roots.  Rounds are stored under ``folder``."""
    left, right = links.columns
    edges = links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).distinct()
    before, turn = None, 0
    edges = stored(edges, f"{folder}/round-{turn}")
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return edges.withColumnRenamed("low", "root")
        before, turn = state, turn + 1
        edges = stored(_star(_star(edges, True), False), f"{folder}/round-{turn}")
