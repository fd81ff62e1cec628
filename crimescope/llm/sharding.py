"""Sharding by rendezvous hashing.

Every shard draws an exponential waiting time for a record from a hash of the
record's key and the shard's number, divided by the shard's weight; the shard
with the shortest wait gets the record.  A record's shard thus depends on its
key and on the list of weights alone, shards fill in proportion to their
weights, and a shard appended to the list takes records only into itself.

All steps are built-in functions.  Records with a null key count as having one
common key; an empty table gives an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimescope.llm.frames import free_name

SHARDS = 40
#: What storing a record costs beside its text, in bytes.
RECORD_BYTES = 16


def shard_of(keys: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, of the record with these key columns; shard i has ``weights[i]`` (over 0)."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight over 0")
    shards = F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(i).alias("shard")) for i, w in enumerate(weights)])

    def wait(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(*keys, shard["shard"]), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(draw) / shard["weight"]).alias("wait"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, wait))["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """``rows`` with their places in their shard, from 0 and without gaps.

    A shard is numbered in many hash buckets at once, each starting where the
    buckets before it end.  Equal rows are counted before the shuffle and
    numbered as one run, so that many copies of a row don't meet in one task.
    """
    columns = rows.columns
    copies, bucket, end, before = (free_name(rows, n) for n in ("copies", "bucket", "end", "before"))
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.groupBy(*columns).agg(F.count("*").alias(copies))
    counted = counted.withColumn(bucket, F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    inside = Window.partitionBy(shard, bucket).orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy(shard, bucket).agg(F.sum(copies).alias(copies))
    starts = sizes.select(shard, bucket, F.coalesce(F.sum(copies).over(earlier), F.lit(0)).alias(before))
    placed = counted.withColumn(end, F.sum(copies).over(inside)).join(starts, [shard, bucket])
    last = F.col(before) + F.col(end) - 1
    return placed.select(*columns, F.explode(F.sequence(last - F.col(copies) + 1, last)).alias(into))


def shard_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Each document's shard among equal ones, its place there, and its shard if one more were added."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], [1.0] * shards).alias("shard"),
        shard_of(["doc_id"], [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
