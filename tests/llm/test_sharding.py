"""Sharding laws; all rows are made up for the tests."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crimescope.llm import sharding


def test_documents_are_placed_without_gaps(spark, odd_dir, odd_texts):
    rows = sharding.shard_documents(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(odd_texts)
    slots = {}
    for r in rows:
        raw = (odd_texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, sharding.SHARDS)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(sharding.SHARDS))


def test_weights_and_growth(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("name"))
    weights = [1.0, 2.0, 1.0]
    rows = keys.select("name", sharding.shard_of(["name"], weights).alias("old"), sharding.shard_of(["name"], [*weights, 4.0]).alias("new")).collect()
    share = Counter(r.old for r in rows)
    assert share[1] == pytest.approx(10000, rel=0.05) and share[0] == pytest.approx(5000, rel=0.06)
    assert all(r.new in (r.old, 3) for r in rows)
    assert sum(r.new == 3 for r in rows) == pytest.approx(10000, rel=0.05)
    with pytest.raises(ValueError):
        sharding.shard_of(["name"], [1.0, 0.0])


def test_equal_rows_null_keys_and_clashing_names(spark):
    rows = spark.createDataFrame([(0, None, 5)] * 400 + [(0, 1, 5), (1, 1, 5)], "shard int, copies int, bucket int")
    placed = sharding.number_slots(rows)
    assert sorted(r.slot for r in placed.where("shard = 0").collect()) == list(range(401))
    assert placed.where("shard = 1").collect()[0].slot == 0
    assert sharding.number_slots(rows.limit(0)).count() == 0
