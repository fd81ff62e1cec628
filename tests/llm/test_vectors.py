"""The multi-index against brute force; vectors are drawn for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crimescope.llm import vectors


def brute(rows, count=20, step=20):
    """Exact neighbours of every query."""
    rows = [(r[0], r[1]) for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    for q in np.flatnonzero(ids % step == 0):
        scores = (points * points[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:count]
        yield int(ids[q]), [(int(ids[i]), scores[i]) for i in order]


def answers(rows):
    found = {}
    for r in sorted(rows):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_small_table_is_searched_whole(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding")
    found, exact = answers(vectors.search_embeddings(spark, odd_dir).collect()), dict(brute(table.collect()))
    assert found.keys() == exact.keys()
    for query, near in exact.items():
        assert [n[0] for n in found[query]] == [n[0] for n in near]
        assert [n[1] for n in found[query]] == pytest.approx([n[1] for n in near], abs=1e-12)


def test_recall_in_several_blocks(spark, data_root, monkeypatch):
    monkeypatch.setattr(vectors, "ENTRY_BLOCK", 700)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 30)
    monkeypatch.setattr(vectors, "LEAST", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # blocks meet in different tasks
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    try:
        found = answers(vectors.search(table, F.col("vec_id") % 20 == 0).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    exact = dict(brute(table.collect()))
    assert found.keys() == exact.keys() and all(len(v) == 20 for v in found.values())
    hits = [len({n[0] for n in found[q]} & {n[0] for n in near}) / 20 for q, near in exact.items()]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("sigma", [0.2, 0.5, 1.5])
def test_recall_among_vectors_of_unequal_length(spark, data_root, monkeypatch, sigma):
    monkeypatch.setattr(vectors, "LEAST", 20)
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    lengths = np.exp(np.random.default_rng(5).normal(0, sigma, len(table)))
    rows = [(r.vec_id, [x * float(n) for x in r.embedding]) for r, n in zip(table, lengths, strict=True)]
    found = answers(vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect())
    hits = [len({n[0] for n in found[q]} & {n[0] for n in near}) / 20 for q, near in brute(rows)]
    assert np.mean(hits) >= 0.9


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    a, b, sizes = rng.random(9), rng.random(7), rng.integers(0, 5, (9, 7))
    for wanted in (1, 20, 60, 10_000):
        order = np.argsort((a[:, None] + b).ravel())
        seen = np.concatenate([[0], np.cumsum(sizes.ravel()[order])[:-1]]) < wanted
        assert set(np.flatnonzero(vectors.visit(a, b, sizes, wanted))) == set(order[seen])


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (3, [2.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (20, [0.0, 0.0, 0.0]), (4, None), (5, [None, 1.0, 1.0]), (6, [float("nan"), 1.0, 1.0]), (7, [1.0]), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, id int, cell int")
    asks = F.col("vec_id") % 20 == 0
    assert answers(vectors.search(table, asks).collect()) == {0: [(2, 2.0), (3, 2.0)]}
    assert vectors.search(table.limit(0), asks).count() == 0
