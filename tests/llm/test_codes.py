"""Codes against a version that computes every distance; vectors are drawn for the tests."""

import hashlib
import math

import numpy as np
import pytest

from crimescope.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, parts int, code string"


def expected(rows):
    """Every distance to every entry, in whole numbers."""
    rows = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: r.vec_id)
    points = np.array([[math.floor(1024 * x) for x in r.embedding] for r in rows])
    found, entries = [], []
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            if turn < 4:
                for entry in np.unique(own):
                    book[entry] = part[own == entry].sum(axis=0) // np.sum(own == entry)
        found.append((own, away.min(axis=1)))
        entries += [str(x) for x in book.reshape(-1)]
    errors, digest = sum(f[1] for f in found), hashlib.sha256(",".join(entries).encode()).hexdigest()
    by_label = {}
    for r, error in zip(rows, errors, strict=True):
        by_label[r.label] = by_label.get(r.label, 0) + int(error)
    return sorted((r.vec_id, "".join(f"{f[0][i]:02x}" for f in found), int(errors[i]), by_label[r.label], digest) for i, r in enumerate(rows))


def test_odd_embeddings(spark, odd_dir):
    found = codes.encode_embeddings(spark, odd_dir)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == expected(spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect())


@pytest.mark.parametrize("common", [0.001, 0.2, 1.0])
def test_drawn_vectors(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(codes, "COMMON", common)
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(40, 12))[rng.integers(0, 40, 900)] + rng.normal(size=(900, 12)) / 9).astype(np.float32)
    points[500:520] = points[3]
    rows = [(i * 7, p.tolist(), [None, 1, 1, 1, i % 90][i % 5], i, "x") for i, p in enumerate(points)]
    rows += [(1, None, 1, 0, ""), (2, [], 1, 0, ""), (3, [1.0] * 11 + [None], 1, 0, ""), (4, [math.nan] * 12, 1, 0, ""), (5, [math.inf] * 12, 1, 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(tuple(r) for r in codes.encode_embeddings(spark, str(tmp_path)).collect()) == expected(table.collect())


def test_few_and_no_vectors(spark, tmp_path):
    for name, rows in {"one": [(1, [0.5] * 4, None, 0, "")], "none": []}.items():
        table = spark.createDataFrame(rows, SCHEMA)
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = codes.encode_embeddings(spark, f"{tmp_path}/{name}").collect()
        assert sorted(tuple(r) for r in found) == (expected(table.collect()) if rows else [])


def test_bounds_spare_work_and_change_nothing():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-900, 900, (500, 3)), rng.integers(-900, 900, (256, 3))
    entries[9] = entries[4]
    pivots = codes.spread_out(entries)
    found, errors = codes.assign(points, codes.distances(points, pivots), entries, pivots)
    away = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert found.tolist() == away.argmin(axis=1).tolist() and errors.tolist() == away.min(axis=1).tolist()
