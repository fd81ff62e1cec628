"""Manifests against trees built one hash at a time; tampered and small rows are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from crimescope.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, path int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top hash of a tree, and for each leaf its steps: the sibling's hash and whether it stands left."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(steps, at, strict=True):
            other = place ^ 1
            path.append((nodes[other], other < place) if other < len(nodes) else None)
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], steps


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, leaf(r))):
        groups.setdefault(row.lang, []).append(row)
    trees = [(members, *climb([leaf(r) for r in members])) for _, members in sorted(groups.items(), key=lambda g: (g[0] is not None, (g[0] or "").encode()))]
    root, upper = climb([subroot for _, subroot, _ in trees])
    for (members, subroot, lower), beyond in zip(trees, upper, strict=True):
        for row, steps in zip(members, lower, strict=True):
            steps, tampered = [*steps, *beyond], zlib.crc32(str(row.doc_id).encode()) % 7 == 0
            node = leaf(row, 1 if tampered else 0)
            for step in steps:
                node = digest(node) if step is None else digest(step[0], node) if step[1] else digest(node, step[0])
            yield (row.doc_id, leaf(row), subroot, root, digest(*[s[0] for s in steps if s]), node, node == root)


def proofs(spark, rows, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return sorted(tuple(r) for r in manifest.prove_documents(spark, folder).collect())


def test_odd_documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    found = manifest.prove_documents(spark, odd_dir)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows))


@pytest.mark.parametrize("levels", [3, 8])
def test_trees_of_many_blocks(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    # One large group, a null one, one whose name is empty, and repeated ids and rows.
    sizes = {"en": 300, None: 5, "": 1, "fr": 17, "é": 2}
    rows = [(i * 3 % 271, f"text {i % 97}", lang, None if i % 5 else "web", i % 11 or None, "n", i) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([*rows, *rows[:9]], SCHEMA)
    assert proofs(spark, table.collect(), tmp_path) == sorted(expected(table.collect()))


def test_one_row_and_no_rows(spark, tmp_path):
    table = spark.createDataFrame([(7, None, None, None, None, None, None)], SCHEMA).collect()
    assert proofs(spark, table, tmp_path) == sorted(expected(table))
    assert proofs(spark, [], tmp_path) == []


def test_a_proof_fails_for_another_leaf(spark, tmp_path):
    rows = spark.range(40).select("id", F.col("id") % 3)
    proved = manifest.prove(rows, manifest.digest(F.col("id").cast("string")), F.lit(None), F.col("id"), F.struct("id"), str(tmp_path / "m"))
    checks = proved.select((manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("own"), (manifest.folded(manifest.digest(F.lit("x")), F.col("proof")) == F.col("root")).alias("other"))
    assert checks.distinct().collect() == [(True, False)]
