"""Groups of near copies against all pairs; all texts are made up for the tests."""

import random
import re

import pytest

from crimescope.llm import near_copies
from crimescope.operators import graphs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain(texts, n=3, percent=85):
    """Set size and smallest linked key of each document, comparing all pairs."""
    sets, root = {k: shingles(t, n) for k, t in texts.items()}, {k: k for k in texts}
    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            x, y = sets[a], sets[b]
            if root[a] != root[b] and x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    old, new = max(root[a], root[b]), min(root[a], root[b])
                    root = {k: new if r == old else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_whole_table(spark, odd_dir, odd_texts):
    want = plain(odd_texts)
    assert {r.doc_id: tuple(r)[1:] for r in near_copies.group_documents(spark, odd_dir).collect()} == want
    assert sum(not v[2] for v in want.values()) > 20


@pytest.mark.parametrize("block", [1024, 16])
def test_large_family_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "FAMILY_BLOCK", block)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for k in range(120):
        words = list(base)
        for _ in range(draw.randrange(9)):
            words[draw.randrange(150)] = f"x{draw.random()}"
        texts[k] = " ".join(words)
    rows = near_copies.group(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = plain(texts)
    assert {r.key: (r.n_shingles, r.component) for r in rows} == {k: v[:2] for k, v in want.items()}


def test_blocks_of_long_texts_are_bounded_in_bytes(spark, monkeypatch):
    compare, limit = near_copies.confirm, 400_000

    def bounded(keys, column, *rest):
        assert column.nbytes < limit
        return compare(keys, column, *rest)

    monkeypatch.setattr(near_copies, "confirm", bounded)
    monkeypatch.setattr(near_copies, "FAMILY_BYTES", limit // 4, raising=False)
    base = " ".join(f"w{i}" for i in range(1500))
    docs = spark.createDataFrame([(k, f"{base} x{k}") for k in range(100)], "doc_id long, text string")
    assert {r.component for r in near_copies.group(docs).collect()} == {0}


def test_short_empty_null_and_repeated_rows(spark):
    rows = [(1, "A b"), (2, "a  B"), (3, "a b c"), (4, ""), (5, None), (6, "\n"), (7, "a"), (None, "a b"), (None, "q r s t"), (8, "x y z"), (8, "a b c")]
    docs = spark.createDataFrame([(k, t, 1, "e") for k, t in rows], "doc_id long, text string, key int, gone string")
    found = sorted(near_copies.group(docs).collect(), key=str)
    assert sorted((r.key or 0, r.n_shingles, r.component) for r in found if r.component is not None) == [
        (0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 1, 7), (8, 1, 3), (8, 1, 3)]
    assert len(found) == len(rows)
    kept = near_copies.keep_one(docs, words=3)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 4, 5, 6, 7]
    assert near_copies.keep_one(docs.limit(0)).count() == 0


def test_family_with_a_repeated_key_without_words(spark):
    base = " ".join(f"w{i}" for i in range(100))
    rows = [(1, None), (1, f"{base} a"), (2, f"{base} b"), (2, ""), (3, f"{base} c")]
    found = near_copies.group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.key, r.n_shingles, r.component) for r in found) == [(1, 0, 1), (1, 99, 1), (2, 0, 1), (2, 99, 1), (3, 99, 1)]


def test_components_of_a_chain(spark, tmp_path):
    order = list(range(40))
    random.Random(1).shuffle(order)
    links = [*zip(order, order[1:]), (100, 101), (102, 101), (7, 7)]
    found = graphs.components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "rounds"))
    assert {tuple(r) for r in found.collect()} == {*((i, 0) for i in range(1, 40)), (101, 100), (102, 100)}
