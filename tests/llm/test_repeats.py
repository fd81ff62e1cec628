"""Cut passages against a plain version; all texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from crimescope.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, length=13):
    """Word counts and kept words of each (key, text), comparing every run with all earlier documents."""
    first, found = {}, []
    words = [(key, WORD.findall(text or "")) for key, text in rows]
    for key, w in words:
        if key is not None:
            for i in range(len(w) - length + 1):
                run = tuple(w[i : i + length])
                first[run] = min(first.get(run, key), key)
    for key, w in words:
        gone = set()
        for i in range(len(w) - length + 1) if key is not None else ():
            if first[tuple(w[i : i + length])] < key:
                gone.update(range(i, i + length))
        found.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


@pytest.mark.parametrize("size", [1, 2, 5, 9, 46])
def test_sliding_min(size):
    values = np.random.default_rng(size).integers(0, 1000, 200).astype(np.uint64)
    assert repeats.sliding_min(values, size).tolist() == [values[i : i + size].min() for i in range(201 - size)]


def test_whole_table(spark, odd_dir, odd_texts):
    want = {k: (n, m, hashlib.sha256(w.encode()).hexdigest()) for k, n, m, w in plain(list(odd_texts.items()))}
    got = {r.doc_id: tuple(r)[1:] for r in repeats.cut_documents(spark, odd_dir).collect()}
    assert got == want
    assert sum(m > 0 for _, m, _ in want.values()) > 50


def test_edges_null_keys_copies_and_names(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(13)) for x in "abc")
    rows = [
        (1, f"{a} {b}"), (2, f"x {a}\n\ny {b[4:]}"), (3, f"{c}\t{a[3:]}  end "), (4, c), (4, f"new {c}"), (None, a), (None, c), (5, None), (6, ""),
        (7, f"{a} {a}"), (0, a[3:] + " tail"), *[(i, f"{b} {c} é") for i in range(100, 160)],
    ]
    docs = spark.createDataFrame([(k, t, "keep", i) for i, (k, t) in enumerate(rows)], "name long, text string, prints string, cut int").repartition(5)
    found = sorted(repeats.cut_repeats(docs, "name").collect(), key=lambda r: r.cut)
    for r, (key, n, gone, words) in zip(found, plain(rows), strict=True):
        assert (r.name, r.cut_.n_words, r.cut_.n_removed, " ".join(WORD.findall(r.text or ""))) == (key, n, gone, words)
        assert r.prints == "keep" and (r.text is None) == (rows[r.cut][1] is None)
    assert found[1].text == "x y " + b[4:]
    assert repeats.cut_repeats(docs.limit(0), "name").count() == 0
