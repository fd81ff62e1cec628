"""Token ids, token files and packing against whole-text encoding; all texts are made up for the tests."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crimescope.llm import packing, token_files
from crimescope.llm.tokens import Encoder, vocabulary_path

TEXTS = [
    None, "", " \n", "Hello, World's  end", "ΑΣ ΑΣ. ΑΣΑ", "a b　c\u0085d ́e <|endoftext|>x", "don't 'll 've 123 ４５",
    "Word, word. WORD,, Word.a a.,b ., , é, É. x, <|EndOfText|>, end.", "x" * 5000, "é É É", "\U0001f600 \x1cq\x1f ﬁ İstanbul", "word " * 3000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder = Encoder(vocabulary_path(name))
    assert encoder.by_word == name.startswith("word")
    for texts in (TEXTS[:5], TEXTS, TEXTS[::-1], [t for t in TEXTS if "<|" not in (t or "")]):  # later all words are known
        ids, bounds = encoder.encode(pa.array(texts, pa.string()), 7)
        for i, text in enumerate(texts):
            want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*want, 7]


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], list(range(0, 70000, 7))])
def test_compressed_values_come_back(values):
    values = np.array(values, np.uint32)
    assert token_files.expand(*token_files.compress(values), len(values)).tolist() == values.tolist()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_stored_documents(spark, odd_dir, odd_texts, word_ids):
    rows = sorted(token_files.store_documents(spark, odd_dir).collect())
    start = 0
    assert [r.doc_id for r in rows] == sorted(odd_texts)
    for r in rows:
        ids = [*word_ids(odd_texts[r.doc_id]), 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_token_files_with_repeated_and_null_keys(spark, tmp_path):
    rows = [("b", "x y"), (None, "x"), ("b", "x y"), ("a", None), ("b", "z")]
    docs = spark.createDataFrame([(k, t, 1, "e") for k, t in rows], "name string, body string, ids int, key string")
    files = token_files.write_files(docs, f"{tmp_path}/out", "name", "body")
    assert [r.key for r in sorted(token_files.read_documents(files, "string").collect(), key=lambda r: r.start)] == [None, "a", "b", "b", "b"]
    assert files.groupBy().sum("n_docs").first()[0] == 5
    none = token_files.write_files(docs.limit(0), f"{tmp_path}/none", "name", "body")
    assert token_files.read_documents(none, "string").count() == 0


def test_best_fit_takes_the_tightest_window():
    sizes = np.random.default_rng(1).integers(1, 65, 3000)
    where, offset, count = packing.best_fit(sizes, 64)
    rooms, expected = [], []
    for i in np.argsort(-sizes, kind="stable"):
        fitting = [r for r in rooms if r >= sizes[i]]
        room = min(fitting, default=64)
        if fitting:
            rooms.remove(room)
        expected.append(64 - room)
        rooms.append(room - sizes[i])
    assert offset[np.argsort(-sizes, kind="stable")].tolist() == expected
    assert len(rooms) == count == where.max() + 1


def test_packed_documents(spark, odd_dir, odd_texts, word_ids):
    rows = packing.pack_documents(spark, odd_dir).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
    assert by_doc.keys() == odd_texts.keys()
    total = 0
    for key, pieces in by_doc.items():
        ids, at = [*word_ids(odd_texts[key]), 1], 0
        total += len(ids)
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for pieces in by_window.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert len(by_window) <= -(-total // 2048) * 1.02 + 1


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (3, None, 2), (3, None, 2)], "key long, text string, ids int")
    windows = packing.pack(docs.coalesce(1), key="key").collect()
    assert len(windows) == 1
    assert sorted((p["length"], p["key"] or 0) for p in windows[0].pieces) == [(1, 3), (1, 3), (3, 0)]
    assert packing.pack(docs.limit(0), key="key").count() == 0
