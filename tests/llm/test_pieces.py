"""Pieces against the library's own ones and a plain best-score search; all texts are made up for the tests."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from crimescope.llm import pieces
from crimescope.llm.tokens import vocabulary_path

TEXTS = ["", "Hello world", "  two  blanks ", "a\tb\nc", "naïve café 梦", "\U0001f9ff unknown ๛", "x" * 300, "word, " * 500, "don't stop"]


@pytest.fixture(scope="module")
def found():
    return pieces.pieces_of(vocabulary_path(pieces.PIECE_MODEL))


def fields(raw):
    """Number, start and end of each field of a protocol buffer message with its key."""
    at = 0

    def number():
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        start, key = at, number()
        body = at
        if key & 7 == 2:
            size = number()
            body = at
            at += size
        elif key & 7 == 0:
            number()
        else:
            at += 4 if key & 7 == 5 else 8
        yield key >> 3, start, body, at


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """The model file with its type (field 3 of field 2) set to 1: a unigram model with the same scores."""
    raw = bytearray(open(vocabulary_path(pieces.PIECE_MODEL), "rb").read())
    (trainer,) = [(body, end) for n, _, body, end in fields(bytes(raw)) if n == 2]
    (kind,) = [start for n, start, _, _ in fields(bytes(raw[trainer[0] : trainer[1]])) if n == 3]
    raw[trainer[0] + kind + 1] = 1
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(raw)
    return str(path)


def test_equals_the_library(found):
    library, draw = SentencePieceProcessor(model_file=vocabulary_path(pieces.PIECE_MODEL)), random.Random(2)
    made_up = ["".join(draw.choices("aabeinorst  \t\n.,1ü梦๛", k=draw.randrange(60))) for _ in range(2000)]
    for text in [*TEXTS, "The government's independent newspapers", *(c * n for c in " a-=" for n in range(40)), *made_up]:
        assert found.segment(found.normalize(text).replace(pieces.BLANK, " ")) == library.encode(text)


def test_known_and_new_texts_give_the_same_pieces(found):
    library = SentencePieceProcessor(model_file=vocabulary_path(pieces.PIECE_MODEL))
    for texts in [["", "one two one", "one"], ["two", None, "three one"]]:
        ids, bounds = found.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [library.encode(t or "") for t in texts]


def test_unigram_model_equals_the_library(unigram):
    library, found = SentencePieceProcessor(model_file=unigram), pieces.Pieces(unigram)
    for text in ["Hello world", "naïve café", "don't stop", "a b  c, d. The quick brown fox"]:
        assert found.segment(found.normalize(text).replace(pieces.BLANK, " ")) == library.encode(text)


def test_unigram_model_equals_plain_search(unigram):
    found = pieces.Pieces(unigram)
    scores = {w: v[1:3] for w, v in found.automaton.items()}
    for text in TEXTS:
        text = found.normalize(text).replace(pieces.BLANK, " ")[:80]
        best = [0.0] + [None] * len(text)
        for end in range(1, len(text) + 1):
            options = [best[s] + scores[text[s:end]][0] for s in range(end) if text[s:end] in scores]
            best[end] = max([*options, best[end - 1] + found.unknown_score])
        ids, total = found.segment(text), 0.0
        by_id = {i: s for s, i in scores.values()}
        unknown = sum(c not in scores for c in text)
        total = sum(by_id[i] for i in ids if i in by_id) + unknown * found.unknown_score
        assert total == pytest.approx(best[-1], rel=1e-12)


def test_round_trip_of_whole_tables(spark, odd_dir, odd_texts, found):
    rows = pieces.encode_documents(spark, odd_dir).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert r.round_trip and r.n_pieces == len(r.pieces)
    for r in rows[:50]:
        text = odd_texts[r.doc_id]
        assert r.pieces == (found.segment(found.normalize(text).replace(pieces.BLANK, " ")) if text else [])


def test_texts_come_back_beside_other_columns(spark):
    table = spark.createDataFrame([(i, t, "p") for i, t in enumerate([None, *TEXTS])], "decoded_ long, body string, text string")
    rows = pieces.decode(pieces.encode(table, "body", "ids"), "ids", "back").collect()
    assert [r.back for r in sorted(rows)] == ["", *TEXTS]
    assert pieces.decode(pieces.encode(table.limit(0), "body")).count() == 0
