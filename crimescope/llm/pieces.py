"""SentencePiece models: texts to pieces and back.

The ids are those of the library.  An Aho-Corasick automaton over all pieces
reads a text once; at each position its output links give every piece that ends
there, longest first.  What is taken depends on the kind of model:

* BPE models join neighbours, the best score first.  Just one piece at a position
  stays apart from the piece before it under these merges, and it is the last one
  of the text up to there.
* Unigram models take the pieces with the largest sum of scores, so each piece may
  improve the best score of a cut at that position.

Characters that no piece covers are written as their UTF-8 bytes.

No piece of the usual models goes on after a blank, so the texts are cut before
blanks first and each distinct string is segmented once per task.  Null and
empty texts have no pieces.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crimescope.llm.tokens import Memo, gather, vocabulary_path
from crimescope.llm.words import Texts, blocks

PIECE_MODEL = "piece_bpe_32k.model"
#: How models write a blank, and how much worse than any piece an unknown character is.
BLANK, UNKNOWN_PENALTY = "▁", 10.0
#: Pairs of pieces whose merges a task keeps in mind.
PAIRS = 1 << 17
_CHARACTER = (-1, "", "")


class Merges:
    """The merges of a BPE model, from the scores of its pieces."""

    def __init__(self, scores: dict[str, float]):
        places = {score: 2 * i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in scores.items()}
        #: When each piece is made, and of which two; pieces that no merges lead to are left out.
        self.made = {piece: (self.ranks[piece], *halves) for piece in scores if len(piece) > 1 and (halves := self._halves(piece))}
        self.apart = lru_cache(PAIRS)(self._apart)

    def _halves(self, piece: str) -> list[str] | None:
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
            first = min(ranks)
            if first == math.inf:
                return None
            i = ranks.index(first)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are.

        Their own merges are undone, the last one first; none across them may come
        before the one undone.  Of equal merges the left one comes first."""
        ranks, made, limit = self.ranks, self.made, math.inf
        while ranks.get(left + right, math.inf) >= limit:
            a, b = made.get(left, _CHARACTER), made.get(right, _CHARACTER)
            if a[0] > b[0]:
                limit, left = a[0], a[2]
            elif b[0] >= 0:
                limit, right = b[0] + 1, b[1]
            else:
                return True
        return False


class Pieces:
    """The pieces of one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.normalize, self.unknown_id = model.normalize, model.unk_id()
        self.prefixed = model.normalize("a").startswith(BLANK)
        self.automaton, self.bytes, written, scores, ids, self.cuts = ahocorasick.Automaton(), {}, [], {}, {}, True
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace(BLANK, " ")
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                written.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                written.append(b"")
            else:
                written.append(piece.encode())
                scores[piece], ids[piece] = model.get_score(i), i
                self.cuts &= " " not in piece.lstrip(" ")
        self.unknown_score = min([0.0, *scores.values()]) - UNKNOWN_PENALTY
        trainer = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
        self.merges = Merges(scores) if trainer.model_type == trainer.BPE else None
        for piece, score in scores.items():
            if not self.merges or len(piece) == 1 or piece in self.merges.made:
                self.automaton.add_word(piece, (len(piece), score, ids[piece], piece))
        self.automaton.make_automaton()
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.sizes = np.fromiter(map(len, written), np.int64, len(written))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.memo = Memo(self._segments)

    def _by_merges(self, text: str) -> list[tuple[int, int]]:
        """For each position, where the last piece before it starts, and its id or -1."""
        before, steps, apart = [""], [(0, -1)], self.merges.apart
        for last, (size, _, piece, own) in self.automaton.iter(text):
            while len(steps) <= last:
                before.append(text[len(steps) - 1])
                steps.append((len(steps) - 1, -1))
            start = last + 1 - size
            if len(steps) == last + 1 and (not start or apart(before[start], own)):
                before.append(own)
                steps.append((start, piece))
        return steps

    def _by_score(self, text: str) -> list[tuple[int, int]]:
        """The same for the pieces with the largest sum of scores."""
        scores, steps = [0.0], [(0, -1)]
        unknown = self.unknown_score
        for last, (size, score, piece, _) in self.automaton.iter(text):
            while len(scores) < last + 2:
                steps.append((len(scores) - 1, -1))
                scores.append(scores[-1] + unknown)
            total = scores[last + 1 - size] + score
            if total > scores[last + 1]:
                scores[last + 1], steps[last + 1] = total, (last + 1 - size, piece)
        return steps

    def segment(self, text: str) -> list[int]:
        """The pieces of a normalised text."""
        steps = self._by_merges(text) if self.merges else self._by_score(text)
        while len(steps) < len(text) + 1:
            steps.append((len(steps) - 1, -1))
        at, found = len(text), []
        while at:
            start, piece = steps[at]
            if piece >= 0:
                found.append(piece)
            else:
                found += [self.bytes.get(b, self.unknown_id) for b in reversed(text[start:at].encode())] if self.bytes else [self.unknown_id]
            at = start
        return found[::-1]

    def _segments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts, one after another, and their number in each."""
        found = [self.segment(t) for t in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, and the bounds of the texts in them."""
        texts = Texts(pa.array([self.normalize(t).replace(BLANK, " ") if t else "" for t in column.to_pylist()], pa.large_string()))
        heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        begins = np.zeros(len(texts.data), bool)
        if self.cuts:
            blank = texts.data == ord(" ")
            begins[1:] = blank[1:] & ~blank[:-1]
        begins[heads] = True
        starts = np.flatnonzero(begins)
        ids, sizes = self.memo.look_up(texts, starts, np.append(starts[1:], len(texts.data))[: len(starts)])
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, texts.bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts that the pieces spell; bytes that aren't UTF-8 become replacement characters."""
        raw = gather(self.written, self.starts[ids], self.sizes[ids]).tobytes()
        places = np.concatenate([[0], np.cumsum(self.sizes[ids])])[bounds].tolist()
        texts = [raw[a:b].decode(errors="replace") for a, b in zip(places[:-1], places[1:], strict=True)]
        return [t.removeprefix(" ") for t in texts] if self.prefixed else texts


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """The pieces of a model file, read once in each Python process."""
    return Pieces(path)


def encode(docs: DataFrame, text: str = "text", into: str = "pieces", check: str | None = None, model: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of a text column and, if named, a column ``check``
    that tells whether these ids spell the text again."""
    path, names = model or vocabulary_path(PIECE_MODEL), [*docs.columns, into, *([check] if check else [])]
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pieces_of(path)
        for batch in batches:
            for start, stop in blocks(batch.column(place)):
                part = batch.slice(start, stop - start)
                ids, bounds = found.encode(part.column(place))
                made = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))]
                if check:
                    made.append(pa.array([a == (b or "") for a, b in zip(found.decode(ids, bounds), part.column(place).to_pylist(), strict=True)], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names)

    added = [StructField(into, ArrayType(IntegerType())), *([StructField(check, BooleanType())] if check else [])]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def decode(docs: DataFrame, pieces: str = "pieces", into: str = "decoded", model: str | None = None) -> DataFrame:
    """``docs`` with the texts that a column of piece ids spells; null ids count as none."""
    path, names, place = model or vocabulary_path(PIECE_MODEL), [*docs.columns, into], docs.columns.index(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                sizes = part.column(place).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ids = part.column(place).flatten().to_numpy(zero_copy_only=False)
                texts = pieces_of(path).decode(ids, np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(into, StringType())]))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether they spell its text again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode(docs, check="round_trip").select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")
