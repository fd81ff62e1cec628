"""Token ids of many texts at once.

A tokenizer that drops white space encodes every word by itself, so each
distinct word is given to it once and the ids of a text are put together from
those of its words.  If it also parts letters from a comma or stop behind them,
or ignores case, words that differ in these alone count as one.  Other
tokenizers get the whole texts.  Either way the ids
are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from crimescope.llm.words import Texts

WORD_VOCABULARY = "word_bpe_49k.json"
#: Strings whose ids a task keeps before it starts afresh.
MEMO_STRINGS = 3 << 19
#: Strings given to a tokenizer at once, which bounds the memory for its answers.
ENCODED_AT_ONCE = 1 << 12
#: Words put into one text for a tokenizer that encodes each by itself.
WORDS_IN_LINE = 100

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(ascii_letters.encode())] = _MARK[list(b",.")] = True


def vocabulary_path(name: str = WORD_VOCABULARY, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i] : starts[i] + sizes[i]]``, one after another."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def from_binary(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids stored in a binary column without nulls, as one array, and the number in each row."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    ids = np.frombuffer(raw, kind) if raw is not None and raw.size else np.zeros(0, kind)
    return ids[offsets[0] // kind.itemsize : offsets[-1] // kind.itemsize], np.diff(offsets).astype(np.int64) // kind.itemsize


class Grown:
    """An array that grows at its end, with room to spare so that it is rarely copied."""

    def __init__(self, kind: type):
        self.room, self.size = np.zeros(1 << 10, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.zeros(max(end, 2 * self.size) - self.size, self.room.dtype)])
        self.room[self.size : end] = values
        self.size = end


class Memo:
    """The ids of strings seen before, found by fingerprint.

    Fingerprints lie in several indexes.  New ones get an index of their own, which
    takes up the ones before it that are no larger, so each is indexed few times."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.indexes: list[tuple[int, pd.Index]] = []
        self.sizes, self.starts, self.flat = Grown(np.int32), Grown(np.int64), Grown(np.uint32)

    def _places(self, prints: np.ndarray) -> np.ndarray:
        """Where the ids of each fingerprint are listed, -1 if nowhere."""
        places, open_ = np.full(len(prints), -1), np.arange(len(prints))
        for start, index in self.indexes:
            found = index.get_indexer(prints[open_])
            places[open_] = np.where(found < 0, -1, found + start)
            open_ = open_[found < 0]
        return places

    def _learn(self, prints: np.ndarray, strings: list[str]) -> None:
        start, index = self.sizes.size, pd.Index(prints)
        for i in range(0, len(strings), ENCODED_AT_ONCE):
            ids, sizes = self.encode(strings[i : i + ENCODED_AT_ONCE])
            self.starts.extend(self.flat.size + np.cumsum(sizes) - sizes)
            self.sizes.extend(sizes)
            self.flat.extend(ids)
        while self.indexes and len(self.indexes[-1][1]) <= len(index):
            start, before = self.indexes.pop()
            index = before.append(index)
        self.indexes.append((start, index))

    def look_up(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the byte ranges starts..ends of ``texts``, one after another, and their number in each."""
        codes, prints = pd.factorize(texts.fingerprints(starts, ends))
        if self.sizes.size > MEMO_STRINGS:
            self._forget()
        places = self._places(prints)
        new = np.flatnonzero(places < 0)
        if len(new):
            # Codes count up in the order of first occurrence.
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[new]
            raw = texts.data.tobytes()
            places[new] = self.sizes.size + np.arange(len(new))
            self._learn(prints[new], [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
        places = places[codes]
        sizes = self.sizes.room[places]
        return gather(self.flat.room, self.starts.room[places], sizes), sizes


class Encoder:
    """Encodes Arrow columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.by_word = self._ids(["a b", " \t\r\n"]) == [sum(self._ids(["a", "b"]), []), []]
        single = dict(zip([*ascii_letters, ",", "."], self._ids([*ascii_letters, ",", "."]), strict=True))
        pairs = [a + b for a in ascii_letters for b in ",."]
        self.parts_marks = self._ids(pairs) == [single[a] + single[b] for a, b in pairs]
        self.ignores_case = all(single[a] == single[a.lower()] for a in ascii_letters)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = Memo(self._word_ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and their number in each.

        Words are encoded a hundred at a time, as one text, which takes half the time."""
        lines = [words[i : i + WORDS_IN_LINE] for i in range(0, len(words), WORDS_IN_LINE)]
        found = self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
        sizes = np.fromiter((len(e) for e in found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32, int(sizes.sum()))
        places = np.fromiter((start for e in found for start, _ in e.offsets), np.int64, len(ids))
        # A line's ids are counted from its first character on, a word's from the blank before it.
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        places += np.repeat(np.concatenate([[0], ends])[: len(words) : WORDS_IN_LINE], sizes)
        return ids, np.bincount(np.searchsorted(ends, places, "right"), minlength=len(words))

    @staticmethod
    def _cut_marks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with a comma or stop behind a last letter as a string of its own, and each text's first string."""
        last = texts.ends - 1
        cut = _MARK[texts.data[last]] & _LETTER[texts.data[np.maximum(last - 1, 0)]] & (last > texts.starts)
        after = np.concatenate([[0], np.cumsum(1 + cut)])
        starts, ends = np.repeat(texts.starts, 1 + cut), np.repeat(texts.ends, 1 + cut)
        marks = after[1:][cut] - 1
        starts[marks] = ends[marks - 1] = last[cut]
        return starts, ends, after[texts.first]

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the bounds of the texts in them."""
        if self.by_word:
            texts = Texts(column)
            if self.ignores_case:
                # Special tokens are told apart by case.
                raw = texts.data.tobytes().lower()
                texts.ignore_case(not any(token in raw for token in self.special))
            starts, ends, first = self._cut_marks(texts) if self.parts_marks else (texts.starts, texts.ends, texts.first)
            ids, sizes = self.memo.look_up(texts, starts, ends)
            counts = np.diff(np.concatenate([[0], np.cumsum(sizes)])[first])
        else:
            found = self._ids([t or "" for t in column.to_pylist()])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
        bounds = np.concatenate([[0], np.cumsum(counts + 1)])
        ended = np.full(bounds[-1], end, np.uint32)
        ended[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        return ended, bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, made once in each Python process."""
    # A task has one core; threads of its own would wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
