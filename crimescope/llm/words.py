"""Words, lines and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII blanks (space and 0x09-0x0D).
Texts arrive as Arrow string arrays; their UTF-8 bytes are scanned without
creating a Python object per word.  Strings are compared by 64-bit
fingerprints that depend on their bytes alone, so they agree between tasks.

``blocks`` cuts an Arrow column into slices of about a megabyte, which bounds
the memory of a task whatever the batch size; one text is never cut.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C1B)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** i modulo 2**64 for i up to size, kept for blocks of the usual length."""
    table = _powers.get(int(base))
    if table is None or len(table) <= size:
        table = np.full(max(size, BLOCK_BYTES) + 1, base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def blocks(*columns: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts (all columns together) hold about ``limit`` bytes at most, one row at least."""
    import pyarrow.compute as pc

    sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends = np.cumsum(sizes)
    row = 0
    while row < len(ends):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield row, stop
        row = stop


class Texts:
    """The words of one block of texts.

    ``starts`` and ``ends`` are byte offsets of all words into ``data``;
    ``first[i]`` is the index of text i's first word and ``first[-1]`` their
    number.  A null text counts as an empty one.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
        self.bounds = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        self.ignore_case(lower)
        self.is_word = ~_BLANK[self.data]
        begins, closes = self.is_word.copy(), self.is_word.copy()
        begins[1:] &= ~self.is_word[:-1]
        closes[:-1] &= ~self.is_word[1:]
        filled = np.flatnonzero(np.diff(self.bounds))
        heads, tails = self.bounds[filled], self.bounds[filled + 1] - 1
        begins[heads], closes[tails] = self.is_word[heads], self.is_word[tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.counts)

    def ignore_case(self, lower: bool) -> None:
        """Whether fingerprints take A-Z for a-z."""
        self._codes, self._sums = _LOWER_CODES if lower else _BYTE_CODES, None

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte ranges starts..ends of ``data``."""
        if self._sums is None:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self._codes[self.data] * _power_table(_BASE, len(self.data))[: len(self.data)], out=sums[1:])
            self._sums = sums
        shift = _power_table(_BASE_INVERSE, len(self.data))
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))

    def word_prints(self) -> np.ndarray:
        return self.fingerprints(self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self)), self.counts)

    def windows(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``size`` words inside one text."""
        if len(prints) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        room = np.repeat(self.first[1:], self.counts)[: len(prints) - size + 1]
        at = np.arange(len(room))
        at = at[at + size <= room]
        return at, run_prints(prints, size)[at]

    def without_words(self, gone: np.ndarray) -> pa.Array:
        """The texts without the flagged words and the blanks behind them."""
        after = np.minimum(np.append(self.starts[1:], len(self.data))[: len(self.starts)], self.bounds[self.text_of_word() + 1])
        change = np.zeros(len(self.data) + 1, np.int8)
        change[self.starts[gone]] += 1
        change[after[gone]] -= 1
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0
        offsets = np.zeros(len(self) + 1, np.int32)
        np.cumsum(self.bytes_per_text(kept), out=offsets[1:])
        return pa.Array.from_buffers(pa.string(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[kept])])

    def bytes_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of true flags in each text, with one flag per byte."""
        return _between(flags, self.bounds)

    def words_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of true flags in each text, with one flag per word."""
        return _between(flags, self.first)


def _between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def run_prints(prints: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each ``size`` neighbouring values, in order."""
    count = len(prints) - size + 1
    total = prints[:count].copy()
    for j in range(1, size):
        total *= _STEP
        total += prints[j : j + count]
    return mix(total)


def covered(at: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words that starts at one of ``at``."""
    change = np.bincount(at, minlength=total + 1) - np.bincount(at + size, minlength=total + 1)
    return np.cumsum(change[:-1]) > 0


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, and positions whose key occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = np.zeros(len(keys), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return np.flatnonzero(shared), np.sort(order[1:][same])
