"""Packing of tokenised documents into training windows.

Documents longer than a window are first cut into full windows.  What is left
of each document is packed best-fit decreasing: longest first, each piece goes
to the open window with the least room that still holds it, found in a segment
tree over the windows' remaining room.

Every task packs the documents that it reads, ``BLOCK_TOKENS`` at a time, so
nothing is shuffled and memory is bounded whatever the input; thousands of
windows are packed together, which leaves little padding.  A null text is a
document that holds the end id alone; an empty table gives no windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from crimescope.llm.tokens import encoder, vocabulary_path
from crimescope.llm.words import blocks

WINDOW = 2048
END_ID = 1
PAD_ID = 0
BLOCK_TOKENS = 1 << 21


class Room:
    """Open windows by remaining room: a segment tree over 0..window that counts the windows below each node."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``size``, removed, and its room."""
        node, count = size + self.leaves, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not count[node]:
                    node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For pieces of at most ``window`` tokens: the window and the offset of each, and the number of windows."""
    where, offset, opened = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    room = Room(window)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = room.take(size)
        if found is None:
            found, opened = (opened, window), opened + 1
        where[piece], offset[piece] = found[0], window - found[1]
        if found[1] > size:
            room.put(found[0], found[1] - size)
    return where, offset, opened


def pack_ids(ids: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Windows of padded ids (one per row) and the pieces in them, by window and offset."""
    sizes = np.diff(bounds)
    cuts = -(-sizes // window)
    doc = np.repeat(np.arange(len(sizes)), cuts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * window
    length = np.minimum(window, sizes[doc] - start)
    where, offset, count = best_fit(length, window)
    order = np.lexsort((offset, where))
    doc, start, length, where, offset = (x[order] for x in (doc, start, length, where, offset))
    windows = np.full((count, window), PAD_ID, "<u4")
    shift = where * window + offset - (np.cumsum(length) - length)
    source = bounds[doc] + start - (np.cumsum(length) - length)
    steps = np.arange(int(length.sum()))
    windows.ravel()[np.repeat(shift, length) + steps] = ids[np.repeat(source, length) + steps]
    return windows, {"doc": doc, "start": start, "length": length, "offset": offset, "window": where}


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, end: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """Packed windows of ``docs``: ``sequence_id``, ``ids`` (the window's token ids as
    little-endian 32-bit integers, padded) and ``pieces``, an array with the document's
    key, where the piece starts in it, its length, its offset here and the document's size."""
    path = vocabulary or vocabulary_path()
    piece = [docs.select(F.col(f"`{key}`").alias("key")).schema[0], *(StructField(n, LongType()) for n in ("start", "length", "offset", "doc_tokens"))]
    schema = StructType([StructField("sequence_id", LongType()), StructField("ids", BinaryType()), StructField("pieces", ArrayType(StructType(piece)))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The ids of a task's windows follow its partition number, so a repeated task gives the same ones.
        following = TaskContext.get().partitionId() << 40
        encode, waiting, tokens = encoder(path).encode, [], 0

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal following, waiting, tokens
            keys = pa.concat_arrays([k for k, _, _ in waiting])
            sizes = np.concatenate([np.diff(b) for _, _, b in waiting])
            ids = np.concatenate([i for _, i, _ in waiting])
            waiting, tokens = [], 0
            windows, found = pack_ids(ids, np.concatenate([[0], np.cumsum(sizes)]), window)
            ends = np.searchsorted(found["window"], np.arange(len(windows) + 1))
            values = [keys.take(pa.array(found["doc"])), *(pa.array(found[n]) for n in ("start", "length", "offset")), pa.array(sizes[found["doc"]])]
            pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, ["key", "start", "length", "offset", "doc_tokens"]))
            raw = pa.Array.from_buffers(pa.binary(), len(windows), [None, pa.py_buffer((np.arange(len(windows) + 1) * window * 4).astype(np.int32)), pa.py_buffer(windows)])
            batch = pa.RecordBatch.from_arrays([pa.array(following + np.arange(len(windows))), raw, pieces], schema.names)
            following += len(windows)
            for row in range(0, len(windows), 512):
                yield batch.slice(row, 512)

        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                ids, bounds = encode(part.column(1), end)
                waiting.append((part.column(0), ids, bounds))
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield from emit()
        if waiting:
            yield from emit()

    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(packed, schema)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids as packed."""
    windows = pack(spark.read.parquet(f"{folder}/documents.parquet"))

    def row(piece):
        ids = F.substring("ids", (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int"))
        return F.struct(
            piece["key"].alias("doc_id"),
            piece["start"].alias("start"),
            piece["length"].alias("length"),
            F.crc32(ids).alias("ids_crc32"),
            piece["doc_tokens"].alias("doc_tokens"),
            F.col("sequence_id"),
            piece["offset"].alias("offset"),
        )

    return windows.select(F.inline(F.transform("pieces", row)))
