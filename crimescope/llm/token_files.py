"""Token ids in compact binary files.

Ids are replaced by their rank in the corpus, most frequent first, and written
with one to four bytes each.  The byte counts are kept apart from the bytes:
a control byte holds those of four ids, two bits each, so that a block is
decoded by looking up its control bytes in a table and spreading the data
bytes accordingly, without a loop over ids.

A file holds whole documents in ascending key order::

    block*   control bytes, data bytes
    ranks    the id of every rank, 32-bit little-endian
    index    Arrow stream with the columns key and n_tokens
    footer   JSON with the sizes of all sections, then its own length (8 bytes)

Documents with a null key come first; null and empty texts hold the end id
alone; an empty table gives no files.
"""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from crimescope.llm.files import locate, new_file, settle
from crimescope.llm.tokens import encoder, from_binary, vocabulary_path
from crimescope.llm.words import blocks
from crimescope.session import new_work_dir

END_ID = 2
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 26

#: Bytes of each of the four values that a control byte describes.
SIZES = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)
FILES = StructType([StructField("file", StringType()), *(StructField(n, LongType()) for n in ("task", "place", "n_docs", "n_tokens"))])


def compress(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit values."""
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        codes[: len(values)] += values >= limit
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= codes[: len(values), None]
    return control.tobytes(), values.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def expand(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``compress`` stored."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    values = np.zeros((count, 4), np.uint8)
    values[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return values.view("<u4").reshape(-1)


def tokenise(docs: DataFrame, key: str, text: str, end: int, vocabulary: str) -> DataFrame:
    """``key`` and ``ids``, the document's token ids as little-endian integers of 16 bits
    if the vocabulary has no more ids than these can hold, else of 32."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = encoder(vocabulary).encode, id_type(vocabulary)
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                ids, bounds = encode(part.column(1), end)
                offsets = pa.py_buffer((bounds * kind.itemsize).astype(np.int32))
                raw = pa.Array.from_buffers(pa.binary(), len(part), [None, offsets, pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays([part.column(0), raw], ["key", "ids"])

    return rows.mapInArrow(encoded, StructType([rows.schema["key"], StructField("ids", BinaryType())]))


def id_type(vocabulary: str) -> np.dtype:
    """The integer type that ``tokenise`` uses for a vocabulary."""
    return np.dtype("<u2" if encoder(vocabulary).vocabulary <= 1 << 16 else "<u4")


def count_ids(tokens: DataFrame, vocabulary: str) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary, whatever the corpus."""
    kind = id_type(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(encoder(vocabulary).vocabulary, np.int64)
        for batch in batches:
            for start, stop in blocks(batch.column(0)):
                ids, _ = from_binary(batch.column(0).slice(start, stop - start), kind)
                total += np.bincount(ids, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(encoder(vocabulary).vocabulary, np.int64)
    counts[found["id"]] = found["n"]
    return counts


class Writer:
    """Writes one file, block by block."""

    def __init__(self, uri: str, ids_by_rank: np.ndarray):
        fs, path = locate(uri)
        self.uri, self.out, self.by_rank = uri, fs.open_output_stream(path), ids_by_rank
        self.blocks, self.keys, self.sizes, self.tokens = [], [], [], 0

    def add(self, keys: pa.Array, sizes: np.ndarray, ranks: np.ndarray) -> None:
        control, data = compress(ranks)
        self.out.write(control)
        self.out.write(data)
        self.blocks.append([len(keys), len(ranks), len(control), len(data)])
        self.keys.append(keys)
        self.sizes.append(sizes)
        self.tokens += len(ranks)

    def close(self) -> tuple[str, int, int]:
        """The file, its documents and its ids."""
        index = pa.BufferOutputStream()
        table = pa.table({"key": pa.chunked_array(self.keys), "n_tokens": np.concatenate(self.sizes)})
        with pa.ipc.new_stream(index, table.schema) as stream:
            stream.write_table(table)
        index, ranks = index.getvalue(), self.by_rank.astype("<u4").tobytes()
        footer = json.dumps({"blocks": self.blocks, "ranks": len(ranks), "index": index.size}).encode()
        for part in (ranks, index, footer, len(footer).to_bytes(8, "little")):
            self.out.write(part)
        self.out.close()
        return self.uri, len(table), self.tokens


def read_file(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The keys, token ids and bounds of the documents of each block."""
    fs, path = locate(uri)
    with fs.open_input_file(path) as f:
        end = f.size() - 8
        size = int.from_bytes(f.read_at(8, end), "little")
        footer = json.loads(f.read_at(size, end - size))
        at = end - size - footer["index"]
        index = pa.ipc.open_stream(f.read_at(footer["index"], at)).read_all().combine_chunks()
        by_rank = np.frombuffer(f.read_at(footer["ranks"], at - footer["ranks"]), "<u4")
        at = row = 0
        for docs, count, control, data in footer["blocks"]:
            ids = by_rank[expand(f.read_at(control, at), f.read_at(data, at + control), count)]
            part = index.slice(row, docs)
            yield part["key"].combine_chunks(), ids, np.concatenate([[0], np.cumsum(part["n_tokens"].to_numpy())])
            at, row = at + control + data, row + docs


def write_files(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", end: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` under ``folder``; one row per file, in the order of
    (``task``, ``place``): its URI and its numbers of documents and ids."""
    vocabulary = vocabulary or vocabulary_path()
    kind = id_type(vocabulary)
    tokens = settle(tokenise(docs, key, text, end, vocabulary), f"{folder}/tokens")
    counts = count_ids(tokens, vocabulary)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(len(counts), np.uint32)
        rank[by_rank] = np.arange(len(by_rank))
        task, place, writer, waiting, size = TaskContext.get().partitionId(), 0, None, [], 0

        def flush() -> None:
            nonlocal waiting, size
            keys, ids, sizes = zip(*waiting, strict=True)
            writer.add(pa.concat_arrays(keys), np.concatenate(sizes), rank[np.concatenate(ids)])
            waiting, size = [], 0

        def row() -> pa.RecordBatch:
            uri, n_docs, n_tokens = writer.close()
            return pa.RecordBatch.from_pylist([{"file": uri, "task": task, "place": place, "n_docs": n_docs, "n_tokens": n_tokens}])

        for batch in batches:
            for start, stop in blocks(batch.column(1), limit=BLOCK_IDS * kind.itemsize):
                writer = writer or Writer(new_file(f"{folder}/files", ".ids"), by_rank)
                part = batch.slice(start, stop - start)
                waiting.append((part.column(0), *from_binary(part.column(1), kind)))
                size += len(waiting[-1][1])
                if size >= BLOCK_IDS:
                    flush()
                if writer.tokens >= FILE_IDS:
                    yield row()
                    writer, place = None, place + 1
        if waiting:
            flush()
        if writer:
            yield row()

    # Rows with the same key are dealt and ordered by a checksum, so one key can fill many files.
    ordered = tokens.withColumn("check", F.crc32("ids")).repartitionByRange("key", "check").sortWithinPartitions("key", "check")
    return settle(ordered.select("key", "ids").mapInArrow(written, FILES), f"{folder}/list")


def read_documents(files: DataFrame, key_type: str = "long") -> DataFrame:
    """One row per stored document: ``key``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    earlier = Window.orderBy("task", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start = file["start"]
                for keys, ids, bounds in read_file(file["file"]):
                    checks = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    columns = [keys, pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(checks, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids_crc32"])
                    start += len(ids)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(tasks, "file").mapInArrow(read, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents and list the documents as the files hold them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_files(docs, new_work_dir(spark, "token-files"))
    return read_documents(files).withColumnRenamed("key", "doc_id")
