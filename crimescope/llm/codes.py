"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry near it.

Components become whole numbers and vectors are cut into ``PARTS`` parts.  Each
part has a codebook of ``ENTRIES`` entries, refined in ``ROUNDS`` rounds: every
part goes to its nearest entry, and the entry moves to the mean of its parts.

Most distances are never computed.  Each part's distances to a few fixed pivots
are computed once and stored.  In a round only the entries' distances to the
pivots are new; the difference of two distances to a pivot is a lower bound for
the distance of part and entry.  A part's entries are tried in the order of
these bounds, exactly and in whole numbers, until no bound is below the best.

Vectors that are null, empty, of another length than most, or that hold null or
non-finite components get no code.  Components may be up to 65,536 in size;
larger ones raise an error.  An empty table gives an empty result.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.files import settle
from crimescope.session import new_work_dir

PARTS, ENTRIES, ROUNDS, PIVOTS = 4, 256, 4, 8
SCALE, LARGEST = 1024, 1 << 26
#: Parts assigned at once, and entries that each of them tries at once.
ROWS, TRIED = 4096, 16
#: Groups with more than this share of all rows are few enough to be copied to every task.
COMMON = 0.001


def whole(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors as rows of whole numbers, rounded down."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(-1, length)


def cut(vectors: np.ndarray) -> list[np.ndarray]:
    """The parts of all vectors, by position; the first ones are longer where the length can't be divided."""
    return np.array_split(vectors, PARTS, axis=1)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each of the others."""
    return np.sqrt(np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1))


def spread_out(entries: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` entries, each as far from those before it as can be."""
    chosen, away = [0], distances(entries, entries[:1])[:, 0]
    while len(chosen) < PIVOTS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def assign(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones) and its squared distance."""
    bounds = np.zeros((len(points), len(entries)))
    for own, other in zip(to_pivots.T, distances(entries, pivots).T, strict=True):
        np.maximum(bounds, np.abs(own[:, None] - other), out=bounds)
    order = np.argsort(bounds, axis=1)
    bounds = np.take_along_axis(bounds, order, axis=1) - 1e-9 * (1 + to_pivots.max(initial=0))
    best, error = np.full(len(points), len(entries)), np.full(len(points), np.iinfo(np.int64).max)
    open_, start = np.arange(len(points)), 0
    while len(open_) and start < len(entries):
        tried = order[open_, start : start + TRIED]
        found = ((points[open_, None] - entries[tried]) ** 2).sum(axis=2)
        least = found.min(axis=1)
        first = np.where(found == least[:, None], tried, len(entries)).min(axis=1)
        closer = (least < error[open_]) | ((least == error[open_]) & (first < best[open_]))
        best[open_[closer]], error[open_[closer]] = first[closer], least[closer]
        start += TRIED
        if start < len(entries):
            open_ = open_[bounds[open_, start] <= np.sqrt(error[open_])]
    return best, error


def _assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], pivots: list[np.ndarray]) -> Iterator[tuple]:
    """Batches in short slices, each with its parts, their entries and their errors by position."""
    length, ends = sum(b.shape[1] for b in books), np.cumsum([len(p) for p in pivots])[:-1]
    for whole_batch in batches:
        for start in range(0, len(whole_batch), ROWS):
            batch = whole_batch.slice(start, ROWS)
            parts = cut(batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(-1, length))
            known = np.split(batch.column("away").flatten().to_numpy().reshape(len(batch), -1), ends, axis=1)
            found = [assign(*each) for each in zip(parts, known, books, pivots, strict=True)]
            yield batch, parts, [f[0] for f in found], [f[1] for f in found]


def _refined(rows: DataFrame, books: list[np.ndarray], pivots: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every used entry moved to the mean of its parts, rounded down."""
    size, width = len(books[0]), max(b.shape[1] for b in books)

    def summed(batches):
        sums, counts = np.zeros((len(books) * size, width), np.int64), np.zeros(len(books) * size, np.int64)
        for _, parts, entries, _ in _assigned(batches, books, pivots):
            for position, (part, entry) in enumerate(zip(parts, entries, strict=True)):
                own = slice(position * size, (position + 1) * size)
                counts[own] += np.bincount(entry, minlength=size)
                for i, column in enumerate(part.T):
                    sums[own, i] += np.bincount(entry, column, size).astype(np.int64)
        used = np.flatnonzero(counts)
        values = pa.FixedSizeListArray.from_arrays(pa.array(sums[used].reshape(-1)), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), values], ["entry", "n", "sums"])

    # One row for each entry, however many vectors there are.
    totals = rows.select("parts", "away").mapInArrow(summed, "entry long, n long, sums array<long>").groupBy("entry")
    moved = [b.copy() for b in books]
    for entry, n, *sums in totals.agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]).collect():
        book = moved[entry // size]
        book[entry % size] = np.array(sums[: book.shape[1]]) // n
    return moved


def _with_group_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with the errors summed over rows of equal ``label``, as ``label_error``."""
    totals = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    common = F.col("n") > COMMON * coded.count()
    same = F.col("label").eqNullSafe(F.col("group"))
    # Rows of common groups stay where they are; the others meet their group's sum in tasks of their own.
    frequent = F.broadcast(totals.where(common))
    return coded.join(frequent, same).unionByName(coded.join(frequent, same, "left_anti").join(totals.where(~common), same)).drop("group", "n")


def encode(rows: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """``key``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared) of each vector, and the codebooks.

    Codebooks start from the vectors with the smallest keys.  Stages are stored under ``folder``."""
    values = F.col(f"`{vector}`")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    usable = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"), values.alias("vector")).where(finite)
    most = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    kinds = f"key {usable.schema['key'].dataType.simpleString()}, label {usable.schema['label'].dataType.simpleString()}"
    if most is None:
        return rows.sparkSession.createDataFrame([], f"{kinds}, code string, error long"), []
    usable = usable.where(F.size("vector") == most.length)
    books = cut(whole(usable.orderBy("key", "vector").limit(ENTRIES).toArrow()["vector"], most.length))
    pivots = [spread_out(book) for book in books]

    def measured(batches):
        for batch in batches:
            parts = whole(batch.column("vector"), most.length)
            away = np.concatenate([distances(p, q) for p, q in zip(cut(parts), pivots, strict=True)], axis=1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.reshape(-1)), a.shape[1]) for a in (parts.astype(np.int32), away)]
            columns = [batch.column("key"), batch.column("label"), lists[0].cast(pa.list_(pa.int32())), lists[1].cast(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "parts", "away"])

    table = settle(usable.mapInArrow(measured, f"{kinds}, parts array<int>, away array<double>"), f"{folder}/parts")
    for _ in range(ROUNDS):
        books = _refined(table, books, pivots)

    def coded(batches):
        for batch, _, entries, errors in _assigned(batches, books, pivots):
            codes = [bytes(c).hex() for c in np.stack(entries, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(codes, pa.string()), pa.array(sum(errors))], ["key", "label", "code", "error"])

    return settle(table.mapInArrow(coded, f"{kinds}, code string, error long"), f"{folder}/codes"), books


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, its error, the summed error of its label, and a hash of the codebooks."""
    codes, books = encode(spark.read.parquet(f"{folder}/embeddings.parquet"), new_work_dir(spark, "codes"))
    numbers = ",".join(str(x) for book in books for x in book.reshape(-1))
    return _with_group_errors(codes).select(
        F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
