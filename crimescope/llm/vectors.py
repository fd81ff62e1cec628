"""Nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut into halves and each half is assigned to the nearest of its
``CENTROIDS`` centroids, so a pair of centroids names a cell.  A query visits
first the cells whose entries promise the largest inner products: those of its
halves with the centroids, and more where entries lie far from their centroid,
as long vectors do.  Cells are taken from a heap that grows along the two sorted
lists of centroids, until the cells seen hold ``SHARE`` of all vectors; only the
entries of these cells are scored, with the original vectors.

The centroids are fitted on a sample of at most ``SAMPLE`` vectors; every vector
is indexed.  Entries and queries are dealt into blocks of bounded size, however
many vectors share a cell.  ``SHARE`` sets recall against work: 0.5 finds over
nine in ten neighbours even among vectors without clusters; clustered ones
need far less.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components are neither entries nor queries.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

CENTROIDS = 64
SAMPLE = 20_000
SHARE = 0.5
#: Standard deviations above the mean at which the inner products of a cell are expected.
DEVIATIONS = 2.0
#: Entries that a query scores at least, or all there are.
LEAST = 1024
NEIGHBOURS = 20
QUERY_STEP = 20
ENTRY_BLOCK, QUERY_BLOCK = 1 << 15, 1 << 10


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def fit(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, starting from spread-out points."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        own = nearest(points, centroids)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.stack([np.bincount(own, column, len(centroids)) for column in points.T], axis=1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def spread(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each centroid, the standard deviation of its points in a direction."""
    own = nearest(points, centroids)
    squares = np.bincount(own, ((points - centroids[own]) ** 2).mean(axis=1), len(centroids))
    return np.sqrt(squares / np.maximum(np.bincount(own, minlength=len(centroids)), 1))


def costs(points: np.ndarray, centroids: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """For each point and centroid, the negative of the inner product that the best of its entries may reach."""
    return -(points @ centroids.T) - DEVIATIONS * np.linalg.norm(points, axis=1)[:, None] * spreads


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Cells by summed cost until they hold ``wanted`` entries, as flags.

    ``first`` and ``second`` are the costs of the centroids of the two halves;
    ``sizes[i, j]`` is the number of entries in a cell."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b, held = first[rows].tolist(), second[columns].tolist(), sizes[np.ix_(rows, columns)].tolist()
    # done[i] is how far row i has been visited; a cell joins the heap when its upper and left neighbours are done.
    done, seen, heap = [0] * (len(a) + 1), 0, [(a[0] + b[0], 0, 0)]
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        seen += held[i][j]
        done[i] = j + 1
        if i + 1 < len(a) and done[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or done[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
    flags = np.zeros(sizes.shape, bool)
    for i, end in enumerate(done[:-1]):
        flags[rows[i], columns[:end]] = True
    return flags.reshape(-1)


def best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` entries with the largest inner products, other than ``own``, and these."""
    rough = vectors @ query
    rough[ids == own] = -np.inf
    if len(rough) > count:
        edge = np.partition(rough, -count)[-count]
        chosen = np.flatnonzero(rough >= edge - 1e-9 * max(1.0, abs(edge)))
    else:
        chosen = np.arange(len(rough))
    chosen = chosen[ids[chosen] != own]
    # Summed row by row, so that equal vectors get equal scores.
    exact = (vectors[chosen] * query).sum(axis=1)
    order = np.lexsort((ids[chosen], -exact))[:count]
    return ids[chosen[order]], exact[order]


def search(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", count: int = NEIGHBOURS, share: float = SHARE) -> DataFrame:
    """For each row where ``is_query`` holds, its ``count`` nearest others that the index
    finds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id."""
    values = F.col(f"`{vector}`")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    usable = rows.select(F.col(f"`{key}`").cast("long").alias("id"), values.alias("vector"), is_query.alias("asks")).where(finite & F.col("id").isNotNull())
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    found = "query_id long, vec_id long, score double"
    if most is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == most.length)
    half = most.length // 2

    sample = matrix(usable.select("vector").sample(min(1.0, SAMPLE / most.n), 7).limit(SAMPLE).toArrow()["vector"])
    if not len(sample):  # a sample of very few rows can miss them all
        sample = matrix(usable.select("vector").limit(SAMPLE).toArrow()["vector"])
    first, second = fit(sample[:, :half], CENTROIDS), fit(sample[:, half:], CENTROIDS)
    spreads = spread(sample[:, :half], first), spread(sample[:, half:], second)

    def indexed(batches):
        for batch in batches:
            if len(batch):
                points = matrix(batch.column("vector"))
                cells = nearest(points[:, :half], first) * len(second) + nearest(points[:, half:], second)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cells, pa.int32())], ["id", "vector", "cell"])

    kind = usable.schema["vector"].dataType.simpleString()
    entries = usable.select("id", "vector").mapInArrow(indexed, f"id long, vector {kind}, cell int")
    # One number for each cell, however many vectors there are.
    sizes = np.zeros(len(first) * len(second), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():
        sizes[cell] = n
    sizes, wanted = sizes.reshape(len(first), len(second)), max(LEAST, int(share * most.n))

    def routed(batches):
        for batch in batches:
            if len(batch):
                points = matrix(batch.column("vector"))
                both = costs(points[:, :half], first, spreads[0]), costs(points[:, half:], second, spreads[1])
                cells = [np.packbits(visit(a, b, sizes, wanted)).tobytes() for a, b in zip(*both, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cells, pa.binary())], ["id", "vector", "cells"])

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = usable.where("asks").select("id", "vector").repartition(tasks).mapInArrow(routed, f"id long, vector {kind}, cells binary")

    # Every block of entries meets every block of queries in a group of bounded size.
    entry_blocks, query_blocks = -(-most.n // ENTRY_BLOCK), max(1, -(-most.asking // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> GroupedData:
        rows = df.withColumn(own, (F.monotonically_increasing_id() % blocks).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("entry_block", "query_block")

    def score(some: pa.Table, asked: pa.Table) -> pa.Table:
        ids, answers = some["id"].to_numpy(), []
        if len(ids) and len(asked):
            order = np.argsort(some["cell"].to_numpy(), kind="stable")
            ids, cells, vectors = ids[order], some["cell"].to_numpy()[order], matrix(some["vector"])[order]
            for own, query, visited in zip(asked["id"].to_pylist(), matrix(asked["vector"]), asked["cells"].to_pylist(), strict=True):
                listed = np.flatnonzero(np.unpackbits(np.frombuffer(visited, np.uint8))[cells])
                near, scores = best(ids[listed], vectors[listed], query, own, count)
                answers.append((np.full(len(near), own), near, scores))
        columns = [np.concatenate(c) for c in zip(*answers, strict=True)] if answers else [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    pairs = dealt(entries, "entry_block", entry_blocks, "query_block", query_blocks).cogroup(
        dealt(queries, "query_block", query_blocks, "entry_block", entry_blocks)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.applyInArrow(score, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % QUERY_STEP == 0)
