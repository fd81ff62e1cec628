"""Near copies by word shingles.

Two documents are linked if the Jaccard similarity of their sets of shingles
(runs of ``words`` words) reaches a threshold; linked documents, directly or
through others, form a group.

1. Documents with equal sets are near copies for certain; one stands for all.
2. Every set gets a signature of ``COORDINATES`` minima, and is posted under each
   pair of coordinate and value.  Sets as similar as asked for agree in at least
   ``least_matches`` coordinates.  So sets with fewer values that others have are
   skipped, and of the rest only a prefix of the rarest values is merged: any two
   candidates must meet there.  Sets that meet, directly or through others, are
   a family.
3. Within a family, pairs whose signatures agree in enough coordinates are
   confirmed on their full sets, unless they are connected already.

Large families are compared in blocks of bounded length, so memory is bounded
but for single texts, and only links
that connect something new are kept, fewer than there are documents.  Texts
without words have no shingles and no links; a shorter text is one shingle.
Rows with the same key are one document.  Rows without a key can only be copies.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.files import settle
from crimescope.llm.frames import free_name
from crimescope.operators.graphs import components
from crimescope.llm.words import Texts, blocks, mix
from crimescope.session import new_work_dir

WORDS, SIMILARITY = 3, 0.85
COORDINATES = 64
#: Texts of a family in a block, and their bytes, on average.
FAMILY_BLOCK, FAMILY_BYTES = 1024, 8 << 20

_FACTORS = np.random.default_rng(64).integers(0, 1 << 63, (2, COORDINATES), np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: float) -> int:
    """Coordinates in which sets of this similarity agree, but for one pair in a million: five deviations below the mean."""
    return max(1, math.floor(COORDINATES * similarity - 5 * math.sqrt(COORDINATES * similarity * (1 - similarity))))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the distinct shingles of each text, sorted, and the bounds of the texts in them."""
    texts = Texts(column, lower=True)
    prints = texts.word_prints()
    found, owners = [], []
    for size in range(1, words + 1):
        at, runs = texts.windows(prints, size)
        owner = texts.text_of_word()[at]
        if size < words:  # only texts of exactly so many words
            chosen = texts.counts[owner] == size
            runs, owner = mix(runs[chosen] + np.uint64(size)), owner[chosen]
        found.append(runs)
        owners.append(owner)
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    fresh = np.append(True, (found[1:] != found[:-1]) | (owners[1:] != owners[:-1]))[: len(found)]
    return found[fresh], np.searchsorted(owners[fresh], np.arange(len(texts) + 1))


def sets_in_parts(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``shingle_sets``, with the words of about a megabyte in memory at a time."""
    sets, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for start, stop in blocks(column):
        found, bounds = shingle_sets(column.slice(start, stop - start), words)
        sets.append(found)
        sizes.append(np.diff(bounds))
    return np.concatenate(sets), np.cumsum(np.concatenate(sizes))


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set that isn't empty, the minimum of its fingerprints under every coordinate's order."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    made = np.empty((len(starts), COORDINATES), np.uint64)
    for i in range(COORDINATES if len(starts) else 0):
        made[:, i] = np.minimum.reduceat((sets ^ _FACTORS[0, i]) * _FACTORS[1, i], starts)
    return made


def describe(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key``, ``n_shingles``, ``n_bytes`` of the text, two fingerprints ``s1`` and ``s2`` of the whole set, and ``values``, its posting places."""
    coordinate = mix(np.arange(COORDINATES, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                sets, bounds = shingle_sets(part.column(1), words)
                filled = np.diff(bounds) > 0
                whole = np.zeros((2, len(part)), np.uint64)
                if filled.any():
                    for i in range(2):
                        whole[i, filled] = np.add.reduceat(mix(sets + np.uint64(i)), bounds[:-1][filled])
                places = mix(signatures(sets, bounds) ^ coordinate).view(np.int64).ravel()
                ends = np.concatenate([[0], np.cumsum(filled * COORDINATES)]).astype(np.int32)
                columns = [part.column(0), pa.array(np.diff(bounds)), pc.binary_length(part.column(1)).cast(pa.int64()), *(pa.array(w.view(np.int64)) for w in whole), pa.ListArray.from_arrays(pa.array(ends), pa.array(places))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "n_bytes", "s1", "s2", "values"])

    rows = docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`").cast("string"))
    return rows.mapInArrow(run, "key long, n_shingles long, n_bytes long, s1 long, s2 long, values array<long>")


def meet(sets: DataFrame, matches: int) -> DataFrame:
    """Links (``node``, ``hub``) that lead each set to all that may agree with it in ``matches`` coordinates."""
    posted = sets.select("key", F.explode("values").alias("value"))
    shared = posted.join(posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "value")
    lists = shared.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("rarest")).where(F.size("rarest") >= matches)
    prefix = lists.select("key", F.explode(F.slice("rarest", F.lit(1), F.size("rarest") - matches + 1)).alias("place")).select("key", "place.value")
    hubs = prefix.groupBy("value").agg(F.min("key").alias("hub"))
    return prefix.join(hubs, "value").where("key != hub").select(F.col("key").alias("node"), "hub").distinct()


def confirm(keys: np.ndarray, column: pa.Array, side: np.ndarray, words: int, similarity: float) -> list[tuple[int, int]]:
    """Links that connect the texts of one block, or of two if ``side`` has both values: a tree for each group."""
    sets, bounds = sets_in_parts(column, words)
    # A key that is in a family can also have a text without words.
    filled = np.diff(bounds) > 0
    keys, side, bounds = keys[filled], side[filled], np.append(bounds[:-1][filled], bounds[-1])
    marks, sizes, matches = signatures(sets, bounds), np.diff(bounds), least_matches(similarity)
    root, links = np.arange(len(keys)), []
    for i in range(len(keys) - 1):
        later = np.arange(i + 1, len(keys))
        later = later[(root[later] != root[i]) & ((side[later] != side[i]) | (side[0] == side[-1]))]
        agree = (marks[later] == marks[i]).sum(axis=1)
        order = np.argsort(-agree, kind="stable")
        own = sets[bounds[i] : bounds[i + 1]]
        for j in later[order[: np.count_nonzero(agree >= matches)]].tolist():
            if root[j] != root[i]:
                other = sets[bounds[j] : bounds[j + 1]]
                both = np.count_nonzero(own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other)
                if both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9:
                    links.append((int(keys[i]), int(keys[j])))
                    root[root == root[j]] = root[i]
    return links


def link(docs: DataFrame, sets: DataFrame, families: DataFrame, words: int, similarity: float) -> DataFrame:
    """Confirmed links between the sets of each family; ``docs`` has the columns ``key`` and ``text``, ``sets`` ``key`` and ``n_bytes``."""
    members = families.union(families.select("root", "root").distinct())
    n_blocks = F.ceil(F.greatest(F.count("*") / FAMILY_BLOCK, F.sum("n_bytes") / FAMILY_BYTES, F.lit(1.0))).cast("int")
    sizes = sets.select("key", "n_bytes").join(members.hint("merge"), F.col("key") == F.col("node")).groupBy("root").agg(n_blocks.alias("n_blocks"))
    members = members.join(sizes, "root")
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    # Members grow with the corpus, so they are dealt out with the texts at every size rather than copied to all tasks.
    rows = docs.join(members.hint("merge"), F.col("key") == F.col("node"))
    # Every two blocks of a family meet once, and each block meets itself.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    rows = rows.select("key", "text", "root", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("own", "ascending"), ("key", "ascending")]).combine_chunks()
        found = confirm(table["key"].to_numpy(), table["text"].combine_chunks(), table["own"].to_numpy(), words, similarity)
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(2)], ["node", "hub"])

    return rows.groupBy("root", "a", "b").applyInArrow(run, "node long, hub long")


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component``, the smallest key in its group."""
    folder = new_work_dir(docs.sparkSession, "near-copies")
    sets = settle(describe(docs, key, text, words), f"{folder}/sets")
    same = ["s1", "s2", "n_shingles"]
    filled = sets.where("n_shingles > 0")
    firsts = filled.groupBy(*same).agg(F.min("key").alias("first"), F.first("values").alias("values"))
    heads = firsts.where("first is not null").select(F.col("first").alias("key"), "values")
    families = components(meet(heads, least_matches(similarity)), f"{folder}/families")
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    # A key with several texts connects the groups of all of them.
    copies = filled.join(firsts.select(*same, "first"), same).where("key != first").select(F.col("key").alias("node"), F.col("first").alias("hub"))
    links = link(texts, sets, families, words, similarity).union(copies)
    groups = components(links, f"{folder}/groups")
    named = filled.where("key is null").join(firsts.select(*same, "first"), same).select("key", "n_shingles", F.col("first").alias("node"))
    rows = sets.where("key is not null or n_shingles = 0").select("key", "n_shingles", F.col("key").alias("node")).union(named)
    return rows.join(groups, "node", "left").select("key", "n_shingles", F.coalesce("root", "node").alias("component"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest key stays."""
    groups = group(docs, key, text, words, similarity)
    gone = groups.where("component != key").select(F.col("key").alias(free_name(docs, "gone"))).distinct()
    return docs.join(gone, F.col(f"`{key}`") == F.col(gone.columns[0]), "left_anti")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.col("key").eqNullSafe(F.col("component")).alias("kept")
    return group(docs).select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept)
