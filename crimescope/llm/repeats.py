"""Removal of passages that earlier documents already have.

A passage is repeated if a run of ``length`` words of it also starts in a
document with a smaller key.  Repeats are found from seeds: the smallest
fingerprint of ``SEED`` neighbouring words in each run is its anchor, so equal
runs have equal anchors and a document has few of them.

1. Documents are joined on their anchors; only anchors that several documents
   have go on.
2. Around these, matches are extended both ways: every run with a shared anchor
   is compared by its own fingerprint.  Neighbouring runs that an earlier
   document has make up one maximal repeat.
3. The words of all repeats are cut from the texts.

Copies are never paired with each other: each learns only whether an earlier
document has the run, and documents of one task settle that before the shuffle.
Documents without a key lose nothing and count as nobody's earlier document;
null and empty texts have no words.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crimescope.llm.frames import free_name
from crimescope.llm.words import Texts, blocks, covered, mix, run_prints

LENGTH = 13
SEED = 5


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours, from minima of runs that double in length."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def runs(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and anchor of every run of ``length`` words."""
    words = texts.word_prints()
    at, prints = texts.windows(words, length)
    if not len(at):
        return at, prints, prints
    seeds = run_prints(words, SEED)
    return at, prints, sliding_min(seeds, length - SEED + 1)[at]


def scan(make: Callable[[Texts, np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]], earlier: bool):
    """A task that sends the (document, fingerprint) pairs of ``make`` to where they meet.

    Of documents in one block with the same fingerprint only the first is sent on;
    the others (and, unless only ``earlier`` documents count, the first as well) are
    known to share it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("key").is_valid())
            for start, stop in blocks(batch.column("text")):
                part = batch.slice(start, stop - start)
                keys = part.column("key").to_numpy(zero_copy_only=False)
                prints, docs = make(Texts(part.column("text")), keys, part)
                order = np.lexsort((docs, prints))
                prints, docs = prints[order], docs[order]
                fresh = np.append(True, prints[1:] != prints[:-1])[: len(prints)]
                changed = fresh | np.append(True, docs[1:] != docs[:-1])[: len(prints)]
                prints, docs, fresh = prints[changed], docs[changed], fresh[changed]
                # A document with the same key as the first is not a later one.
                known = ~fresh
                if not earlier:
                    known_first = fresh & np.append(~fresh[1:], False)[: len(fresh)]
                    prints, docs = np.concatenate([prints, prints[known_first]]), np.concatenate([docs, docs[known_first]])
                    known = np.concatenate([known, np.ones(int(known_first.sum()), bool)])
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(prints.view(np.int64)), pa.array(known)], ["key", "print", "known"])

    return run


def settle_shared(pairs: DataFrame, earlier: bool) -> DataFrame:
    """``key`` and ``prints``, the fingerprints that a document shares with others (with ``earlier``: with smaller keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            known = batch.column("known")
            yield batch.filter(known).select(["key", "print"])
            rest = batch.filter(pc.invert(known))
            waiting.append((rest.column("key").to_numpy(), rest.column("print").to_numpy()))
        if waiting:
            keys, prints = (np.concatenate(x) for x in zip(*waiting, strict=True))
            order = np.lexsort((keys, prints))
            keys, prints = keys[order], prints[order]
            starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
            sizes = np.diff(np.append(starts, len(prints)))
            shared = keys > np.repeat(keys[starts], sizes)
            if not earlier:
                shared = np.repeat(keys[starts + sizes - 1] > keys[starts], sizes)
            for at in range(0, len(keys), 1 << 16):
                chosen = shared[at : at + (1 << 16)]
                columns = [pa.array(x[at : at + (1 << 16)][chosen]) for x in (keys, prints)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "print"])

    # What is known already needs no meeting and is dealt out by document.
    met = pairs.repartition(F.when(F.col("known"), F.col("key")).otherwise(F.col("print")))
    return met.mapInArrow(run, "key long, print long").groupBy("key").agg(F.collect_list("print").alias("prints"))


def listed(values: np.ndarray, owners: np.ndarray, column: pa.Array) -> np.ndarray:
    """Which values are in the list that ``column`` has for their owner (a row number)."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    own = mix(np.arange(len(column), dtype=np.uint64))
    wanted = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.repeat(own, sizes)
    return np.isin(values ^ own[owners], wanted)


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, and a last column with the
    struct ``n_words``, ``n_removed``; it is named ``cut``, lengthened if ``docs`` has that name."""
    others = {c: f"other{i}" for i, c in enumerate(docs.columns) if c not in (key, text)}
    base = docs.select(
        F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"), *[F.col(f"`{c}`").alias(n) for c, n in others.items()]
    )
    texts = base.select("key", "text")
    pairs_type = "key long, print long, known boolean"

    def anchors(found: Texts, keys: np.ndarray, _: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        at, _, anchor = runs(found, length)
        owner = found.text_of_word()[at]
        first = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)]
        return anchor[first], keys[owner[first]]

    def extended(found: Texts, keys: np.ndarray, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        at, prints, anchor = runs(found, length)
        owner = found.text_of_word()[at]
        near = listed(anchor, owner, part.column("prints"))
        return prints[near], keys[owner[near]]

    seeds = settle_shared(texts.mapInArrow(scan(anchors, False), pairs_type), False)
    repeats = settle_shared(texts.join(seeds, "key", "left").mapInArrow(scan(extended, True), pairs_type), True)

    fields = [*base.schema, StructField("cut", StructType([StructField(n, LongType()) for n in ("n_words", "n_removed")]))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column("text")):
                part = batch.slice(start, stop - start)
                found = Texts(part.column("text"))
                at, runs_here = found.windows(found.word_prints(), length)
                again = listed(runs_here, found.text_of_word()[at], part.column("prints"))
                gone = covered(at[again], length, len(found.starts))
                kept = found.without_words(gone)
                sizes = pa.StructArray.from_arrays([pa.array(found.counts, pa.int64()), pa.array(found.words_per_text(gone), pa.int64())], ["n_words", "n_removed"])
                kept = pc.if_else(part.column("text").is_valid(), kept, None)
                yield pa.RecordBatch.from_arrays([part.column("key"), kept, *part.columns[2:-1], sizes], [f.name for f in fields])

    # Without other columns, this join reads the texts as dealt out for the one above.
    rows = base.join(repeats, "key", "left").mapInArrow(cut, StructType(fields))
    names = others | {key: "key", text: "text"}
    columns = [F.col(names[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    return rows.select(*columns, F.col("cut").alias(free_name(docs, "cut")))


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words it has and loses, and a checksum of the words that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut_repeats(docs).select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))
