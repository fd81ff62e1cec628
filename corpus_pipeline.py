"""From raw documents to packed training windows.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the
one before it kept:

1. quality: documents that fail the quality rules go;
2. near_copies: of each group of near copies one document stays;
3. repeats: passages that an earlier document has are cut from the texts;
4. packing: the texts are tokenised and packed into windows.

``run`` applies them to ``documents.parquet`` in a folder.  The result of each
stage is stored, so that a lost executor costs one stage's tasks at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm import near_copies, packing, quality, repeats
from crimescope.llm.files import settle
from crimescope.session import new_work_dir

#: Words that a passage needs to be cut as a repeat.
PASSAGE_WORDS = 50


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_copies.keep_one(docs, words=5, similarity=0.8)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that earlier ones have."""
    return repeats.cut_repeats(docs, length=PASSAGE_WORDS).select(
        *[F.char_length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    )


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Windows of token ids, and the pieces of documents in them."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("repeats", cut_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed windows of all documents in ``folder``."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), f"{work}/{name}")
    return docs
