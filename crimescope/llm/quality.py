"""Quality rules kept as a ledger of failure bits.

Every document is measured once.  Each rule is a condition on the
measurements and owns one bit; the ledger stores the measurements and the
bits of all rules that a document fails.  A policy is a named, versioned set of
rules, so applying one (or asking what each of its rules costs) is bit
arithmetic on the ledger and never reads the texts again.

Texts in any script are judged alike: rules on letters look at ASCII letters, so
they apply only to texts that mostly consist of these.

Null and empty texts measure zero everywhere.  Documents with equal ids are
judged one by one, each row for itself.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crimescope.llm.frames import free_name
from crimescope.llm.words import Texts, blocks, covered, mix, repeated

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower")
REPEAT_WINDOW = 5

#: Rule name and the condition, over the measurements, under which a document
#: fails.  A rule's bit is its place in this list, so new rules go at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "shouting": "n_upper > n_lower",
    "long_words": "word_chars > 40 * n_words",
    "mostly_capitals": "n_upper > n_lower and 2 * n_upper > word_chars",
    "long_latin_words": "word_chars > 40 * n_words and 2 * (n_upper + n_lower) > word_chars",
}
POLICIES = {
    "base-1": ("few_words", "repeated_passages"),
    "standard-1": ("few_words", "repeated_passages", "symbols", "repeated_lines", "shouting", "long_words"),
    "standard-2": ("few_words", "repeated_passages", "symbols", "repeated_lines", "mostly_capitals", "long_latin_words"),
}
STANDARD = "standard-2"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LOWER = np.zeros(256, bool)
_LOWER[ord("a") : ord("z") + 1] = True


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text of an Arrow column."""
    texts = Texts(column)
    own = mix(np.arange(len(texts), dtype=np.uint64))

    closes = np.flatnonzero(texts.data == ord("\n"))
    line_starts = np.union1d(texts.bounds[:-1], closes + 1)
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data))[: len(line_starts)]
    line_ends = line_ends - (texts.data[line_ends - 1] == ord("\n"))
    filled = np.searchsorted(texts.starts, line_ends) > np.searchsorted(texts.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(texts.bounds, line_starts, "right") - 1
    _, again = repeated(texts.fingerprints(line_starts, line_ends) ^ own[line_text])

    at, prints = texts.windows(texts.word_prints(), REPEAT_WINDOW)
    shared, _ = repeated(prints ^ own[texts.text_of_word()[at]])
    in_repeat = covered(at[shared], REPEAT_WINDOW, len(texts.starts))

    # UTF-8 continuation bytes (10xxxxxx) belong to the character before them.
    in_words = texts.is_word & ((texts.data & 0xC0) != 0x80)
    return {
        "n_words": texts.counts,
        "word_chars": texts.bytes_per_text(in_words),
        "n_symbols": texts.bytes_per_text(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(texts)),
        "n_repeat_words": texts.words_per_text(in_repeat),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
        "n_upper": texts.bytes_per_text(_UPPER[texts.data]),
        "n_lower": texts.bytes_per_text(_LOWER[texts.data]),
    }


def ledger(docs: DataFrame, text: str = "text", carry: list[str] | None = None, into: str = "quality") -> DataFrame:
    """``carry`` (all columns unless given) with a struct column ``into``: the measurements and ``failed``, the failure bits.

    ``into`` takes the place of a column that is already called so."""
    carry = [c for c in (docs.columns if carry is None else carry) if c.lower() != into.lower()]
    fields = [StructField(m, LongType()) for m in MEASURES]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(0)):
                part = batch.slice(start, stop - start)
                found = measure_texts(part.column(0))
                values = pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], list(MEASURES))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], values], [*carry, into])

    schema = StructType([docs.schema[c] for c in carry] + [StructField(into, StructType(fields))])
    rows = docs.select(F.col(text).alias(free_name(docs, "scanned")), *[F.col(f"`{c}`") for c in carry]).mapInArrow(measured, schema)
    bits = " + ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values()))
    for m in MEASURES:
        bits = bits.replace(m, f"`{into}`.{m}")
    return rows.withColumn(into, F.col(into).withField("failed", F.expr(bits)))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def passes(policy: str, column: str = "quality") -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col(column)["failed"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str, column: str = "quality") -> DataFrame:
    """What each rule of a policy costs: one row per rule with the documents that
    fail it and those that only this rule rejects (leaving the rule out would keep them)."""
    order, failed = list(RULES), F.col(column)["failed"].bitwiseAND(F.lit(policy_mask(policy)))
    counts = [F.count_if(failed.bitwiseAND(F.lit(1 << order.index(r))) != 0).alias(f"{r}_any") for r in POLICIES[policy]]
    alone = [F.count_if(failed == (1 << order.index(r))).alias(f"{r}_only") for r in POLICIES[policy]]
    names = ", ".join(f"'{r}', {r}_any, {r}_only" for r in POLICIES[policy])
    return rows.agg(*counts, *alone).selectExpr(f"stack({len(POLICIES[policy])}, {names}) AS (rule, n_failed, n_only)")


def keep_good(docs: DataFrame, policy: str = STANDARD, text: str = "text") -> DataFrame:
    """The documents that pass the policy, with the columns they came with."""
    column = free_name(docs, "quality")
    return ledger(docs, text, into=column).where(passes(policy, column)).drop(column)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and the verdicts of the base and the standard policy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = ledger(docs, carry=["doc_id"])
    return rows.select(
        "doc_id",
        *[F.col("quality")[m].alias(m) for m in MEASURES[:5]],
        (~passes("base-1")).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        F.col("quality")["failed"].alias("failed_rules"),
    )
