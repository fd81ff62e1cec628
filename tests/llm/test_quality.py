"""Measurements against a plain per-text version; all texts are made up for the tests."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from crimescope.llm import quality

TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "x\ny\nx\n\nx ", "x\n x\nx", "é ü ß ç #*$ | <b>",
    "same line here\nsame line here\nother", "\nlead\n\nlead", "a b c d e f " * 40, "ab c d e　f",
    " ".join(f"w{i % 97}" for i in range(3000)), "ABC DEF!! GHI!!", "t\r\nt\r\nt",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    cover = {j for i, r in enumerate(runs) if counts[r] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(cover)


def test_measures_equal_plain_version():
    found = quality.measure_texts(pa.array(TEXTS, pa.string()))
    assert [tuple(int(found[m][i]) for m in quality.MEASURES[:5]) for i in range(len(TEXTS))] == [plain(t) for t in TEXTS]


def test_whole_table(spark, odd_dir):
    rows = quality.judge_documents(spark, odd_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[1:6]) == plain(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_labelled_quality(spark, mid_dir):
    """The standard policy keeps the documents labelled good and drops most labelled bad."""
    kept = quality.judge_documents(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    got = Counter((r.quality, r.kept) for r in kept.where("not base_failed").collect())
    assert got[1, False] == 0
    assert got[0, True] <= 0.1 * (got[0, True] + got[0, False])


def test_clashing_columns_ablation_and_empty(spark):
    docs = spark.createDataFrame([(1, "word " * 5, 7), (2, " ".join(map(str, range(30))), 8), (None, None, 9)], "doc_id long, text string, quality int")
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(2, " ".join(map(str, range(30))), 8)]
    cost = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(quality.ledger(docs.drop("quality")), "base-1").collect()}
    assert cost == {"few_words": (2, 2), "repeated_passages": (0, 0)}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_rules_on_letters_are_fair_to_other_scripts(spark):
    russian = "Учёные из NASA рассказали сегодня о новых снимках далёкой планеты и её спутников"
    chinese = " ".join("研究人员今天公布了新的照片" * 5 + str(i) for i in range(12))
    shouting = "BUY THIS NOW AND SAVE A LOT OF MONEY ON ALL THE THINGS"
    docs = spark.createDataFrame([(1, russian, 0), (2, chinese, 0), (3, shouting, 0), (4, "x" * 900 + " a b c d e f g h i j", 0)], "id long, text string, Quality int")
    assert {r.id for r in quality.keep_good(docs).collect()} == {1, 2}
    assert quality.ledger(docs).columns == ["id", "text", "quality"]


@pytest.mark.parametrize("policy", quality.POLICIES)
def test_policies_name_known_rules(policy):
    assert quality.policy_mask(policy) > 0
