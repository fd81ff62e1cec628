"""Code sets, level shifts and stored profiles against plain versions; small rows are made up for the tests."""

import datetime
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crimescope import jobs, sources
from crimescope.plans import habits, shifts


def patterns(rows):
    codes = {}
    for number, text in rows:
        codes.setdefault(number, set()).update((text or "").split())
    codes = [sorted(c) for c in codes.values() if c]
    total, found = len(codes), Counter()
    for c in codes:
        found.update(s for size in range(1, len(c) + 1) for s in itertools.combinations(c, size))
    least = max(5, total / 20_000)
    return {" ".join(s): (len(s), n, n / total / math.prod(found[(c,)] / total for c in s)) for s, n in found.items() if len(s) > 1 and n >= least}


def test_code_sets(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        want = patterns(spark.read.parquet(f"{folder}/incident_reports.parquet").select("dr_no", "mocodes").collect())
        got = {r.codes: (r["size"], r.incidents, r.lift) for r in jobs.mo_patterns(spark, folder).collect()}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k]) for k in want)
    rows = [(i, "0100  0200 0300" if i < 7 else "0100") for i in range(9)] + [(8, " 0200 0100"), (9, None), (10, "")]
    got = {r.codes: (r["size"], r.incidents, r.lift) for r in habits.mo_patterns(spark.createDataFrame(rows, "dr_no long, mocodes string")).collect()}
    assert got.keys() == patterns(rows).keys()
    assert habits.mo_patterns(spark.createDataFrame([], "dr_no long, mocodes string")).count() == 0


def test_incidents_are_read_once_for_sets_of_any_size(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(codes):
        read.add(1)
        return codes

    rows = [(i, "0100 0200 0300 0400 0500" if i < 6 else "0200 0500") for i in range(20)]
    table = spark.createDataFrame(rows, "dr_no long, mocodes string").withColumn("mocodes", F.udf(seen).asNondeterministic()("mocodes"))
    got = {r.codes: (r["size"], r.incidents, r.lift) for r in habits.mo_patterns(table).collect()}
    want = patterns(rows)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert read.value == len(rows)


def best_score(counts, usual):
    """The highest score of any division, by trying them all."""

    def score(a, b):
        n, u = sum(counts[a:b]), sum(usual[a:b])
        return (n * math.log(n / u) if n else 0) - 10

    cuts = range(1, len(counts))
    return max(sum(map(score, [0, *c], [*c, len(counts)])) for k in range(len(counts)) for c in itertools.combinations(cuts, k))


def test_divisions_have_the_best_score():
    counts = [40, 35, 44, 0, 0, 90, 95, 88, 41, 39]
    usual = [sum(counts) / 10 + i % 3 for i in range(10)]
    periods = shifts.best_periods(counts, usual)
    parts = [(sum(counts[a : b + 1]), sum(usual[a : b + 1])) for a, b in periods]
    assert sum((n * math.log(n / u) if n else 0) - 10 for n, u in parts) == pytest.approx(best_score(counts, usual))


def test_a_lasting_change_is_found_and_a_steady_area_has_one_period(spark):
    months = [datetime.date(2018 + m // 12, m % 12 + 1, 9) for m in range(48)]
    rows = [("rising", d) for m, d in enumerate(months) for _ in range(30 if m < 20 else 75)]
    rows += [("steady", d) for m, d in enumerate(months) for _ in range(40 + 20 * (m % 12 == 6))] + [("undated", None)]
    got = shifts.volume_shifts(spark.createDataFrame(rows, "area string, date_occ date")).orderBy("area", "first_month").collect()
    assert [(r.area, r.first_month, r.last_month) for r in got] == [
        ("rising", datetime.date(2018, 1, 1), datetime.date(2019, 8, 1)), ("rising", datetime.date(2019, 9, 1), datetime.date(2021, 12, 1)),
        ("steady", datetime.date(2018, 1, 1), datetime.date(2021, 12, 1)),
    ]
    assert got[2].level == pytest.approx(1) and got[0].n == 600
    assert shifts.volume_shifts(spark.createDataFrame([], "area string, date_occ date")).count() == 0


def test_stored_profiles(spark, mid_dir, tmp_path, monkeypatch):
    raw = sources.read_raw_incidents(spark, mid_dir).toPandas()
    store = str(tmp_path / "profiles")
    got = {(r.source_file, r.column_name): r for r in jobs.incremental_profile(spark, mid_dir, store).collect()}
    assert len(got) == 28 * 3
    for (name, column), r in got.items():
        texts = raw if name == "all" else raw[raw.source_file == name]
        values = [str(v) for v in texts[column] if v is not None and v != ""]
        assert (r.row_count, r.missing) == (len(texts), len(texts) - len(values))
        assert (r.min_value, r.max_value) == ((min(values), max(values)) if values else (None, None))
        assert r.distinct_est == pytest.approx(len(set(values)), rel=0.05)
    # Nothing is profiled twice.
    monkeypatch.setattr(sources, "add_copy", None)
    assert jobs.incremental_profile(spark, mid_dir, store).count() == len(got)
