"""Crime series against links between all pairs of rows; small rows are made up for the tests."""

import datetime
import math
import random

from crimescope import jobs, sources
from crimescope.plans import series

SCHEMA = "crm_cd string, dr_no long, date_occ date, lat double, lon double"
START = datetime.date(2023, 1, 1)


def km(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def expected(rows):
    rows = sorted({tuple(r) for r in rows if r[2] and r[3] and r[4] and not math.isnan(r[3]) and not math.isnan(r[4])}, key=lambda r: (r[0], r[2]))
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for i, a in enumerate(rows):
        for b in rows[i:]:
            if b[0] != a[0] or (b[2] - a[2]).days > 14:
                break
            if km(a, b) <= 0.4:
                root[find(a[:2])] = find(b[:2])
    found = {}
    for r in rows:
        found.setdefault(find(r[:2]), []).append(r)
    groups = [(g[0][0], min(r[1] for r in g), len({r[1] for r in g}), min(r[2] for r in g), max(r[2] for r in g)) for g in found.values()]
    return sorted(g for g in groups if g[2] > 1)


def test_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        rows = sources.load_incidents(spark, folder).select("crm_cd", "dr_no", "date_occ", "lat", "lon").collect()
        assert sorted(map(tuple, jobs.crime_series(spark, folder).collect())) == expected(rows)


def test_chains_busy_places_and_moved_incidents(spark, tmp_path):
    draw = random.Random(7)
    rows = [(draw.choice("AB"), draw.randrange(10**6), START + datetime.timedelta(draw.randrange(200)), round(34 + draw.random() / 30, 4), round(-118 - draw.random() / 30, 4)) for _ in range(1200)]
    # A busy address, an incident recorded at two places, a chain, and the far north, where meridians are close.
    rows += [("A", 10**7 + i, START + datetime.timedelta(i % 30), 34.2, -118.2) for i in range(2000)]
    rows += [("B", 5, START, 36.0, -118.0), ("B", 5, START, 37.0, -118.0), ("B", 6, START, 36.001, -118.0), ("B", 7, START, 37.001, -118.0)]
    rows += [("C", i, START + datetime.timedelta(14 * i), 35 + i * 0.0035, -118.0) for i in range(20)]
    rows += [("D", i, START, 80.0, 10 + i * 0.02) for i in range(5)] + [("D", 9, None, 80.0, 10.0), ("D", 8, START, None, 10.0)]
    found = series.crime_series(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "rounds"))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_no_incidents(spark, tmp_path):
    assert series.crime_series(spark.createDataFrame([], SCHEMA), str(tmp_path / "rounds")).count() == 0


def test_only_links_between_blocks_are_stored(spark, tmp_path):
    rows = [("A", 100 * i + j, START, 34 + i / 400, -118 + j / 400) for i in range(50) for j in range(50)]
    found = series.crime_series(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "steps"))
    assert [tuple(r) for r in found.collect()] == [("A", 0, 2500, START, START)]
    assert spark.read.parquet(str(tmp_path / "steps" / "round-0")).count() < 10
