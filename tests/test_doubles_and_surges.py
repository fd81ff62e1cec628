"""Close addresses, released details and recent surges against plain versions; small rows are made up for the tests."""

import datetime
import itertools
import math
import random

import pytest

from crimescope import jobs, sources
from crimescope.plans import  surges

DAY = datetime.date(2022, 3, 1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def scores(rows):
    """Per cell the scores of all squares and windows; ``rows`` hold a cell and a day."""
    latest, total = max(r[2] for r in rows), len(rows)
    ages = [(y, x, (latest - day).days) for y, x, day in rows]
    recent = {days: sum(a[2] < days for a in ages) for days in range(7, 85, 7)}
    found = {}
    for y, x in {r[:2] for r in rows}:
        for side in range(1, 12, 2):
            square = [a[2] for a in ages if max(abs(a[0] - y), abs(a[1] - x)) <= side // 2]
            for days, n in recent.items():
                c, e = sum(a < days for a in square), len(square) * n / total
                rest = (total - c) * math.log((total - c) / (total - e)) if c < total and e < total else 0
                found.setdefault((y, x), {})[side, days] = c * math.log(c / e) + rest if c > e else 0
    return found


def test_surges(spark):
    draw = random.Random(5)
    rows = [(3400 + draw.randrange(14), -11830 + draw.randrange(9), DAY - datetime.timedelta(draw.randrange(400))) for _ in range(300)]
    rows += [(3429, -11831, DAY - datetime.timedelta(draw.randrange(12))) for _ in range(15)] + [(-1, 2, DAY)]
    # The middle of a cell, but for one at its very edge.
    table = [((y / 100 if y == 3429 else (y + 0.5) / 100), (x + 0.5) / 100, day) for y, x, day in rows] + [(None, 1.0, DAY), (0.0, 1.0, DAY), (34.0, 1.0, None)]
    got = surges.recent_hotspots(spark.createDataFrame(table, "lat double, lon double, date_occ date")).collect()
    want = scores(rows)
    assert {(r.lat_cell, r.lon_cell) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        of_cell = want[r.lat_cell, r.lon_cell]
        assert r.score == pytest.approx(max(of_cell.values()), abs=1e-9)
        assert of_cell[r.side, r.days] == pytest.approx(r.score, abs=1e-9)


def test_surges_of_the_tables(spark, odd_dir):
    rows = sources.load_incidents(spark, odd_dir).where("lat != 0 AND lon != 0 AND NOT isnan(lat) AND NOT isnan(lon) AND date_occ IS NOT NULL")
    cells = rows.selectExpr("int(floor(decimal(lat), 0)) AS y").count()
    got = jobs.recent_hotspots(spark, odd_dir).collect()
    assert 0 < len(got) <= cells and all(r.score >= 0 for r in got)


def test_tables_of_double_reports_are_not_copied_to_every_task(spark, small_dir, capsys):
    jobs.double_reports(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
