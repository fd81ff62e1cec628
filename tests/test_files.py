"""Reports from published files, the shared typed copy, and many k-means centres."""

import numpy as np
import pytest

from crimescope import jobs, sources
from crimescope.operators import nearest
from crimescope.operators.kmeans import lloyd
from crimescope.plans import files, stations
from crimescope.sources.incidents import SOURCE_FILES

CSV = {"header": True, "quote": '"', "escape": '"', "quoteAll": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def test_reports_from_files_equal_those_from_tables(spark, small_dir, tmp_path):
    raw, paths = sources.read_raw_incidents(spark, small_dir), [str(tmp_path / name) for name in SOURCE_FILES]
    for name, path in zip(SOURCE_FILES, paths, strict=True):
        raw.where(raw.source_file == name).drop("source_file").write.options(**CSV).csv(path)
    sources.read_block_lines(spark, small_dir).write.text(str(tmp_path / "blocks"))
    sources.read_raw_income(spark, small_dir).write.options(**CSV, sep=";").csv(str(tmp_path / "income"))
    sources.read_raw_stations(spark, small_dir).write.options(**CSV).csv(str(tmp_path / "stations"))
    rest = [str(tmp_path / n) for n in ("blocks", "income", "stations")]
    got = {}
    for r in files.reports_from_files(spark, paths, *rest, str(tmp_path / "out")).collect():
        got.setdefault(r.report, []).append((r.item, r.value))
    want = {
        "daypart_share": [(r.part, r.pct) for r in jobs.daypart_share(spark, small_dir).collect()],
        "top_months": [(f"{r.year}-{r.month:02d}", float(r.crime_total)) for r in jobs.top_months(spark, small_dir).collect()],
        "per_capita_income": [(r.zip, r.per_capita_income) for r in jobs.per_capita_income(spark, small_dir).collect()],
        "station_load": [(r.division, r.average_distance) for r in jobs.station_load(spark, small_dir).collect()],
    }
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in want.items()}
    spark.createDataFrame([("1", "2")], "DR_NO string, other string").write.options(**CSV).csv(str(tmp_path / "other"))
    with pytest.raises(ValueError):
        files.reports_from_files(spark, [paths[0], str(tmp_path / "other")], *rest, str(tmp_path / "refused"))


def test_report_reads_the_copy_that_the_conversion_left(spark, small_dir):
    first = jobs.convert_incidents_parquet(spark, small_dir)
    second = jobs.convert_incidents_parquet(spark, small_dir)
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert jobs.top_months_parquet(spark, small_dir).inputFiles() == second.inputFiles()
    # Readers of the earlier copy still find it.
    assert first.count() == second.count()


def test_three_hundred_centres(spark):
    rng = np.random.default_rng(4)
    points, places = rng.random((3000, 2)), rng.random((300, 2))
    centres = [(i, *map(float, p)) for i, p in enumerate(places)]
    got = np.array([tuple(r) for r in lloyd(spark.createDataFrame(points.tolist(), "lat double, lon double"), centres, 4).collect()])
    for step in range(5):
        near = ((points[:, None] - places) ** 2).sum(axis=2).argmin(axis=1)
        n = np.bincount(near, minlength=300)
        if step < 4:
            sums = np.stack([np.bincount(near, points[:, i], 300) for i in range(2)], axis=1)
            places = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], places)
    assert np.allclose(got[:, 1:3], places) and got[:, 3].tolist() == n.tolist()


def test_requested_pairing_of_more_stations_than_fit_one_row(spark, small_dir, monkeypatch):
    incidents, st = sources.load_incidents(spark, small_dir), sources.load_stations(spark, small_dir)
    want = sorted(map(str, stations.station_load(incidents, st).collect()))
    monkeypatch.setattr(nearest, "MAX_ARRAY_STATIONS", 5)
    assert sorted(map(str, stations.station_load(incidents, st, "broadcast").collect())) == want
