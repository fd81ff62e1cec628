"""Streaming jobs: files arrive in two waves with a restart in between."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crimescope import sources
from crimescope.plans import daypart, months, stations
from crimescope.streaming import jobs as stream

from helpers import assert_same_rows


@pytest.fixture(scope="module")
def raw_rows(odd_dir):
    return pq.read_table(f"{odd_dir}/{sources.INCIDENTS}.parquet")


def _land(raw_table, landing, parts, which):
    """Write chunks ``which`` of the rows (in published order) as files into ``landing``."""
    os.makedirs(landing, exist_ok=True)
    n = raw_table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in which:
        chunk = raw_table.slice(bounds[i], bounds[i + 1] - bounds[i])
        pq.write_table(chunk, f"{landing}/arrival-{i:03d}.parquet")


def _two_waves(tmp_path, raw_pdf, start):
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(raw_pdf, landing, 4, [0, 1])
    start(landing, out, ck)
    _land(raw_pdf, landing, 4, [2, 3])
    start(landing, out, ck)  # restart on the same checkpoint
    return out


def test_stream_convert_exactly_once(spark, raw_rows, odd_dir, tmp_path):
    out = _two_waves(tmp_path, raw_rows, lambda l, o, c: stream.convert_incidents(spark, l, o, c, 1))
    got = spark.read.parquet(out)
    want = sources.load_incidents(spark, odd_dir)
    assert got.count() == want.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_stream_daypart_share(spark, raw_rows, odd_dir, tmp_path):
    out = _two_waves(tmp_path, raw_rows, lambda l, o, c: stream.daypart_share(spark, l, o, c, 1))
    want = daypart.daypart_share(sources.load_incidents(spark, odd_dir)).collect()
    assert [tuple(r) for r in stream.daypart_share_result(spark, out).collect()] == [tuple(r) for r in want]


def test_stream_monthly_counts(spark, raw_rows, odd_dir, tmp_path):
    out = _two_waves(tmp_path, raw_rows, lambda l, o, c: stream.monthly_counts(spark, l, o, c, 1))
    want = months.monthly_counts(sources.load_incidents(spark, odd_dir)).collect()
    assert_same_rows([tuple(r) for r in stream.monthly_counts_result(spark, out).collect()], [tuple(r) for r in want])


def test_stream_station_load(spark, raw_rows, odd_dir, tmp_path):
    st = sources.load_stations(spark, odd_dir)
    out = _two_waves(tmp_path, raw_rows, lambda l, o, c: stream.station_load(spark, l, st, o, c, 1))
    want = stations.station_load(sources.load_incidents(spark, odd_dir), st).collect()
    assert_same_rows([tuple(r) for r in stream.station_load_result(spark, out).collect()], [tuple(r) for r in want])


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_stream_late_windows_drop_late_rows(spark, tmp_path, zone):
    cols = sources.RAW_INCIDENT_COLUMNS
    # Made-up rows: three arrivals; the last brings a row for a day already closed.
    def row(day, area="A"):
        r = {c: None for c in cols}
        r.update(dr_no=1, date_occ=f"2020 Jan {day:02d} 12:00:00 AM", area_name=area, source_file="f")
        return r

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    spark.conf.set("spark.sql.session.timeZone", zone)
    waves = [[row(1), row(1), row(2, "B")], [row(20), row(20), row(20), row(31)], [row(1), row(25)]]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, wave in enumerate(waves):
        schema = pa.schema([(c, pa.int64() if c == "dr_no" else pa.string()) for c in cols])
        pq.write_table(pa.Table.from_pylist(wave, schema=schema), f"{landing}/w{i}.parquet")
        stream.late_window_counts(spark, landing, out, ck, 5, 1)
    got = sorted((r["area"], r["day"].day, r["n"], r["dropped"], r["closed"]) for r in stream.late_window_counts_result(spark, out).collect())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The second arrival closes all days up to the 15th although one of its rows lies far ahead,
    # so the late row of day 1 is dropped and all others count.
    assert got == [("A", 1, 2, 1, True), ("A", 20, 3, 0, False), ("A", 25, 1, 0, False), ("A", 31, 1, 0, False), ("B", 2, 1, 0, True)]


def test_stream_reads_published_csv(spark, small_dir, tmp_path):
    raw = sources.read_raw_incidents(spark, small_dir)
    files = raw.drop("source_file").write.options(header=True, quote='"', escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    files.csv(str(tmp_path / "landing"))
    stream.monthly_counts(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck"), file_format="csv")
    want = months.monthly_counts(sources.load_incidents(spark, small_dir)).collect()
    assert_same_rows([tuple(r) for r in stream.monthly_counts_result(spark, str(tmp_path / "out")).collect()], [tuple(r) for r in want])


def test_stream_station_load_with_many_stations(spark, small_dir, tmp_path):
    import numpy as np

    small_rows = pq.read_table(f"{small_dir}/{sources.INCIDENTS}.parquet")
    # Made-up stations, more than are inlined, so the stream pairs with the station row.
    rng = np.random.default_rng(2)
    st = spark.createDataFrame(
        [(f"S{i:03d}", float(rng.uniform(33.6, 34.4)), float(rng.uniform(-118.7, -118.1))) for i in range(90)],
        "division string, lat double, lon double",
    )
    out = _two_waves(tmp_path, small_rows, lambda l, o, c: stream.station_load(spark, l, st, o, c, 1))
    want = stations.station_load(sources.load_incidents(spark, small_dir), st).collect()
    assert_same_rows([tuple(r) for r in stream.station_load_result(spark, out).collect()], [tuple(r) for r in want])
