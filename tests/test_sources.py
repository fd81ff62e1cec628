"""Loaders over the published file layouts, written by the test from small rows.

Files other than those copied from the landed tables are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from crimescope import sources
from crimescope.sources.incidents import RAW_INCIDENT_COLUMNS

from helpers import assert_same_rows

# Published header of the incident files, in file order (one per raw column but source_file).
INCIDENT_HEADER = [
    "DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA", "AREA NAME", "Rpt Dist No", "Part 1-2", "Crm Cd",
    "Crm Cd Desc", "Mocodes", "Vict Age", "Vict Sex", "Vict Descent", "Premis Cd", "Premis Desc",
    "Weapon Used Cd", "Weapon Desc", "Status", "Status Desc", "Crm Cd 1", "Crm Cd 2", "Crm Cd 3", "Crm Cd 4",
    "LOCATION", "Cross Street", "LAT", "LON",
]


def _csv_field(v):
    if v is None:
        return ""
    return '"' + str(v).replace('"', '""') + '"'


def _write_csv(path, header, rows, sep=","):
    with open(path, "w", encoding="utf-8") as f:
        f.write(sep.join(_csv_field(h) for h in header) + "\n")
        for r in rows:
            f.write(sep.join(_csv_field(v) for v in r) + "\n")


def test_header_names():
    assert [sources.header_name(h) for h in INCIDENT_HEADER] == RAW_INCIDENT_COLUMNS[:-1]
    assert sources.header_name("﻿X") == "x"


def test_incident_csv_round_trip(spark, small_dir, tmp_path):
    raw = sources.read_raw_incidents(spark, small_dir)
    names = ["crime_data_2010_2019.csv", "crime_data_2020_present.csv"]
    paths = []
    for name in names:
        rows = raw.where(F.col("source_file") == name).drop("source_file").collect()
        # Empty CSV fields read back as NULL, so compare against that form.
        path = str(tmp_path / name)
        _write_csv(path, INCIDENT_HEADER, [tuple(r) for r in rows])
        paths.append(path)
    back = sources.read_incident_csv(spark, paths)
    assert back.columns == RAW_INCIDENT_COLUMNS
    want = raw.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" and c != "source_file" else F.col(c)
          for c, t in raw.dtypes]
    )
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])
    typed = sources.load_incidents(spark, paths=paths)
    assert typed.count() == raw.count()


def test_incident_csv_refuses_moved_columns(spark, tmp_path):
    good = str(tmp_path / "a.csv")
    bad = str(tmp_path / "b.csv")
    row = ("1", "2010 Jan 01 12:00:00 AM") + ("x",) * (len(INCIDENT_HEADER) - 2)
    _write_csv(good, INCIDENT_HEADER, [row])
    moved = [INCIDENT_HEADER[1], INCIDENT_HEADER[0]] + INCIDENT_HEADER[2:]
    _write_csv(bad, moved, [row])
    with pytest.raises(ValueError, match="moved"):
        sources.read_incident_csv(spark, [good, bad])
    report = sources.layout_report(spark, INCIDENT_HEADER, moved).collect()
    assert {(r[0], r[3]) for r in report if not r[3]} == {("DR_NO", False), ("Date Rptd", False)}


def test_csv_keeps_commas_quotes_and_zip_zeros(spark, tmp_path):
    path = str(tmp_path / "income.csv")
    _write_csv(path, ["Zip Code", "Community", "Estimated Median Income"],
               [("00501", 'Holtsville, "NY"', "$52,806.75"), ("90001 ", "A", "---"), ("90002", "B", "")], sep=";")
    got = [tuple(r) for r in sources.load_income(spark, path=path).collect()]
    assert got == [("00501", 52806), ("90001 ", None), ("90002", None)]


def test_station_csv_by_position(spark, tmp_path):
    path = str(tmp_path / "stations.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿X,Y,FID,DIVISION,LOCATION,PREC\n")
        f.write("-118.2,34.1,1,CENTRAL,\"1 MAIN ST, LA\",1\n")
        f.write(",,2,NEW,TBD,2\n")
    got = [tuple(r) for r in sources.load_stations(spark, path=path).collect()]
    assert got == [("CENTRAL", 34.1, -118.2, 1), ("NEW", None, None, 2)]
    inferred = sources.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["FID"] == "int"


def test_geojson_lines(spark, tmp_path):
    path = str(tmp_path / "blocks.geojson")
    lines = [
        "{",
        '"type": "FeatureCollection",',
        '"name": "blocks",',
        '"features": [',
        '{ "type": "Feature", "properties": { "ZCTA20": "90001", "POP20": 100, "HOUSING20": 40 }, "geometry": null },',
        '   {"type":"Feature","properties":{"ZCTA20":90001,"POP20":"50","HOUSING20":20},"geometry":null},',
        '{ "type": "Feature", "properties": { "ZCTA20": null, "POP20": 7 }, "geometry": null },',
        '{ "type": "Feature", "properties": { "ZCTA20": "90002", "POP20": 2.5, "HOUSING20": 1 }, "geometry": null },',
        # A deliberately broken line, made up for the test.
        '{ "type": "Feature", "properties": { "ZCTA20": "90003", "POP20": 1 broken',
        '{ "type": "Feature", "properties": { "ZCTA20": "90002", "POP20": 200, "HOUSING20": 50 }, "geometry": null }',
        "]",
        "}",
        "",
    ]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    got = sorted([tuple(r) for r in sources.load_blocks(spark, path=path).collect()], key=str)
    assert got == sorted(
        [("90001", 100, 40), ("90001", 50, 20), (None, 7, None), ("90002", None, 1), (None, None, None),
         ("90002", 200, 50)],
        key=str,
    )


def test_infer_text_types(spark, small_dir):
    df = sources.infer_text_types(sources.read_raw_stations(spark, small_dir))
    assert df.dtypes == [("x", "double"), ("y", "double"), ("fid", "int"), ("division", "string"),
                         ("location", "string"), ("prec", "int")]
