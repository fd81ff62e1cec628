"""Comparison helpers for the tests."""

import math

import duckdb

RAW_TABLES = ["incident_reports", "census_block_features", "zip_incomes", "police_stations"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, want, rel=1e-9, ordered=False):
    """Rows equal as multisets (or in order), doubles to a relative tolerance."""
    got = [tuple(_norm(x) for x in r) for r in got]
    want = [tuple(_norm(x) for x in r) for r in want]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= rel * max(1.0, abs(a), abs(b)), (g, w)
            else:
                assert str(a) == str(b), (g, w)
