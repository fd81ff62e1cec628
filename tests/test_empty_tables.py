"""Every job runs on tables with no rows and keeps its schema."""

import pytest

from crimescope import sources
from crimescope.__main__ import _reports

TABLES = [sources.INCIDENTS, sources.BLOCKS, sources.INCOMES, sources.STATIONS]
JOBS = sorted(_reports().values(), key=lambda f: f.__name__)
# The model needs rows of both classes to fit; with none it raises.
NEEDS_ROWS = {"arrest_outcome_model"}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        df = spark.read.parquet(sources.table_path(small_dir, t))
        df.limit(0).write.parquet(sources.table_path(str(folder), t))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables(spark, small_dir, empty_dir, job):
    if job.__name__ in NEEDS_ROWS:
        pytest.skip("fitting needs rows")
    got = job(spark, empty_dir)
    want = job(spark, small_dir)
    assert got.columns == want.columns
    rows = got.collect()
    fixed = {"hour_histogram": 24, "layout_check": 29, "null_profile": 29, "numeric_profile": 4,
             "loader_health": 6, "parse_health": 1, "date_profile": 1, "population_summary": 1,
             "sentinel_counts": 1, "smoke_scan": 1, "hotspot_kmeans": None}
    if job.__name__ in fixed:
        if fixed[job.__name__] is not None:
            assert len(rows) == fixed[job.__name__]
    else:
        assert rows == []
