"""Physical plans: pruning, partial aggregation, top-k limits and join choices."""

import re

from crimescope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_daypart_share_reads_two_columns(spark, small_dir):
    plan = _plan(jobs.daypart_share(spark, small_dir))
    assert _read_schemas(plan) == ["time_occ:string,premis_desc:string"]
    assert "partial_count" in plan


def test_top_months_limits_each_year_before_the_window_shuffle(spark, small_dir):
    plan = _plan(jobs.top_months(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert _read_schemas(plan) == ["date_occ:string"]


def test_each_row_is_parsed_once(spark, small_dir):
    assert _plan(jobs.per_capita_income(spark, small_dir)).count("from_json") == 1
    condition = next(line for line in _plan(jobs.valid_coordinates(spark, small_dir)).splitlines() if "Filter" in line)
    assert condition.count("try_cast") + condition.count("cast(") <= 2 and "RLIKE" not in condition


def test_per_capita_aggregates_blocks_before_the_join(spark, small_dir):
    plan = _plan(jobs.per_capita_income(spark, small_dir))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:]
    assert "BroadcastHashJoin" in plan


def test_station_load_pairs_nothing(spark, small_dir):
    plan = _plan(jobs.station_load(spark, small_dir))
    assert "Join" not in plan and "Cartesian" not in plan
    assert _read_schemas(plan) == ["lat:string,lon:string"]


def test_dedup_combines_copies_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.dedup_incidents(spark, small_dir))
    # A map-side aggregate below the exchange and the final one above it.
    below = plan[plan.index("Exchange hashpartitioning"):]
    assert "HashAggregate" in below and plan.count("HashAggregate") >= 2


def test_preview_is_a_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.preview_rows(spark, small_dir))
