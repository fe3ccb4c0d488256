"""Physical plans: pushed-down scans, no Python in the hot path, no Cartesian products."""

import contextlib
import io

import pytest

from ridemart import config, jobs
from ridemart.sources.tables import load

PLANNED = [
    "minutes_by_weekday", "minutes_by_start_station", "minutes_by_rider_age", "minutes_by_membership",
    "spend_by_rider_month", "rider_minutes_and_spend", "ride_time_by_route", "spend_by_period",
    "rider_month_activity", "orphan_references", "trip_quality_flags", "dedupe_trips", "merge_rider_changes",
    "rider_history", "station_daily_flow", "top_routes", "trip_distance_speed", "rides_rolling_7day",
    "rider_cohort_retention", "approx_heavy_routes",
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_cartesian_product(spark, tiny_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, tiny_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, tiny_dir):
    df = jobs.round_trip_share(spark, tiny_dir)
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<start_station_id:string,end_station_id:string>" in plan
    assert "PushedFilters: [IsNotNull(start_station_id)]" in plan
    assert "[codegen id : " in plan


def test_station_reports_aggregate_trips_before_joining_riders(spark, tiny_dir):
    plan = jobs.minutes_by_start_station(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first_join = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line)
    below = plan[first_join + 1:]
    assert next(line for line in below if "Aggregate" in line or "Relation" in line).count("Aggregate [member_id") == 1


def test_shuffle_partitions_follow_the_input():
    assert config.shuffle_partitions(1) == 200 and config.shuffle_partitions(100 * 10**12) == 745_059


def test_tables_are_read_without_a_shuffle_and_in_stored_order(spark, tiny_dir):
    rows = load(spark, tiny_dir, "rider_updates")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.collect() == spark.read.parquet(f"{tiny_dir}/rider_updates.parquet").select(rows.columns).collect()
