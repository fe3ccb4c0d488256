"""Approximate summaries stay inside their promised error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ridemart.plans import approx
from ridemart.plans.dimensions import parsed_trips
from ridemart.functions import time as T
from ridemart.sources.tables import load


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return load(spark, small_dir, "trips").cache()


def test_distinct_riders_within_five_percent(trips):
    exact = dict(trips.where(F.col("start_station_id").isNotNull()).groupBy("start_station_id")
                 .agg(F.count_distinct("member_id")).collect())
    got = dict(approx.approx_distinct_riders_by_station(trips).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_monthly_riders_within_five_percent(trips):
    p = parsed_trips(trips).where(F.col("member_id").isNotNull() & F.col("start_ts").isNotNull())
    exact = dict(p.groupBy(T.month_start("start_ts")).agg(F.count_distinct("member_id")).collect())
    got = dict(approx.approx_monthly_active_riders(trips).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_one_percent_of_rank(trips):
    p = parsed_trips(trips).where(F.col("trip_duration_minutes").isNotNull()).select(
        F.lower(F.trim("rideable_type")).alias("t"), "trip_duration_minutes")
    values = {}
    for t, d in p.collect():
        values.setdefault(t, []).append(d)
    for r in approx.approx_trip_duration_quantiles(trips).collect():
        vs = sorted(values[r.rideable_type])
        n = len(vs)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= 0.01 * n


def test_heavy_routes_bounds(trips):
    known = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    n = known.count()
    exact = {(a, b): c for a, b, c in known.groupBy("start_station_id", "end_station_id").count().collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_heavy_routes(trips).collect()}
    for route, c in exact.items():
        if c >= 0.005 * n:
            assert route in got
        if c < 0.0025 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.0005 * n


def test_heavy_routes_take_one_pass(spark, small_dir):
    plan = approx.approx_heavy_routes(load(spark, small_dir, "trips"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
