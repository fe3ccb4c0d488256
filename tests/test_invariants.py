"""Invariants across jobs, and the fact reports against a literal evaluation over the wide fact."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from ridemart.plans import asked, coded, dimensions, facts, warehouse
from ridemart.plans.analytics import rider_age_histogram
from ridemart.sources import schemas
from ridemart.sources.tables import Dataset


@pytest.fixture(scope="module")
def ds(spark, small_dir):
    return Dataset(spark, small_dir)


def test_grain_facts_keep_row_counts(ds):
    assert facts.fact_trips(ds.trips, ds.stations, ds.riders).count() == ds.trips.count()
    assert facts.fact_payments(ds.payments, ds.riders).count() == ds.payments.count()


def test_ride_time_reports_add_up_to_all_trips(ds):
    ft = facts.fact_trips(ds.trips, ds.stations, ds.riders).cache()
    rides, minutes = ft.agg(F.count(F.lit(1)), F.sum("trip_duration_minutes")).first()
    for report in (asked.ride_time_by_weekday_hour, asked.ride_time_by_start_station, asked.ride_time_by_end_station,
                   asked.ride_time_by_route, asked.ride_time_by_age_at_ride, asked.ride_time_by_membership):
        got = report(ft).agg(F.sum("rides"), F.sum("total_minutes")).first()
        assert got[0] == rides and got[1] == pytest.approx(minutes)


def test_spend_reports_add_up_to_all_payments(ds):
    total = ds.payments.agg(F.sum("amount")).first()[0]
    dp = dimensions.dim_payments(ds.payments)
    for report in (coded.spend_by_month, coded.spend_by_quarter, coded.spend_by_year):
        assert report(dp).agg(F.sum("sum_of_amount")).first()[0] == total
    fp = facts.fact_payments(ds.payments, ds.riders)
    assert asked.spend_by_age_at_signup(fp).agg(F.sum("amount")).first()[0] == total
    grand = asked.spend_by_period(fp).where(F.col("level") == 7).first()["amount"]
    assert grand == total


def test_histogram_counts_every_known_age(spark, ds):
    ages = dimensions.dim_riders(ds.riders).where(F.col("age").isNotNull()).count()
    assert rider_age_histogram(spark, ds.riders).agg(F.sum("riders")).first()[0] == ages


def test_monthly_activity_keeps_every_ride_and_payment(ds):
    act = asked.rider_month_activity(ds.trips, ds.payments)
    rides, amount = act.agg(F.sum("rides"), F.sum("amount")).first()
    dt = dimensions.dim_trips(ds.trips)
    assert rides == dt.where(F.col("member_id").isNotNull() & F.col("started_at").isNotNull()).count()
    paid = ds.payments.where(F.col("rider_id").isNotNull() & F.col("date").isNotNull()).agg(F.sum("amount"))
    assert amount == paid.first()[0]


def made_up_star(spark, seed):
    """Invented rows with repeated stations and riders, unknown ids, nulls and a rider with many trips."""
    rng = random.Random(seed)
    stations = [(f"S{rng.randrange(6)}", "Dock", 1.0, 2.0) for _ in range(8)]
    riders = [(rng.randrange(1, 9), "A", "B", "x", rng.choice(["1980-01-05", "2000-02-29", None, "bad"]),
               None, None, rng.choice([True, False, None])) for _ in range(10)]
    trips = []
    for i in range(120):
        member = 1 if i % 3 == 0 else rng.choice([None, *range(1, 12)])
        minutes = rng.choice([0, 5, 17, 60, None])
        end = None if minutes is None else f"01/03/2021 {10 + minutes // 60:02d}:{minutes % 60:02d}"
        trips.append((f"T{i}", "classic_bike", "01/03/2021 10:00", end, rng.choice([None, f"S{rng.randrange(7)}"]),
                      rng.choice([None, f"S{rng.randrange(7)}"]), member))
    payments = [(i, None if i % 7 == 0 else __import__("datetime").date(2021, 1 + i % 12, 1),
                 None if i % 11 == 0 else Decimal(f"{rng.randrange(100, 900)}.{rng.randrange(100):02d}"),
                 rng.choice([None, 1, 1, 1, *range(2, 12)])) for i in range(60)]
    return (
        dimensions.dim_trips(spark.createDataFrame(trips, schemas.TRIPS)),
        dimensions.dim_riders(spark.createDataFrame(riders, schemas.RIDERS), "2023-01-01"),
        dimensions.dim_payments(spark.createDataFrame(payments, schemas.PAYMENTS)),
        dimensions.dim_stations(spark.createDataFrame(stations, schemas.STATIONS)),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fact_reports_equal_literal_sums_over_the_fact(spark, seed):
    dims = made_up_star(spark, seed)
    fact = warehouse.fact_wide(*dims).cache()

    def money(c):
        return F.sum(c).cast("decimal(22,2)")

    def same(got, expected):
        assert as_bag(got.collect()) == as_bag(expected.collect())

    same(coded.minutes_by_start_station(*dims),
         fact.groupBy("start_station_id").agg(F.sum("trip_duration_minutes")).where(F.col("start_station_id").isNotNull()))
    same(coded.minutes_by_end_station(*dims),
         fact.groupBy("end_station_id").agg(F.sum("trip_duration_minutes")).where(F.col("end_station_id").isNotNull()))
    same(coded.minutes_by_rider_age(*dims),
         fact.groupBy("member_id", "age").agg(F.sum("trip_duration_minutes").alias("m")).select("m", "member_id", "age"))
    riders = dims[1]
    paired = fact.join(riders.select(F.col("rider_id").alias("__r"), "is_member"),
                       F.col("member_id") == F.col("__r"), "full")
    same(coded.minutes_by_membership(*dims),
         paired.groupBy("is_member").agg(F.sum("trip_duration_minutes").alias("m")).select("m", "is_member"))
    same(coded.spend_by_age(*dims), fact.where(F.col("age").isNotNull()).groupBy("age").agg(money("amount")))
    pays = dims[2]
    joined = pays.select(F.col("rider_id").alias("__p"), "month_date", "amount").join(
        fact.select("member_id", F.col("rider_id").alias("__fr")), F.col("member_id") == F.col("__p"))
    same(coded.spend_by_rider_month(*dims),
         joined.groupBy("__fr", "month_date").agg(money("amount").alias("a")).select("__fr", "a", "month_date"))
    same(coded.rider_minutes_and_spend(*dims),
         fact.where(F.col("rider_id").isNotNull()).groupBy("rider_id")
         .agg(F.sum("trip_duration_minutes").alias("m"), money("amount").alias("a"))
         .where(F.col("m").isNotNull()))
