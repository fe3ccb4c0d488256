"""Ride-time and spend reports at the right grain.

These answer the business questions without the trip x payment fan-out of
the wide fact: ride time is summarised over the trip-grain fact (each trip
once) and spend over the payment-grain fact (each payment once).  Where a
report needs both, each side is aggregated to (rider, month) first and
the two small aggregates are joined, so trips and payments never
cross-multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.operators.measures import money, ride_stats
from ridemart.plans.dimensions import parsed_trips


def ride_time_by_weekday_hour(fact_trips: DataFrame) -> DataFrame:
    """Rides, total and mean minutes by start weekday (1 Monday..7 Sunday) and hour."""
    return ride_stats(fact_trips, ["week_day_number", "start_hour"])


def ride_time_by_start_station(fact_trips: DataFrame) -> DataFrame:
    """Ride stats per start station id as given, listed or not."""
    return ride_stats(fact_trips, ["start_station_id"])


def ride_time_by_end_station(fact_trips: DataFrame) -> DataFrame:
    """Ride stats per end station id as given, listed or not."""
    return ride_stats(fact_trips, ["end_station_id"])


def ride_time_by_route(fact_trips: DataFrame) -> DataFrame:
    """Ride stats per (start, end) station pair; round trips are routes too."""
    return ride_stats(fact_trips, ["start_station_id", "end_station_id"])


def ride_time_by_age_at_ride(fact_trips: DataFrame) -> DataFrame:
    """Ride stats per rider age on the day of the ride (null when unknown)."""
    return ride_stats(fact_trips, ["age_at_ride"])


def ride_time_by_membership(fact_trips: DataFrame) -> DataFrame:
    """Ride stats for members, casual riders and unknown riders."""
    return ride_stats(fact_trips, ["is_member"])


def age_band_ride_stats(fact_trips: DataFrame) -> DataFrame:
    """Ride stats per ten-year band of age at the ride."""
    band = (F.floor(F.col("age_at_ride") / 10) * 10).cast("int").alias("band_start")
    return ride_stats(fact_trips, [band])


def spend_by_period(fact_payments: DataFrame) -> DataFrame:
    """Spend per (year, quarter, month) with quarter, year and grand subtotals.

    ``level`` is Spark's grouping id of the rollup: 0 month rows, 1 quarter
    subtotals, 3 year subtotals, 7 the grand total.
    """
    return (
        fact_payments.rollup(
            F.col("year_date").alias("year"), F.col("quarter_date").alias("quarter"),
            F.col("month_date").alias("month"),
        )
        .agg(F.grouping_id().cast("int").alias("level"), money(F.sum("amount")).alias("amount"))
    )


def spend_by_age_at_signup(fact_payments: DataFrame) -> DataFrame:
    """Each paying rider's total spend beside the age at account start."""
    return (
        fact_payments.groupBy("rider_id")
        .agg(F.max("age_at_account_start").alias("age_at_account_start"), money(F.sum("amount")).alias("amount"))
    )


def rider_month_activity(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Rides, minutes and spend per rider and calendar month, trips and payments kept apart.

    Each side is aggregated to (rider, month) before the full outer join, so
    the join sees at most one row per key from each side.
    """
    ride_side = (
        parsed_trips(trips)
        .where(F.col("member_id").isNotNull() & F.col("start_ts").isNotNull())
        .groupBy(F.col("member_id").alias("rider_id"), T.month_start("start_ts").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("trip_duration_minutes").alias("minutes"))
    )
    pay_side = (
        payments.where(F.col("rider_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("rider_id", T.month_start("date").alias("month_start"))
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        ride_side.join(pay_side, ["rider_id", "month_start"], "full")
        .select(
            "rider_id",
            "month_start",
            F.coalesce(F.col("rides"), F.lit(0)).cast("long").alias("rides"),
            F.coalesce(F.col("minutes"), F.lit(0.0)).alias("minutes"),
            money(F.coalesce(F.col("amount"), F.lit(0))).alias("amount"),
        )
    )


def _per_active_month(activity: DataFrame, measure: str, alias: str) -> DataFrame:
    return (
        activity.groupBy("rider_id")
        .agg(
            F.count(F.lit(1)).alias("active_months"),
            (F.sum(measure).cast("double") / F.count(F.lit(1))).alias(alias),
            money(F.sum("amount")).alias("amount"),
        )
    )


def spend_by_monthly_rides(activity: DataFrame) -> DataFrame:
    """Each rider's spend beside average rides per active month (a month with a ride or payment)."""
    return _per_active_month(activity, "rides", "avg_rides_per_month")


def spend_by_monthly_minutes(activity: DataFrame) -> DataFrame:
    """Each rider's spend beside average ride minutes per active month."""
    return _per_active_month(activity, "minutes", "avg_minutes_per_month")
