"""Money paid for trips, tied by the key between trips and payments.

A payment can cover several trips and a trip can be paid in parts, so both sides are reduced to one row per key
before they meet: neither minutes nor money is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.functions import time as T
from ridemart.operators.measures import money
from ridemart.plans.dimensions import parsed_trips
from ridemart.plans.facts import rider_profile
from ridemart.plans.quality import dedupe_payments, dedupe_trips


def payment_links(trip_payments: DataFrame) -> DataFrame:
    """One row per trip and payment that belong together, with the greatest amount stated for the pair."""
    return trip_payments.groupBy("trip_id", "payment_id").agg(F.max("amount").alias("amount"))


def trips_with_spend(trips: DataFrame, trip_payments: DataFrame, payments: DataFrame) -> DataFrame:
    """Each trip once, times parsed, with the number of known payments that cover it and what they paid for it."""
    per_trip = (
        payment_links(trip_payments)
        .join(payments.select("payment_id"), "payment_id", "left_semi")
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("__payments"), F.sum("amount").alias("__amount"))
    )
    return parsed_trips(dedupe_trips(trips)).join(per_trip, "trip_id", "left").withColumns({
        "payments": F.coalesce("__payments", F.lit(0)).cast("long"),
        "amount": money(F.coalesce("__amount", F.lit(0))),
    })


def fact_trip_spend(trips: DataFrame, trip_payments: DataFrame, payments: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per trip: its minutes, its rider's membership and age, and the money paid for it."""
    profile = rider_profile(riders, ("is_member", "birthday_date")).withColumnRenamed("rider_id", "member_id")
    return trips_with_spend(trips, trip_payments, payments).join(profile, "member_id", "left").select(
        "trip_id",
        T.as_timestamp("start_ts").alias("started_at"),
        "start_station_id",
        "end_station_id",
        "member_id",
        "is_member",
        A.age_from_text("birthday_date", F.to_date("start_ts")).alias("age_at_ride"),
        "trip_duration_minutes",
        "payments",
        "amount",
    )


def spend_by_start_station(trips: DataFrame, trip_payments: DataFrame, payments: DataFrame) -> DataFrame:
    """Rides, paid rides, minutes and money per start station, trips without a station in a null group."""
    return trips_with_spend(trips, trip_payments, payments).groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("payments") > 0, 1)).alias("paid_rides"),
        F.sum("trip_duration_minutes").alias("total_minutes"),
        money(F.sum("amount")).alias("amount"),
    )


def payment_reconciliation(payments: DataFrame, trip_payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Each payment against the trips it covers, payments that only the trips know included.

    ``difference`` is money not accounted for; ``other_rider_trips`` are trips of somebody else than the payer.
    """
    known = dedupe_payments(payments).select("payment_id", "amount", "rider_id")
    riders_of_trips = dedupe_trips(trips).select("trip_id", "member_id", F.lit(True).alias("__trip"))
    covered = (
        payment_links(trip_payments)
        .join(riders_of_trips, "trip_id", "left")
        .join(known.select("payment_id", "rider_id"), "payment_id", "left")
        .groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("__trips"),
            F.sum("amount").alias("__covered"),
            F.count(F.when(F.col("__trip").isNull(), 1)).alias("__unknown"),
            F.count(F.when(F.col("member_id") != F.col("rider_id"), 1)).alias("__others"),
        )
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    total = money(F.coalesce("__covered", F.lit(0)))
    return known.withColumn("__known", F.lit(True)).join(covered, "payment_id", "full").select(
        "payment_id",
        F.col("__known").isNotNull().alias("is_known"),
        "amount",
        count("__trips").alias("trips"),
        total.alias("covered"),
        (F.col("amount") - total).cast("decimal(23,2)").alias("difference"),
        count("__unknown").alias("unknown_trips"),
        count("__others").alias("other_rider_trips"),
    )
