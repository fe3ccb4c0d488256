"""The wide trip-payment fact of the star schema.

The fact pairs every usable trip (trip id, rider and both station ids
present) with each station row of its start station, each payment of its
rider and each rider row of that payment's rider.  A side without a match
contributes one row of nulls; with no payment the rider side is null too.
Nothing ties a payment to a trip, so a rider's trips and payments multiply:
the fact keeps that grain on purpose, and the reports built on it say so.

Join order: payments are joined to riders first (both keyed by rider id),
then trips to that result on the rider; the small station side is left to
Spark's size-checked broadcast, and adaptive execution splits a rider that
holds a large share of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_trips(dim_trips: DataFrame) -> DataFrame:
    """Trips that can enter the fact: trip id, rider and both station ids present."""
    return dim_trips.where(
        F.col("trip_id").isNotNull()
        & F.col("member_id").isNotNull()
        & F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
    )


def fact_wide(dim_trips: DataFrame, dim_riders: DataFrame, dim_payments: DataFrame,
              dim_stations: DataFrame) -> DataFrame:
    """The wide fact: one row per trip x start-station row x payment x rider row of the payment."""
    trips = usable_trips(dim_trips).select(
        "trip_id", "start_station_id", "end_station_id", "member_id", "trip_duration_minutes"
    )
    stations = dim_stations.select(F.col("station_id").alias("__station_id"))
    riders = dim_riders.select(F.col("rider_id").alias("__r_rider_id"), "age")
    pay_riders = (
        dim_payments.select("payment_id", "amount", F.col("rider_id").alias("__p_rider_id"))
        .where(F.col("__p_rider_id").isNotNull())
        .join(riders, F.col("__p_rider_id") == F.col("__r_rider_id"), "left")
    )
    return (
        trips.join(stations, F.col("start_station_id") == F.col("__station_id"), "left")
        .join(pay_riders, F.col("member_id") == F.col("__p_rider_id"), "left")
        .select(
            "trip_id", "start_station_id", "end_station_id", "member_id",
            F.col("__r_rider_id").alias("rider_id"), "trip_duration_minutes", "age",
            "payment_id", "amount",
        )
    )
