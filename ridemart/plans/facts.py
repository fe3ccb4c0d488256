"""Facts at the grain the business questions ask for: one row per trip, one per payment.

Lookups into stations and riders go through ``operators.lookup.consensus``,
which first collapses each dimension to one row per id (a field survives
only where all rows of the id agree), so a repeated station or rider id
never multiplies a trip or a payment.  The collapsed station table is
small and Spark's size-checked broadcast ships it to the trip scan; the
rider table is joined by a shuffle whose skewed partitions (a rider with a
large share of trips) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.functions import time as T
from ridemart.operators.lookup import consensus
from ridemart.plans.dimensions import dim_payments, parsed_trips
from ridemart.plans.rider_changes import valid_version


def station_names(stations: DataFrame) -> DataFrame:
    """One row per station id with the name all its rows agree on (else null)."""
    return consensus(stations, "station_id", ["name"])


def rider_profile(riders: DataFrame, fields=("is_member", "birthday_date", "account_start_date")) -> DataFrame:
    """One row per rider id with each field all its rows agree on (else null)."""
    return consensus(riders, "rider_id", list(fields))


def with_station_names(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with the names of both their stations."""
    names = station_names(stations)
    start_names = names.select(F.col("station_id").alias("__s_id"), F.col("name").alias("start_station_name"))
    end_names = names.select(F.col("station_id").alias("__e_id"), F.col("name").alias("end_station_name"))
    return trips.join(start_names, F.col("start_station_id") == F.col("__s_id"), "left").join(
        end_names, F.col("end_station_id") == F.col("__e_id"), "left"
    )


def trip_fact_columns(joined: DataFrame) -> DataFrame:
    """The trip fact from named trips that carry their rider's ``is_member`` and ``__birthday``."""
    return joined.select(
        "trip_id",
        "rideable_type",
        T.as_timestamp("start_ts").alias("started_at"),
        T.as_timestamp("end_ts").alias("ended_at"),
        "trip_duration_minutes",
        T.weekday_number("start_ts").alias("week_day_number"),
        F.hour("start_ts").cast("int").alias("start_hour"),
        "start_station_id",
        "end_station_id",
        "start_station_name",
        "end_station_name",
        "member_id",
        "is_member",
        A.age_from_text("__birthday", F.to_date("start_ts")).alias("age_at_ride"),
    )


def fact_trips(trips: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per trips row with calendar parts, station names, membership and age at the ride."""
    profile = rider_profile(riders, ("is_member", "birthday_date")).select(
        F.col("rider_id").alias("__r_id"), "is_member", F.col("birthday_date").alias("__birthday")
    )
    return trip_fact_columns(
        with_station_names(parsed_trips(trips), stations).join(profile, F.col("member_id") == F.col("__r_id"), "left")
    )


def fact_trips_as_of(dim_trips: DataFrame, stations: DataFrame, history: DataFrame) -> DataFrame:
    """The trip fact with membership and birthday from the account version that was valid when the trip started.

    Trips of the trip dimension meet the versions with as few columns as they can: whatever follows from a trip's own
    times or the small station table is added afterwards, so that the shuffle doesn't carry it.
    """
    versions = history.select("rider_id", "valid_from", "valid_to", "is_member", F.col("birthday_date").alias("__birthday"))
    matched = dim_trips.join(versions, valid_version(F.col("member_id"), F.col("started_at")), "left")
    timed = matched.withColumns(
        {"start_ts": F.col("started_at").cast("timestamp_ntz"), "end_ts": F.col("ended_at").cast("timestamp_ntz")}
    ).withColumn("trip_duration_minutes", T.duration_minutes("start_ts", "end_ts"))
    return trip_fact_columns(with_station_names(timed, stations))


def fact_payments(payments: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per payments row with calendar parts, membership and age at account start."""
    profile = rider_profile(riders).select(
        F.col("rider_id").alias("__r_id"),
        "is_member",
        A.age_from_text("birthday_date", F.col("account_start_date")).alias("age_at_account_start"),
    )
    return (
        dim_payments(payments)
        .join(profile, F.col("rider_id") == F.col("__r_id"), "left")
        .drop("__r_id")
    )
