"""The four dimensions of the star schema.

Each dimension keeps one row per input row (repeats included) and only
adds derived columns; nothing is trimmed, case-folded or deduplicated.
All derivations are narrow projections, so a dimension is a single
whole-stage-codegen stage over its scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.functions import time as T


def parsed_trips(trips: DataFrame) -> DataFrame:
    """Trips with wall-clock ``start_ts``/``end_ts`` (``timestamp_ntz``) and their duration.

    The text columns are kept so that callers can still see what arrived.
    """
    return trips.withColumns(
        {"start_ts": T.parse_trip_time("started_at"), "end_ts": T.parse_trip_time("ended_at")}
    ).withColumn("trip_duration_minutes", T.duration_minutes("start_ts", "end_ts"))


def dim_trips(trips: DataFrame) -> DataFrame:
    """Trip dimension: parsed times, duration in minutes, start weekday and month.

    Times become timestamps only from exact ``dd/MM/yyyy HH:mm`` text;
    duration is end minus start by the wall clock, unrounded, with zero and
    negative values kept.
    """
    p = parsed_trips(trips)
    return p.select(
        "trip_id",
        "rideable_type",
        T.as_timestamp("start_ts").alias("started_at"),
        T.as_timestamp("end_ts").alias("ended_at"),
        "start_station_id",
        "end_station_id",
        "member_id",
        "trip_duration_minutes",
        T.weekday_number("start_ts").alias("week_day_number"),
        T.weekday_name("start_ts").alias("week_day_name"),
        F.month("start_ts").cast("int").alias("trip_start_date_month"),
    )


def dim_riders(riders: DataFrame, as_of=None) -> DataFrame:
    """Rider dimension: current age at ``as_of`` (default today) and account start year."""
    return riders.withColumns(
        {
            "age": A.age_from_text("birthday_date", A.as_of_date(as_of)),
            "year_account_start_date": F.year("account_start_date").cast("int"),
        }
    )


def dim_payments(payments: DataFrame) -> DataFrame:
    """Payment dimension: year, month and quarter of the payment date."""
    return payments.withColumns(
        {
            "year_date": F.year("date").cast("int"),
            "month_date": F.month("date").cast("int"),
            "quarter_date": F.quarter("date").cast("int"),
        }
    )


def dim_stations(stations: DataFrame) -> DataFrame:
    """Station dimension: stations under the declared schema, ids kept as text."""
    return stations.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("name").cast("string").alias("name"),
        F.col("longitude").cast("float").alias("longitude"),
        F.col("latitude").cast("float").alias("latitude"),
    )
