"""Declared schemas of the operator's feeds.

The feeds arrive without a trustworthy schema, so every loader binds them
to these declarations by column name (Parquet) or by position (CSV).
Station ids are text because many are alphanumeric, and money keeps its
cents as ``decimal(12,2)``.

``NARROW_*`` are the tighter declarations some legacy exports use
(integer station ids, whole-unit money); loaders accept them too.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATIONS = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("name", StringType(), True),
        StructField("longitude", FloatType(), True),
        StructField("latitude", FloatType(), True),
    ]
)

TRIPS = StructType(
    [
        StructField("trip_id", StringType(), True),
        StructField("rideable_type", StringType(), True),
        StructField("started_at", StringType(), True),
        StructField("ended_at", StringType(), True),
        StructField("start_station_id", StringType(), True),
        StructField("end_station_id", StringType(), True),
        StructField("member_id", LongType(), True),
    ]
)

RIDERS = StructType(
    [
        StructField("rider_id", LongType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("address", StringType(), True),
        StructField("birthday_date", StringType(), True),
        StructField("account_start_date", DateType(), True),
        StructField("account_end_date", DateType(), True),
        StructField("is_member", BooleanType(), True),
    ]
)

PAYMENTS = StructType(
    [
        StructField("payment_id", LongType(), True),
        StructField("date", DateType(), True),
        StructField("amount", DecimalType(12, 2), True),
        StructField("rider_id", LongType(), True),
    ]
)

TRIP_PAYMENTS = StructType(
    [
        StructField("trip_id", StringType(), True),
        StructField("payment_id", LongType(), True),
        StructField("amount", DecimalType(12, 2), True),
    ]
)

TRIP_LANDING = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
        StructField("received_at", TimestampType(), True),
    ]
)

RIDER_UPDATES = StructType(
    RIDERS.fields[:1]
    + [StructField("op", StringType(), True)]
    + RIDERS.fields[1:]
    + [StructField("changed_at", TimestampType(), True)]
)

# Tighter legacy declarations: integer keys, integer station ids and
# money without a scale (cents round half up on read).
NARROW_STATIONS = StructType(
    [
        StructField("station_id", IntegerType(), True),
        StructField("name", StringType(), True),
        StructField("longitude", FloatType(), True),
        StructField("latitude", FloatType(), True),
    ]
)

NARROW_TRIPS = StructType(
    [
        StructField("trip_id", StringType(), True),
        StructField("rideable_type", StringType(), True),
        StructField("started_at", StringType(), True),
        StructField("ended_at", StringType(), True),
        StructField("start_station_id", IntegerType(), True),
        StructField("end_station_id", IntegerType(), True),
        StructField("member_id", IntegerType(), True),
    ]
)

NARROW_RIDERS = StructType(
    [StructField("rider_id", IntegerType(), True)] + RIDERS.fields[1:]
)

NARROW_PAYMENTS = StructType(
    [
        StructField("payment_id", IntegerType(), True),
        StructField("date", DateType(), True),
        StructField("amount", DecimalType(10, 0), True),
        StructField("rider_id", IntegerType(), True),
    ]
)

BY_NAME = {
    "stations": STATIONS,
    "trips": TRIPS,
    "riders": RIDERS,
    "payments": PAYMENTS,
    "trip_payments": TRIP_PAYMENTS,
    "trip_landing": TRIP_LANDING,
    "rider_updates": RIDER_UPDATES,
}

# The header line some trip files start with.
TRIP_HEADER = "trip_id,rideable_type,started_at,ended_at,start_station_id,end_station_id,member_id"
