"""Validation and cleanup of the raw feeds.

Profiles, referential checks, row-level flags and deduplication.  Each
check is a grouped aggregation or a join against a de-duplicated key set,
so repeated keys are reduced map-side before any shuffle and no check ever
gathers a key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ridemart.functions import time as T
from ridemart.operators.dedupe import greatest_per_key
from ridemart.operators.lookup import distinct_keys
from ridemart.plans.dimensions import parsed_trips
from ridemart.sources.schemas import PAYMENTS, TRIPS


def _as_text(df: DataFrame, column: str) -> F.Column:
    """A column's values as canonical text, so values of any type can share one aggregation.

    Floating-point zeros are folded first, so -0.0 and 0.0 count as one value.
    """
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        c = F.when(c == 0, F.lit(0.0).cast(df.schema[column].dataType)).otherwise(c)
    return c.cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of every table.

    Every row of every table is unpivoted into (table, column, value) cells
    in one pipeline; the cells are counted per distinct value (combined
    map-side, so a value repeated across partitions crosses the shuffle
    once per partition), and a second small aggregation turns the counts
    into rows, nulls and distinct values per column.  A spine of all
    (table, column) pairs keeps columns of empty tables in the result.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = None
    spine_rows = []
    for table, df in tables.items():
        entries = [
            F.struct(F.lit(c.lower()).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns
        ]
        part = df.select(F.lit(table.lower()).alias("table_name"), F.explode(F.array(*entries)).alias("__c")).select(
            "table_name", "__c.column_name", "__c.value"
        )
        cells = part if cells is None else cells.unionByName(part)
        spine_rows += [(table.lower(), c.lower()) for c in df.columns]
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    spine = spark.createDataFrame(spine_rows, "table_name string, column_name string").select(
        "table_name", "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("__n")
    )
    return (
        per_value.unionByName(spine)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("__n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("__n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
    )


def _orphans(source: str, df: DataFrame, column: str, targets: DataFrame, target_key: str) -> DataFrame:
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = targets.where(F.col(target_key).isNotNull()).select(F.col(target_key).alias("__k")).distinct()
    return values.join(keys, F.col("__v") == F.col("__k"), "left_anti").select(
        F.lit(source).alias("source"), F.col("__v").cast("string").alias("missing_value"), "rows"
    )


def orphan_references(trips: DataFrame, payments: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Reference values that match no rider or station, with how many rows carry each.

    Values are counted first and only the distinct values meet the key set,
    so a heavily repeated value costs one row in the anti join.
    """
    return (
        _orphans("trips.member_id", trips, "member_id", riders, "rider_id")
        .unionByName(_orphans("payments.rider_id", payments, "rider_id", riders, "rider_id"))
        .unionByName(_orphans("trips.start_station_id", trips, "start_station_id", stations, "station_id"))
        .unionByName(_orphans("trips.end_station_id", trips, "end_station_id", stations, "station_id"))
    )


def trip_quality_flags(trips: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per trips row with at least one quality flag raised (repeats kept)."""
    known_station = distinct_keys(stations, "station_id", "__sid", "__known")
    start_known = known_station.select(F.col("__sid").alias("__ss"), F.col("__known").alias("__start_known"))
    end_known = known_station.select(F.col("__sid").alias("__es"), F.col("__known").alias("__end_known"))
    known_rider = distinct_keys(riders, "rider_id", "__rid", "__rider_known")
    p = (
        parsed_trips(trips)
        .withColumn("__iso", T.parse_iso_time("started_at"))
        .join(start_known, F.col("start_station_id") == F.col("__ss"), "left")
        .join(end_known, F.col("end_station_id") == F.col("__es"), "left")
        .join(known_rider, F.col("member_id") == F.col("__rid"), "left")
    )
    d = F.col("trip_duration_minutes")

    def flag(c):
        return F.coalesce(c, F.lit(False))

    flags = {
        "bad_start": flag(F.col("started_at").isNotNull() & F.col("start_ts").isNull()),
        "bad_end": flag(F.col("ended_at").isNotNull() & F.col("end_ts").isNull()),
        "iso_start": flag(F.col("__iso").isNotNull()),
        "negative_duration": flag(d < 0),
        "zero_duration": flag(d == 0),
        "over_one_day": flag(d > 1440),
        "unknown_start_station": flag(F.col("start_station_id").isNotNull() & F.col("__start_known").isNull()),
        "unknown_end_station": flag(F.col("end_station_id").isNotNull() & F.col("__end_known").isNull()),
        "unknown_member": flag(F.col("member_id").isNotNull() & F.col("__rider_known").isNull()),
        "missing_member": F.col("member_id").isNull(),
    }
    any_flag = None
    for c in flags.values():
        any_flag = c if any_flag is None else (any_flag | c)
    return p.select("trip_id", *[c.alias(n) for n, c in flags.items()]).where(any_flag)


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Trip ids carried by more than one row: copies and distinct versions (nulls equal)."""
    versions = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy("trip_id")
        .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id: the latest parsed end wins, then the greatest row in column order."""
    cols = [f.name for f in TRIPS.fields]
    return greatest_per_key(trips, ["trip_id"], [T.parse_trip_time("ended_at")], cols)


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id: the greatest row by date, amount, rider id (nulls lowest)."""
    cols = [f.name for f in PAYMENTS.fields]
    return greatest_per_key(payments, ["payment_id"], [F.col("date"), F.col("amount"), F.col("rider_id")], cols)
