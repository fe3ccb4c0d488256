"""Bikes in use at the same time: by one rider, and over the whole city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.plans.dimensions import parsed_trips
from ridemart.plans.quality import dedupe_trips

HOUR, DAY = 60, 24 * 60


def real_rides(trips: DataFrame) -> DataFrame:
    """Each trip once, if both times parse and it ends after it starts."""
    return parsed_trips(dedupe_trips(trips)).where(F.col("end_ts") > F.col("start_ts"))


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Pairs of trips in which one rider account rode two bikes at once, with the minutes they share.

    The later trip of a pair starts during the earlier one.  So each trip is laid out over the hours it covers
    (over days, if it is longer than one) and meets the trips of its rider that start in one of them.  Only trips
    close in time are compared, and the trips of a very busy account spread over many tasks.
    """
    minute = lambda ts: F.floor(T.epoch_seconds(ts) / 60)
    rides = real_rides(trips).where("member_id IS NOT NULL").select(
        "member_id", "trip_id", minute("start_ts").alias("start"), minute("end_ts").alias("end")
    )
    cell = lambda at, width: F.floor(at / width)
    width = F.when(F.col("end") - F.col("start") <= DAY, HOUR).otherwise(DAY)
    earlier = rides.select(
        "member_id", F.col("trip_id").alias("first_trip_id"), F.col("start").alias("first_start"),
        F.col("end").alias("first_end"), width.alias("width"),
        F.explode(F.sequence(cell(F.col("start"), width), cell(F.col("end") - 1, width))).alias("cell"),
    )
    later = rides.withColumn("width", F.explode(F.array(F.lit(HOUR), F.lit(DAY)))).withColumn(
        "cell", cell(F.col("start"), F.col("width"))
    )
    follows = (F.col("start") > F.col("first_start")) | (
        (F.col("start") == F.col("first_start")) & (F.col("trip_id") > F.col("first_trip_id"))
    )
    return earlier.join(later, ["member_id", "width", "cell"]).where(follows & (F.col("start") < F.col("first_end"))).select(
        "member_id",
        "first_trip_id",
        F.col("trip_id").alias("second_trip_id"),
        (F.least("first_end", "end") - F.col("start")).cast("double").alias("overlap_minutes"),
    )


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per day the greatest number of bikes in use at one moment, and the first such moment.

    Rides are cut at midnight, so that every day adds up on its own; takings and returns are summed per minute
    before they are put in order, which leaves at most 1,440 rows a day.
    """
    midnight = F.col("date").cast("timestamp_ntz")
    next_midnight = F.date_add("date", 1).cast("timestamp_ntz")
    last_date = F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 SECOND"))
    events = F.array(
        F.struct(F.greatest(F.col("start_ts"), midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("end_ts") < next_midnight, F.col("end_ts")).alias("at"), F.lit(-1).alias("change")),
    )
    changes = (
        real_rides(trips)
        .select("start_ts", "end_ts", F.explode(F.sequence(F.to_date("start_ts"), last_date)).alias("date"))
        .select("date", F.explode(events).alias("event"))
        .where("event.at IS NOT NULL")
        .groupBy("date", F.col("event.at").alias("at"))
        .agg(F.sum("event.change").alias("change"))
    )
    so_far = Window.partitionBy("date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    in_use = changes.withColumn("bikes", F.sum("change").over(so_far))
    first_highest = F.struct("bikes", (-T.epoch_seconds("at")).alias("earliness"))
    return in_use.groupBy("date").agg(
        F.max("bikes").alias("peak_bikes"), T.as_timestamp(F.max_by("at", first_highest)).alias("peak_at")
    )
