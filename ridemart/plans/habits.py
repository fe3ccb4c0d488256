"""What riders and their accounts do over time: outings, and how long accounts stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.functions import time as T
from ridemart.operators.sessions import with_session_start
from ridemart.plans.dimensions import parsed_trips
from ridemart.plans.quality import dedupe_trips
from ridemart.plans.rider_changes import base_riders

OUTING_GAP_MINUTES = 60


def rider_outings(trips: DataFrame, gap_minutes: int = OUTING_GAP_MINUTES) -> DataFrame:
    """Each rider's rides chained into outings: stations visited, time on the bike and time away in total.

    A ride continues an outing if it starts at most ``gap_minutes`` after all rides before it have ended.  Rides without
    rider or times, and rides that end before they start, are left out.  ``stations`` lists where the rides set off, in
    order, then where the last one ended.
    """
    rides = parsed_trips(dedupe_trips(trips)).where("member_id IS NOT NULL AND end_ts >= start_ts")
    rides = rides.select("member_id", "trip_id", "start_ts", "end_ts", "trip_duration_minutes", "start_station_id", "end_station_id")
    chained = with_session_start(rides, "member_id", [F.col("start_ts"), F.col("trip_id")], "start_ts", "end_ts", gap_minutes)
    stops = F.sort_array(F.collect_list(F.struct("start_ts", "trip_id", "start_station_id", "end_station_id")))
    outings = chained.groupBy("member_id", "session_start").agg(
        F.max("end_ts").alias("ended"), F.count("*").alias("trips"), F.sum("trip_duration_minutes").alias("ride_minutes"), stops.alias("stops")
    )
    last = F.element_at("stops", -1)["end_station_id"]
    return outings.select(
        "member_id", T.as_timestamp("session_start").alias("outing_start"), T.as_timestamp("ended").alias("outing_end"), "trips", "ride_minutes",
        T.minutes_between(F.col("session_start"), F.col("ended")).alias("total_minutes"),
        F.concat(F.col("stops.start_station_id"), F.array(last)).alias("stations"),
    )


def account_survival(riders: DataFrame, as_of=None) -> DataFrame:
    """Share of accounts still open after each month of membership, by the year they started (Kaplan-Meier estimate).

    An account counts as long as it has been watched: to its end, or to ``as_of`` (default: today) if it is still open
    then.  Open accounts thus lower neither the share nor, once they are no longer watched, the number at risk.
    Accounts that start later or end before they start are left out.
    """
    start, end, today = F.col("account_start_date"), F.col("account_end_date"), A.as_of_date(as_of)
    accounts = base_riders(riders).where((start <= today) & (end.isNull() | (end >= start)))
    closes = end.isNotNull() & (end <= today)
    month = F.months_between(F.when(closes, end).otherwise(today), start).cast("int") + 1
    counts = accounts.groupBy(F.year(start).alias("year_account_start_date"), month.alias("month")).agg(
        F.count("*").alias("leaving"), F.count(F.when(closes, 1)).alias("closed"))
    years = counts.groupBy("year_account_start_date").agg(F.max("month").alias("last"))
    every = years.select("year_account_start_date", F.explode(F.sequence(F.lit(1), "last")).alias("month"))
    by_year = Window.partitionBy("year_account_start_date").orderBy("month")  # a row for each month
    filled = every.join(counts, ["year_account_start_date", "month"], "left").fillna(0, ["leaving", "closed"])
    at_risk = F.sum("leaving").over(by_year.rowsBetween(0, Window.unboundedFollowing))
    return filled.withColumn("at_risk", at_risk).select(
        "year_account_start_date", "month", "at_risk", "closed",
        F.product(1 - F.col("closed") / F.col("at_risk")).over(by_year.rowsBetween(Window.unboundedPreceding, 0)).alias("share_open"),
    )
