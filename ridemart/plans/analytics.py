"""Operational analytics over trips, riders, stations and payments.

Demand by station, hour and bike type; station flows for rebalancing;
routes; distances and speeds; rider activity, retention and lifetime
value.  All are grouped aggregations, joins against de-duplicated lookups
or small per-group windows; none compares all pairs of anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.functions.geo import haversine_km
from ridemart.operators.dedupe import greatest_per_key
from ridemart.operators.histogram import equal_width_histogram
from ridemart.operators.lookup import consensus
from ridemart.operators.measures import money
from ridemart.operators.sequence import sequence_within_key
from ridemart.operators.spatial import k_nearest
from ridemart.plans.dimensions import dim_riders, parsed_trips
from ridemart.plans.rider_changes import base_riders
from ridemart.plans.rider_changes import RIDER_COLUMNS


def rider_age_histogram(spark: SparkSession, riders: DataFrame, as_of=None) -> DataFrame:
    """Riders' current ages in ten equal-width bins (every riders row counts)."""
    return equal_width_histogram(spark, dim_riders(riders, as_of), "age", 10, "riders")


def membership_share_by_station(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Member, casual and unknown rides per start station, with the member share."""
    member = consensus(riders, "rider_id", ["is_member"]).select(F.col("rider_id").alias("__rid"), "is_member")
    rides = trips.where(F.col("start_station_id").isNotNull()).join(
        member, F.col("member_id") == F.col("__rid"), "left"
    )
    counts = rides.groupBy("start_station_id").agg(
        F.count(F.when(F.col("is_member"), 1)).alias("member_rides"),
        F.count(F.when(~F.col("is_member"), 1)).alias("casual_rides"),
        F.count(F.when(F.col("is_member").isNull(), 1)).alias("unknown_rides"),
    )
    known = F.col("member_rides") + F.col("casual_rides")
    return counts.withColumn(
        "member_share", F.when(known > 0, F.col("member_rides").cast("double") / known)
    )


def revenue_per_minute_monthly(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Money taken and ride minutes per calendar month, and their ratio."""
    pay = (
        payments.where(F.col("date").isNotNull())
        .groupBy(T.month_start("date").alias("month_start"))
        .agg(F.sum("amount").alias("__amount"))
    )
    ride = (
        parsed_trips(trips)
        .where(F.col("start_ts").isNotNull())
        .groupBy(T.month_start("start_ts").alias("month_start"))
        .agg(F.sum("trip_duration_minutes").alias("__minutes"))
    )
    joined = pay.join(ride, "month_start", "full")
    amount = money(F.coalesce(F.col("__amount"), F.lit(0)))
    minutes = F.coalesce(F.col("__minutes"), F.lit(0.0))
    return joined.select(
        "month_start",
        amount.alias("amount"),
        minutes.alias("minutes"),
        F.when(minutes != 0, amount.cast("double") / minutes).alias("amount_per_minute"),
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of rides from each start station that end where they started."""
    return (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), 1)).alias("round_trips"),
        )
        .withColumn("share", F.col("round_trips").cast("double") / F.col("rides"))
    )


def monthly_active_riders(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct riders who rode and who paid per calendar month."""
    riding = (
        parsed_trips(trips)
        .where(F.col("start_ts").isNotNull() & F.col("member_id").isNotNull())
        .groupBy(T.month_start("start_ts").alias("month_start"))
        .agg(F.count_distinct("member_id").alias("__riding"))
    )
    paying = (
        payments.where(F.col("date").isNotNull() & F.col("rider_id").isNotNull())
        .groupBy(T.month_start("date").alias("month_start"))
        .agg(F.count_distinct("rider_id").alias("__paying"))
    )
    return riding.join(paying, "month_start", "full").select(
        "month_start",
        F.coalesce(F.col("__riding"), F.lit(0)).cast("long").alias("riding_riders"),
        F.coalesce(F.col("__paying"), F.lit(0)).cast("long").alias("paying_riders"),
    )


def rider_lifetime_summary(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rider account: trips, first and last ride, minutes, payments and money spent."""
    ids = riders.where(F.col("rider_id").isNotNull()).select("rider_id").distinct()
    ride = (
        parsed_trips(trips)
        .where(F.col("member_id").isNotNull())
        .groupBy(F.col("member_id").alias("rider_id"))
        .agg(
            F.count(F.lit(1)).alias("__trips"),
            F.min("start_ts").alias("__first"),
            F.max("start_ts").alias("__last"),
            F.sum("trip_duration_minutes").alias("__minutes"),
        )
    )
    pay = (
        payments.where(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(F.count(F.lit(1)).alias("__payments"), F.sum("amount").alias("__amount"))
    )
    return ids.join(ride, "rider_id", "left").join(pay, "rider_id", "left").select(
        "rider_id",
        F.coalesce(F.col("__trips"), F.lit(0)).cast("long").alias("trips"),
        T.as_timestamp("__first").alias("first_trip_at"),
        T.as_timestamp("__last").alias("last_trip_at"),
        F.coalesce(F.col("__minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.col("__payments"), F.lit(0)).cast("long").alias("payments"),
        money(F.coalesce(F.col("__amount"), F.lit(0))).alias("amount"),
    )


def station_daily_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    p = parsed_trips(trips)
    dep = (
        p.where(F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("__dep"))
    )
    arr = (
        p.where(F.col("end_station_id").isNotNull() & F.col("end_ts").isNotNull())
        .groupBy(F.col("end_station_id").alias("station_id"), F.to_date("end_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("__arr"))
    )
    departures = F.coalesce(F.col("__dep"), F.lit(0)).cast("long")
    arrivals = F.coalesce(F.col("__arr"), F.lit(0)).cast("long")
    return dep.join(arr, ["station_id", "date"], "full").select(
        "station_id", "date", departures.alias("departures"), arrivals.alias("arrivals"),
        (arrivals - departures).alias("net_flow"),
    )


def station_rebalancing_need(trips: DataFrame) -> DataFrame:
    """Bikes a station has gained or lost since its first day, per station and day."""
    so_far = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return station_daily_flow(trips).select(
        "station_id", "date", "net_flow", F.sum("net_flow").over(so_far).alias("cumulative_net_flow")
    )


def account_growth_monthly(riders: DataFrame) -> DataFrame:
    """Rider accounts opened, closed and open at the end of each calendar month, empty months included.

    An account leaves the open ones in the month it ends, or at once if it ends before it starts.
    """
    start, end = F.col("account_start_date"), F.col("account_end_date")
    event = lambda day, *counts: F.struct(T.month_start(day).alias("month_start"), *[F.lit(c).alias(n) for n, c in zip(("o", "c", "d"), counts)])
    events = F.array(event(start, 1, 0, 1), event(end, 0, 1, 0), event(F.when(end.isNotNull(), F.greatest(start, end)), 0, 0, -1))
    months = (
        base_riders(riders).where(start.isNotNull())
        .select(F.explode(events).alias("e")).select("e.*").where("month_start IS NOT NULL")
        .groupBy("month_start").agg(F.sum("o").alias("o"), F.sum("c").alias("c"), F.sum("d").alias("d"))
    )
    every = months.agg(F.min("month_start").alias("a"), F.max("month_start").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)  # a row for each month
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return every.join(months, "month_start", "left").select(
        "month_start", count("o").alias("opened"), count("c").alias("closed"), F.sum(count("d")).over(so_far).alias("open_accounts")
    )


def top_routes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most ridden routes of each calendar month (ties by start, then end id)."""
    routes = (
        parsed_trips(trips)
        .where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
               & F.col("start_ts").isNotNull())
        .groupBy(T.month_start("start_ts").alias("month_start"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    w = Window.partitionBy("month_start").orderBy(
        F.col("rides").desc(), F.col("start_station_id"), F.col("end_station_id")
    )
    return (
        routes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month_start", F.col("rank").cast("int").alias("rank"), "start_station_id", "end_station_id", "rides")
    )


def station_coordinates(stations: DataFrame) -> DataFrame:
    """Station ids whose rows all agree on non-null longitude and latitude: (station_id, lat, lon)."""
    c = consensus(stations, "station_id", ["longitude", "latitude"])
    return c.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "station_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    )


def trip_distance_speed(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Great-circle distance between a trip's stations and its average speed."""
    coords = station_coordinates(stations)
    start = coords.select(F.col("station_id").alias("__s"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon"))
    end = coords.select(F.col("station_id").alias("__e"), F.col("lat").alias("__elat"), F.col("lon").alias("__elon"))
    p = (
        parsed_trips(trips)
        .join(start, F.col("start_station_id") == F.col("__s"))
        .join(end, F.col("end_station_id") == F.col("__e"))
    )
    dist = haversine_km(F.col("__slat"), F.col("__slon"), F.col("__elat"), F.col("__elon"))
    minutes = F.col("trip_duration_minutes")
    return p.select(
        "trip_id",
        dist.alias("distance_km"),
        minutes.alias("trip_duration_minutes"),
        F.when(minutes > 0, dist / (minutes / 60.0)).alias("speed_kmh"),
    )


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """For each station with coordinates, its ``k`` nearest other stations."""
    points = station_coordinates(stations).select(F.col("station_id").alias("id"), "lat", "lon")
    return k_nearest(points, k).select(
        F.col("id").alias("station_id"), "rank", "neighbor_id", "distance_km"
    )


def rides_rolling_7day(trips: DataFrame) -> DataFrame:
    """Daily rides with the trailing seven-day average, every date of the range included.

    The trailing sum is computed by letting each day's count contribute to
    itself and the six following days (an explode and a grouped sum), so no
    window has to run over the whole series in one task.
    """
    daily = (
        parsed_trips(trips)
        .where(F.col("start_ts").isNotNull())
        .groupBy(F.to_date("start_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    spine = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    trailing = (
        daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "date", "rides")
        .groupBy(F.date_add("date", F.col("k")).alias("date"))
        .agg(F.sum("rides").alias("__sum7"))
    )
    return (
        spine.join(daily, "date", "left")
        .join(trailing, "date", "left")
        .select(
            "date",
            F.coalesce(F.col("rides"), F.lit(0)).cast("long").alias("rides"),
            (F.coalesce(F.col("__sum7"), F.lit(0)) / 7.0).alias("rides_7d_avg"),
        )
    )


def rider_trip_sequence(trips: DataFrame) -> DataFrame:
    """Each rider's trips numbered in time order with minutes since the previous trip.

    Numbering goes through ``sequence_within_key``, so a rider with a large
    share of all trips is numbered by many tasks.
    """
    p = parsed_trips(trips).where(F.col("member_id").isNotNull() & F.col("start_ts").isNotNull())
    order = [F.col("start_ts").asc(), F.col("trip_id").asc_nulls_first(), F.col("end_ts").asc_nulls_first()]
    seq = sequence_within_key(
        p.select("member_id", "trip_id", "start_ts", "end_ts"), "member_id", order, "start_ts",
        number="trip_number", previous="__prev_start", following="__next_start",
    )
    return seq.select(
        "member_id",
        "trip_number",
        "trip_id",
        T.as_timestamp("start_ts").alias("started_at"),
        T.minutes_between(F.col("__prev_start"), F.col("start_ts")).alias("minutes_since_previous"),
    )


def rider_cohort_retention(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Riders of each account-start-month cohort active in each later month."""
    base = greatest_per_key(riders, ["rider_id"], [], RIDER_COLUMNS)
    cohorts = base.where(F.col("account_start_date").isNotNull()).select(
        "rider_id", T.month_start("account_start_date").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        parsed_trips(trips)
        .where(F.col("member_id").isNotNull() & F.col("start_ts").isNotNull())
        .select(F.col("member_id").alias("rider_id"), T.month_start("start_ts").alias("__month"))
        .distinct()
    )
    offset = (
        (F.year("__month") - F.year("cohort_month")) * 12 + F.month("__month") - F.month("cohort_month")
    ).cast("int")
    return (
        cohorts.join(active, "rider_id")
        .withColumn("month_offset", offset)
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_riders"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "active_riders", "cohort_size")
    )


def inactive_riders(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Rider ids with neither a trip nor a payment."""
    ids = riders.where(F.col("rider_id").isNotNull()).select("rider_id").distinct()
    riding = trips.where(F.col("member_id").isNotNull()).select(F.col("member_id").alias("rider_id")).distinct()
    paying = payments.where(F.col("rider_id").isNotNull()).select("rider_id").distinct()
    return ids.join(riding, "rider_id", "left_anti").join(paying, "rider_id", "left_anti")


def hourly_demand_by_type(trips: DataFrame) -> DataFrame:
    """Rides per normalised bike type, start weekday and start hour."""
    return (
        parsed_trips(trips)
        .where(F.col("start_ts").isNotNull())
        .groupBy(
            F.lower(F.trim("rideable_type")).alias("rideable_type"),
            T.weekday_number("start_ts").alias("week_day_number"),
            F.hour("start_ts").cast("int").alias("start_hour"),
        )
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def station_peak_hour(trips: DataFrame) -> DataFrame:
    """Busiest departure hour of each start station (ties to the earliest hour)."""
    hourly = (
        parsed_trips(trips)
        .where(F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull())
        .groupBy("start_station_id", F.hour("start_ts").alias("__hour"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = hourly.groupBy("start_station_id").agg(
        F.max(F.struct(F.col("__n"), (-F.col("__hour")).alias("__neg_hour"))).alias("__best")
    )
    return best.select(
        "start_station_id",
        (-F.col("__best.__neg_hour")).cast("int").alias("peak_hour"),
        F.col("__best.__n").alias("departures"),
    )
