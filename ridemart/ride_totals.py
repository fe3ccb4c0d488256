"""Ride-time totals kept up to date from new and corrected trips alone.

Each run takes the files of the trips table and of the landed trip lines that no earlier run has counted, and works
out which trips they add or correct.  A corrected trip's earlier version is taken back and the new one added, as
signed changes to the totals of every report; the sum of all changes is the report.  A trip whose rider's membership
or birthday has changed counts as corrected too.

A run writes the versions it counted, its changes and the riders it knew, and commits them as :mod:`ridemart.runs`
describes.  A trip's version wins by the same order as in ``plans.ingest.merge_trip_uploads``, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart import runs, storage
from ridemart.functions import age as A
from ridemart.functions import time as T
from ridemart.plans.facts import rider_profile
from ridemart.sources.landing import TRIP_FIELDS, good_lines

REPORTS = {
    "weekday_hour": ("week_day_number", "start_hour"),
    "start_station": ("start_station_id",),
    "end_station": ("end_station_id",),
    "route": ("start_station_id", "end_station_id"),
    "age": ("age_at_ride",),
    "membership": ("is_member",),
}
GROUPS = {
    "week_day_number": "int", "start_hour": "int", "start_station_id": "string", "end_station_id": "string",
    "age_at_ride": "int", "is_member": "boolean",
}
VERSION = ["uploaded", "received_at", "file_name", "line_no", "end", *TRIP_FIELDS]


def offered_versions(trips: DataFrame, landing: DataFrame) -> DataFrame:
    """(trip_id, version): the greatest version of each trip among the given rows and lines."""
    rows = trips.select(*TRIP_FIELDS, F.lit(0).alias("uploaded"), T.parse_trip_time("ended_at").alias("end"))
    lines = good_lines(landing).withColumn("uploaded", F.lit(1))
    every = rows.unionByName(lines, allowMissingColumns=True)
    return every.groupBy("trip_id").agg(F.max(F.struct(*VERSION)).alias("version"))


def counted(versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Versions with what the reports group by."""
    trip = versions.select("trip_id", "version", "version.member_id").join(profiles, F.col("member_id") == F.col("rider_id"), "left")
    start, end = T.parse_trip_time("version.started_at"), T.parse_trip_time("version.ended_at")
    return trip.select(
        "trip_id", "version", T.duration_minutes(start, end).alias("minutes"),
        T.weekday_number(start).cast("int").alias("week_day_number"), F.hour(start).cast("int").alias("start_hour"),
        "version.start_station_id", "version.end_station_id",
        A.age_from_text("birthday_date", F.to_date(start)).alias("age_at_ride"), "is_member",
    )


def changes(trips: DataFrame) -> DataFrame:
    """Changes of all reports' totals from trips that are added (``sign`` 1) or taken back (-1)."""
    rows = [
        F.struct(F.lit(report).alias("report"), *[(F.col(g) if g in by else F.lit(None).cast(t)).alias(g) for g, t in GROUPS.items()])
        for report, by in REPORTS.items()
    ]
    signed = trips.select("sign", "minutes", F.explode(F.array(*rows)).alias("g")).select("g.*", "sign", "minutes")
    return signed.groupBy("report", *GROUPS).agg(
        F.sum("sign").alias("rides"), F.sum(F.when(F.col("minutes").isNotNull(), F.col("sign"))).alias("timed"),
        F.sum(F.col("sign") * F.col("minutes")).alias("minutes"),
    )


def update(trips: DataFrame, landing: DataFrame, riders: DataFrame, root: str) -> bool:
    """Count what is new since the last committed run under ``root``; returns whether there was anything."""
    spark = trips.sparkSession
    done = runs.committed(spark, root)
    new = runs.new_files([trips, landing], done)
    profiles = rider_profile(riders, ("is_member", "birthday_date"))
    known = runs.stored(spark, root, "riders", done)
    moved = profiles
    if known is not None:
        last = known.groupBy("rider_id").agg(F.max_by(F.struct("is_member", "birthday_date"), "number").alias("was"))
        now = F.struct("is_member", "birthday_date")
        both = profiles.join(last, "rider_id", "full").where(~now.eqNullSafe(F.col("was")))
        moved = both.select("rider_id", "is_member", "birthday_date")
    moved = moved.checkpoint()
    if not new and moved.isEmpty():
        return False

    run = storage.new_run_id()
    offered = offered_versions(trips.where(runs.within(new)), landing.where(runs.within(new)))
    before = runs.stored(spark, root, "versions", done)
    if before is None:
        after, undone = counted(offered, profiles), None
    else:
        # the last counted version of trips that the new files name or whose rider has changed
        offered = offered.checkpoint()
        of_moved = before.join(moved, F.col("version.member_id") == F.col("rider_id"), "left_semi")
        ids = of_moved.select("trip_id").union(offered.select("trip_id")).distinct().checkpoint()
        fields = [c for c in before.columns if c not in ("trip_id", "run", "number")]
        last = before.join(ids, "trip_id", "left_semi").groupBy("trip_id").agg(F.max_by(F.struct(*fields), "number").alias("was")).checkpoint()
        best = offered.union(last.select("trip_id", "was.version")).groupBy("trip_id").agg(F.max("version").alias("version"))
        content = F.struct(*fields)
        both = counted(best, profiles).join(last, "trip_id", "left").where(~content.eqNullSafe(F.col("was"))).checkpoint()
        after = both.select("trip_id", *fields)
        undone = both.where("was IS NOT NULL").select("trip_id", "was.*", F.lit(-1).alias("sign"))
    after.write.parquet(f"{root}/versions/run={run}")
    signed = spark.read.parquet(f"{root}/versions/run={run}").withColumn("sign", F.lit(1))
    changes(signed if undone is None else signed.unionByName(undone)).write.parquet(f"{root}/changes/run={run}")
    moved.write.parquet(f"{root}/riders/run={run}")
    runs.commit(spark, root, done, run, new)
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """The reports' totals so far: rides and minutes per group, without groups that corrections have emptied."""
    signed = runs.stored(spark, root, "changes", runs.committed(spark, root))
    summed = signed.groupBy("report", *GROUPS).agg(*[F.sum(c).alias(c) for c in ("rides", "timed", "minutes")])
    return summed.where("rides > 0").select("report", *GROUPS, "rides", F.when(F.col("timed") > 0, F.col("minutes")).alias("total_minutes"))
