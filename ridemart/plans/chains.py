"""Sequences of stations from which many riders set off one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart import storage
from ridemart.operators.sequence import sequence_within_key
from ridemart.plans.dimensions import parsed_trips
from ridemart.plans.quality import dedupe_trips

FEWEST_RIDERS = 10


def frequent_station_chains(trips: DataFrame, least_riders: int = FEWEST_RIDERS) -> DataFrame:
    """(stations, riders, occurrences): chains of two or more start stations, directly after each other in a rider's
    trips, that occur with at least ``least_riders`` riders.

    Chains grow by one station a round.  Every part of a frequent chain is frequent itself, so a longer one can only
    begin where two frequent ones overlap: each round joins every occurrence with the one a trip later and keeps those
    whose chain is still frequent.  The rounds end with the longest chain.  Trips without a station break a chain.
    """
    starts = parsed_trips(dedupe_trips(trips)).where("member_id IS NOT NULL AND start_ts IS NOT NULL").select("member_id", "start_ts", "trip_id", "start_station_id")
    placed = sequence_within_key(starts, "member_id", [F.col("start_ts"), F.col("trip_id")], "start_station_id", number="place", following="next")
    found = storage.stored_once(placed.where("start_station_id IS NOT NULL AND next IS NOT NULL").select("member_id", "place", F.array("start_station_id", "next").alias("stations")), "chains")
    frequent = []
    while True:
        # once per rider first, so that the riders of a common chain don't gather in one task
        per_rider = found.groupBy("stations", "member_id").agg(F.count("*").alias("n"))
        counts = per_rider.groupBy("stations").agg(F.count("*").alias("riders"), F.sum("n").alias("occurrences")).where(F.col("riders") >= least_riders).checkpoint()
        if frequent and counts.isEmpty():
            return reduce(DataFrame.union, frequent)
        frequent.append(counts)
        kept = found.join(counts.select("stations"), "stations", "left_semi")
        kept = storage.stored_once(kept, "chains")
        following = kept.select("member_id", (F.col("place") - 1).alias("place"), F.element_at("stations", -1).alias("next"))
        found = storage.stored_once(kept.join(following, ["member_id", "place"]).select("member_id", "place", F.concat("stations", F.array("next")).alias("stations")), "chains")
