"""How many riders stations have in common, from small summaries instead of lists of riders.

A station's summary is a theta sketch: the smallest hashes of its riders, at most 8,192 of them.  Sketches can be united
without counting anybody twice, so summaries of new trips are added to the stored ones, and two stations are compared by
their sketches alone.  The estimates of a union are within 5% in all but one case in ten thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SIZE = 13
# Stations are dealt into so many blocks, whose pairs are compared in groups of their own.
BLOCKS = 16


def summaries(trips: DataFrame) -> DataFrame:
    """(station_id, riders): a sketch of the riders who set off from each station."""
    known = trips.where("start_station_id IS NOT NULL AND member_id IS NOT NULL")
    return known.groupBy(F.col("start_station_id").alias("station_id")).agg(F.theta_sketch_agg("member_id", LOG_SIZE).alias("riders"))


def merged(parts: DataFrame) -> DataFrame:
    """One summary per station from those of several deliveries."""
    return parts.groupBy("station_id").agg(F.theta_union_agg("riders", LOG_SIZE).alias("riders"))


def shared_riders(stations: DataFrame) -> DataFrame:
    """(station_id, other_station_id, shared_riders, all_riders) for each pair of summaries, the smaller id first."""
    block = F.pmod(F.xxhash64("station_id"), F.lit(BLOCKS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    a = stations.select("station_id", "riders", block.alias("a"), every.alias("b"))
    b = stations.select(F.col("station_id").alias("other_station_id"), F.col("riders").alias("others"), block.alias("b"), every.alias("a"))
    pairs = a.join(b, ["a", "b"]).where("station_id < other_station_id")
    return pairs.select(
        "station_id", "other_station_id", F.theta_sketch_estimate(F.theta_intersection("riders", "others")).cast("double").alias("shared_riders"),
        F.theta_sketch_estimate(F.theta_union("riders", "others", LOG_SIZE)).cast("double").alias("all_riders"),
    )
