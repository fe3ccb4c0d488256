"""Approximate summaries in one pass over the trips.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its mergeable quantile summaries (``percentile_approx``): both
are aggregate buffers of bounded size merged map-side, so a hot key never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.plans.dimensions import parsed_trips

# Relative standard deviation of the distinct-count sketches (1%): an
# estimate stays within 5% of the exact count with overwhelming probability.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_riders_by_station(trips: DataFrame) -> DataFrame:
    """Estimated distinct riders departing from each start station."""
    return (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(F.approx_count_distinct("member_id", DISTINCT_RSD).cast("double").alias("distinct_riders"))
    )


def approx_monthly_active_riders(trips: DataFrame) -> DataFrame:
    """Estimated distinct riders riding in each calendar month."""
    return (
        parsed_trips(trips)
        .where(F.col("member_id").isNotNull() & F.col("start_ts").isNotNull())
        .groupBy(T.month_start("start_ts").alias("month_start"))
        .agg(F.approx_count_distinct("member_id", DISTINCT_RSD).cast("double").alias("riders"))
    )


def approx_trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ride minutes per normalised bike type."""
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        parsed_trips(trips)
        .where(F.col("trip_duration_minutes").isNotNull())
        .groupBy(F.lower(F.trim("rideable_type")).alias("rideable_type"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select(
            "rideable_type", "rows",
            F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
        )
    )


def approx_heavy_routes(trips: DataFrame, share: float = 0.005) -> DataFrame:
    """Routes carrying at least ``share`` of all rides with a known route, with estimated ride counts.

    One aggregation counts the rides and sketches the most frequent routes. The sketch tracks 10,000
    routes, which keeps each estimate within 0.05% of all rides, so a cut at three quarters of ``share``
    misses no route above it and lets none below half of it through (for shares from 0.3% on).
    """
    known = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    top = f"approx_top_k(to_json(struct(start_station_id, end_station_id)), {int(2 / share)}, 10000)"
    found = known.agg(F.expr(top).alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("t"))
    route = F.from_json("t.item", "start_station_id string, end_station_id string").alias("r")
    return found.where(F.col("t.count") >= F.col("n") * share * 0.75).select(route, "t.count").select(
        "r.*", F.col("count").cast("double").alias("rides_estimate")
    )
