"""Stations and days with unusually many or few departures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.plans.quality import dedupe_trips

WEEKS = 8
FEWEST_DAYS = 4


def _median(values: Column) -> Column:
    """Median of an array without nulls; the mean of both middle values for an even number."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def demand_anomalies(trips: DataFrame, weeks: int = WEEKS, least_score: float = 5.0) -> DataFrame:
    """Days on which a station had far more or fewer departures than on the same weekday in the weeks around.

    What is expected is the median over the same weekday up to ``weeks`` weeks before and after, on days with any
    ride at all; a day with fewer than four such days isn't judged.  The score sets the difference against the
    station's usual one, also a median.  So neither a past outlier nor a wrong date moves what counts as usual.
    """
    day = F.to_date(T.parse_trip_time("started_at")).alias("date")
    counts = dedupe_trips(trips).select("start_station_id", day).where("start_station_id IS NOT NULL AND date IS NOT NULL")
    counts = counts.groupBy("start_station_id", "date").agg(F.count("*").alias("departures")).checkpoint()
    days = [r.date for r in counts.select("date").distinct().collect()]  # one value per calendar day with rides
    every = counts.select("start_station_id").distinct().select("start_station_id", F.explode(F.lit(days) if days else F.array().cast("array<date>")).alias("date"))
    filled = every.join(counts, ["start_station_id", "date"], "left").fillna(0, ["departures"])
    number = F.datediff("date", F.lit("1970-01-01").cast("date"))
    same_weekday = Window.partitionBy("start_station_id", F.pmod(number, F.lit(7))).orderBy(F.floor(number / 7))
    around = [F.collect_list("departures").over(same_weekday.rangeBetween(*r)) for r in ((-weeks, -1), (1, weeks))]
    judged = filled.withColumn("around", F.concat(*around)).where(F.size("around") >= FEWEST_DAYS).withColumn("expected", _median(F.col("around"))).drop("around")
    off = F.col("departures") - F.col("expected")
    usual = judged.groupBy("start_station_id").agg(F.greatest(F.percentile(F.abs(off), 0.5), F.lit(1.0)).alias("spread"))
    scored = judged.join(usual, "start_station_id").withColumn("score", off / F.col("spread"))
    return scored.where(F.abs("score") > least_score).select("start_station_id", "date", "departures", "expected", "score")
