"""Hourly departures per station from streamed uploads, by event time, with a lateness cut-off.

All lines received at the same time form one arrival, in however many files
and micro-batches they come.  A line is late if its event time (parsed
start) lies more than the allowed lateness (three days) before the latest
event time of all strictly earlier arrivals; late lines are dropped and
counted.  The rest are counted per start station and hour window.

Each micro-batch writes what the next one needs to know: the latest event
time of each arrival of the past day, and one row for all older ones.  A
replayed batch reads the same entry as the first time and writes the same
counts.  Copies of a line (a file listed twice) arrive together, so they are
removed inside the micro-batch without keeping state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemart import storage
from ridemart.functions import time as T
from ridemart.sources.landing import check_lines
from ridemart.sources.schemas import TRIP_LANDING
from ridemart.streaming.common import file_stream, read_batches, write_batch

ALLOWED_LATENESS_HOURS = 72


RECENT = "INTERVAL 1 DAY"
MARKS = "received_at timestamp, newest timestamp_ntz"


def _earlier_marks(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """(received_at, newest) of the arrivals before this micro-batch, as the previous one left them."""
    marks = storage.read_table(spark, f"{root}/watermarks/batch_id={batch_id - 1}") if batch_id else None
    return spark.createDataFrame([], MARKS) if marks is None else marks.select("received_at", "newest")


def start_hourly_departures(spark: SparkSession, landing_folder: str, root: str,
                            available_now: bool = True) -> StreamingQuery:
    """Count departures per (start station, hour) from landed files."""
    good = check_lines(file_stream(spark, landing_folder, TRIP_LANDING)).where(F.col("good"))
    events = good.select(
        "file_name", "line_no", "received_at", "start_station_id",
        T.parse_trip_time("started_at").alias("event_time"),
    ).where(F.col("event_time").isNotNull())

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["file_name", "line_no"]).cache()
        new = batch.groupBy("received_at").agg(F.max("event_time").alias("newest"))
        marks = _earlier_marks(spark, root, batch_id).unionByName(new)
        marks = marks.groupBy("received_at").agg(F.max("newest").alias("newest")).cache()
        # a row for each arrival of about a day, not for each line
        earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        cutoff = F.max("newest").over(earlier) - F.expr(f"INTERVAL {ALLOWED_LATENESS_HOURS} HOURS")
        judged = batch.join(marks.select("received_at", cutoff.alias("cutoff")), "received_at")
        late = F.coalesce(F.col("event_time") < F.col("cutoff"), F.lit(False))
        write_batch(judged.where(late).agg(F.count(F.lit(1)).alias("late_rows")), root, "late_rows", batch_id)
        counts = (
            judged.where(~late & F.col("start_station_id").isNotNull())
            .groupBy("start_station_id", F.date_trunc("hour", "event_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("departures"))
        )
        write_batch(counts, root, "departure_partials", batch_id)
        last = marks.select(F.max("received_at")).scalar()
        old = F.col("received_at") < last - F.expr(RECENT)
        kept = marks.where(old).agg(F.max("received_at").alias("received_at"), F.max("newest").alias("newest"))
        write_batch(kept.where("received_at IS NOT NULL").unionByName(marks.where(~old)).coalesce(1), root, "watermarks", batch_id)
        marks.unpersist()
        batch.unpersist()

    w = (
        events.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/hourly_departures")
        .foreachBatch(process)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def hourly_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures per (start station, hour window), windows still open included."""
    partials = read_batches(spark, root, "departure_partials")
    return partials.groupBy("start_station_id", "window_start").agg(
        F.sum("departures").cast("long").alias("departures")
    ).select("start_station_id", F.col("window_start").cast("timestamp").alias("window_start"), "departures")


def late_rows(spark: SparkSession, root: str) -> int:
    """How many lines were dropped as later than the watermark."""
    late = read_batches(spark, root, "late_rows")
    return 0 if late is None else int(late.agg(F.sum("late_rows")).first()[0] or 0)
