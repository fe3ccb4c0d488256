"""Continuous ingestion of landed trip files, and live minutes by weekday over it.

``start_trip_ingest`` runs two queries over the landing folder:

* ``quarantine``: failed lines with their reason, appended through Spark's
  exactly-once file sink, however late their file arrives;
* ``trip_versions``: a keyed upsert: a streaming ``groupBy(trip_id)`` keeps
  the winning line per trip (latest arrival, then file name, then line
  number) in the state store, and every micro-batch writes the keys it
  updated to its own batch folder.  ``current_trips`` reads the folders
  and keeps the greatest version per trip id, which is the trips table.

Repeated lines of a file listed twice cannot change a maximum, so the
upsert needs no de-duplication; the quarantine's copies are collapsed when
it is read, so neither keeps state for them.

``start_quarantine_counts`` follows the quarantine table and counts its lines per file and reason.

``start_weekday_minutes`` keeps the latest version of each trip in the same
way, reduced to its weekday and minutes; ``weekday_minutes`` adds them up,
so a corrected trip counts once, as corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ridemart.functions import time as T
from ridemart.operators.dedupe import greatest_per_key
from ridemart.sources.landing import TRIP_FIELDS, check_lines
from ridemart.sources.schemas import TRIP_LANDING
from ridemart.streaming.common import file_stream, read_batches, write_batch

UPLOAD_ORDER = ["received_at", "file_name", "line_no"]
_LANDED = {f.name: f for f in TRIP_LANDING.fields}
QUARANTINE = StructType(
    [_LANDED["file_name"], _LANDED["line_no"], _LANDED["line"], StructField("reason", StringType()), _LANDED["received_at"]]
)


def checked_stream(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Landed lines as a stream, each line checked."""
    return check_lines(file_stream(spark, landing_folder, TRIP_LANDING))


def _trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_quarantine(spark: SparkSession, landing_folder: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps failed lines with their reason."""
    failed = checked_stream(spark, landing_folder).where(~F.col("good")).select(*[f.name for f in QUARANTINE.fields])
    return _trigger(
        failed.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .option("path", f"{root}/quarantine")
        .outputMode("append"),
        available_now,
    ).start()


def start_trip_ingest(spark: SparkSession, landing_folder: str, root: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start the quarantine and keyed-upsert queries; state and progress live under ``root``."""
    winners = (
        checked_stream(spark, landing_folder).where(F.col("good"))
        .groupBy("trip_id")
        .agg(F.max(F.struct(*UPLOAD_ORDER, *[c for c in TRIP_FIELDS if c != "trip_id"])).alias("__w"))
        .select("trip_id", "__w.*")
    )
    upserts = _trigger(
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/trip_versions")
        .foreachBatch(lambda df, batch_id: write_batch(df, root, "trip_versions", batch_id)),
        available_now,
    )
    return [start_quarantine(spark, landing_folder, root, available_now), upserts.start()]


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    """The ingested trips table: one row per trip id, the winning upload's fields and lineage."""
    versions = read_batches(spark, root, "trip_versions")
    order = [F.col(c) for c in UPLOAD_ORDER]
    return greatest_per_key(versions, ["trip_id"], order, [*TRIP_FIELDS, "file_name", "received_at"])


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines the ingest quarantined, each once, as committed by the file sink."""
    return spark.read.parquet(f"{root}/quarantine").dropDuplicates(["file_name", "line_no"])


def start_quarantine_counts(spark: SparkSession, root: str, available_now: bool = True) -> StreamingQuery:
    """Count the lines that the ingest under ``root`` quarantines, each file's line once however often it arrives.

    The quarantine table is itself read as a stream.  Every micro-batch writes the counts of the lines it sees for
    the first time; ``quarantine_by_reason`` adds them up.
    """
    lines = file_stream(spark, f"{root}/quarantine", QUARANTINE).dropDuplicates(["file_name", "line_no"])

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
        write_batch(counts, root, "quarantine_counts", batch_id)

    w = lines.writeStream.option("checkpointLocation", f"{root}/_checkpoints/quarantine_counts").foreachBatch(count)
    return _trigger(w, available_now).start()


def quarantine_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines so far per file and reason."""
    counts = read_batches(spark, root, "quarantine_counts")
    if counts is None:
        return spark.createDataFrame([], "file_name string, reason string, lines long")
    return counts.groupBy("file_name", "reason").agg(F.sum("lines").alias("lines"))


def start_weekday_minutes(spark: SparkSession, landing_folder: str, root: str,
                          available_now: bool = True) -> StreamingQuery:
    """Live rides and minutes per start weekday over the latest version of each uploaded trip."""
    good = checked_stream(spark, landing_folder).where(F.col("good"))
    minutes = T.duration_minutes(T.parse_trip_time("started_at"), T.parse_trip_time("ended_at"))
    version = F.struct(*UPLOAD_ORDER, T.weekday_name(T.parse_trip_time("started_at")).alias("week_day_name"), minutes.alias("minutes"))
    winners = good.groupBy("trip_id").agg(F.max(version).alias("__w")).select("trip_id", "__w.*")
    w = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/weekday_minutes")
        .foreachBatch(lambda df, batch_id: write_batch(df, root, "weekday_versions", batch_id))
    )
    return _trigger(w, available_now).start()


def weekday_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: rides and summed minutes per start weekday (null group for unparsed starts)."""
    versions = read_batches(spark, root, "weekday_versions")
    order = [F.col(c) for c in UPLOAD_ORDER]
    latest = greatest_per_key(versions, ["trip_id"], order, ["week_day_name", "minutes"])
    return latest.groupBy("week_day_name").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("minutes").alias("trip_duration_minutes_sum")
    )
