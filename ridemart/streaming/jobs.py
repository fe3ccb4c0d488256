"""Streaming jobs over the files of a dataset's tables, each run up to what is there now.

``job(spark, base_dir) -> DataFrame`` reads the table's files as a stream.  Progress is kept per dataset under the
shared output folder, so the next run takes in only the files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemart import storage
from ridemart.sources.tables import load, table_path
from ridemart.streaming import changes, departures, trip_uploads, unpaid
from ridemart.streaming.common import run_to_end


def _root(spark: SparkSession, base_dir: str, name: str) -> str:
    return storage.table_location(spark, base_dir, f"streams/{name}")


def stream_trip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips table kept by continuous ingestion of landed trip files."""
    root = _root(spark, base_dir, "trip_ingest")
    for query in trip_uploads.start_trip_ingest(spark, table_path(base_dir, "trip_landing"), root):
        run_to_end(query)
    return trip_uploads.current_trips(spark, root)


def stream_quarantine_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live counts of quarantined trip lines per file and reason, to spot broken deliveries."""
    root = _root(spark, base_dir, "trip_ingest")
    run_to_end(trip_uploads.start_quarantine(spark, table_path(base_dir, "trip_landing"), root))
    run_to_end(trip_uploads.start_quarantine_counts(spark, root))
    return trip_uploads.quarantine_by_reason(spark, root)


def stream_minutes_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live ride minutes by start weekday over the latest version of each uploaded trip."""
    root = _root(spark, base_dir, "weekday_minutes")
    run_to_end(trip_uploads.start_weekday_minutes(spark, table_path(base_dir, "trip_landing"), root))
    return trip_uploads.weekday_minutes(spark, root)


def stream_station_hourly_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly departures per station by event time, without lines more than three days late."""
    root = _root(spark, base_dir, "hourly_departures")
    run_to_end(departures.start_hourly_departures(spark, table_path(base_dir, "trip_landing"), root))
    return departures.hourly_departures(spark, root)


def stream_rider_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current riders table under the rider change feed."""
    root = _root(spark, base_dir, "rider_upsert")
    run_to_end(changes.start_rider_upsert(spark, table_path(base_dir, "rider_updates"), root))
    return changes.current_riders(spark, load(spark, base_dir, "riders"), root)


def stream_spend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live payment totals per calendar month, each payment counted once."""
    root = _root(spark, base_dir, "spend_by_month")
    run_to_end(changes.start_spend_by_month(spark, table_path(base_dir, "payments"), root))
    return changes.spend_by_month(spark, root)


def stream_unpaid_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips that no payment has covered 30 days after they ended; those overdue today are also reported."""
    root = _root(spark, base_dir, "unpaid_trips")
    for query in unpaid.start_feeds(spark, {t: table_path(base_dir, t) for t in unpaid.REDUCED}, root):
        run_to_end(query)
    found = storage.write_table(unpaid.unpaid_trips(spark, root), f"{root}/unpaid")
    unpaid.report_overdue(spark, root, among=found)
    return found
