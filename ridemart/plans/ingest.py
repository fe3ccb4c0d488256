"""Trip uploads: merging landed trips into the trips table and reporting on files.

``merge_trip_uploads`` is an upsert by trip id written as one grouped
``max``: every candidate row (table rows and uploaded lines) gets an
ordering key, and the greatest wins.  Uploads outrank table rows; among
uploads the latest arrival, then file name, then line number wins; among
table rows the latest parseable end time, then the greatest row.  A max is
idempotent, so merging the same uploads again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.operators.dedupe import greatest_per_key
from ridemart.sources.landing import TRIP_FIELDS


def merge_trip_uploads(trips: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per trip id of the table or the uploads, the latest upload winning."""
    table_rows = trips.select(
        *TRIP_FIELDS,
        F.lit(0).alias("__src"),
        F.lit(None).cast("timestamp").alias("__received"),
        F.lit(None).cast("string").alias("__file"),
        F.lit(None).cast("int").alias("__line"),
        T.parse_trip_time("ended_at").alias("__end"),
    )
    upload_rows = uploads.select(
        *TRIP_FIELDS,
        F.lit(1).alias("__src"),
        F.col("received_at").alias("__received"),
        F.col("file_name").alias("__file"),
        F.col("line_no").alias("__line"),
        F.lit(None).cast("timestamp_ntz").alias("__end"),
    )
    order = [F.col(c) for c in ("__src", "__received", "__file", "__line", "__end")]
    return greatest_per_key(table_rows.unionByName(upload_rows), ["trip_id"], order, TRIP_FIELDS)


def latest_upload_per_trip(uploads: DataFrame) -> DataFrame:
    """Per trip id, the uploaded line with the latest arrival, then file name, then line number."""
    order = [F.col("received_at"), F.col("file_name"), F.col("line_no")]
    return greatest_per_key(uploads, ["trip_id"], order, [*TRIP_FIELDS, "file_name", "received_at"])


def upload_lateness_by_file(checked: DataFrame) -> DataFrame:
    """Per landed file: good and bad lines, lines over a day late, and the worst lateness in minutes."""
    start = T.parse_trip_time("started_at")
    received = F.col("received_at").cast("timestamp_ntz")
    late_minutes = F.when(F.col("good"), T.minutes_between(start, received))
    return (
        checked.withColumn("__late", late_minutes)
        .groupBy("file_name")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count(F.when(F.col("good"), 1)).alias("good_lines"),
            F.count(F.when(~F.col("good"), 1)).alias("bad_lines"),
            F.count(F.when(F.col("__late") > 24 * 60, 1)).alias("late_lines"),
            F.max("__late").alias("max_lateness_minutes"),
        )
    )
