"""Trips that no payment has covered some days after they ended, followed up while trips and payments arrive.

Trips, payments and the key between them arrive as three streams, in any order and with corrections.  Each micro-batch is
written as it arrives; nothing is held in memory between batches, and versions of a row, whether they arrive together or
apart, meet when the tables are read.  A payment that turns up late thus changes the list, however late it is.

``report_overdue`` writes down the trips that have become overdue since the last report, each trip once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemart.functions import age as A
from ridemart.functions import time as T
from ridemart.plans.quality import dedupe_payments, dedupe_trips
from ridemart.sources import schemas
from ridemart.streaming.common import file_stream, read_batches, write_batch

DAYS_TO_PAY = 30
UNPAID = "trip_id string, member_id long, ended_at timestamp, due_date date, paid_late_on date"


def _links(rows: DataFrame) -> DataFrame:
    return rows.select("trip_id", "payment_id").where("trip_id IS NOT NULL AND payment_id IS NOT NULL").distinct()


# tables that are reduced to one version per key when they are read
REDUCED = ["trips", "payments", "trip_payments"]


def start_feeds(spark: SparkSession, folders: dict[str, str], root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start one query per table of ``folders``; progress and versions live under ``root``."""

    def start(table: str, folder: str) -> StreamingQuery:
        def keep(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, root, table, batch_id)

        stream = file_stream(spark, folder, schemas.BY_NAME[table]).writeStream.foreachBatch(keep)
        stream = stream.option("checkpointLocation", f"{root}/_checkpoints/{table}")
        return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")).start()

    return [start(*f) for f in folders.items()]


def unpaid(trips: DataFrame, links: DataFrame, payments: DataFrame, days: int = DAYS_TO_PAY) -> DataFrame:
    """Trips without a payment at most ``days`` days after they ended, with the day of a later payment if there is one."""
    ended = T.parse_trip_time("ended_at")
    due = dedupe_trips(trips).where(ended.isNotNull()).select(
        "trip_id", "member_id", T.as_timestamp(ended).alias("ended_at"), F.date_add(F.to_date(ended), days).alias("due_date"))
    dated = dedupe_payments(payments).where("date IS NOT NULL").select("payment_id", "date")
    paid = _links(links).join(dated, "payment_id").groupBy("trip_id").agg(F.min("date").alias("paid_late_on"))
    return due.join(paid, "trip_id", "left").where("paid_late_on IS NULL OR paid_late_on > due_date").select("trip_id", "member_id", "ended_at", "due_date", "paid_late_on")


def unpaid_trips(spark: SparkSession, root: str) -> DataFrame:
    """The unpaid trips among all that has arrived, whether or not their time is up."""
    arrived = {t: read_batches(spark, root, t) for t in REDUCED}
    tables = {t: spark.createDataFrame([], schemas.BY_NAME[t]) if rows is None else rows.drop("batch_id") for t, rows in arrived.items()}
    return unpaid(tables["trips"], tables["trip_payments"], tables["payments"])


def report_overdue(spark: SparkSession, root: str, as_of=None, among: DataFrame | None = None) -> DataFrame:
    """Write down and return the trips that are overdue at ``as_of`` (default: today) and weren't reported before.
    ``among`` saves finding the unpaid trips again.

    A report that was stopped halfway doesn't count, and the next one holds its trips.
    """
    overdue = (unpaid_trips(spark, root) if among is None else among).where(F.col("due_date") < A.as_of_date(as_of))
    earlier = read_batches(spark, root, "reports")
    number = 0
    if earlier is not None:
        number = (earlier.agg(F.max("batch_id")).first()[0] or 0) + 1
        overdue = overdue.join(earlier.select("trip_id"), "trip_id", "left_anti")
    return write_batch(overdue, root, "reports", number, commit_empty=False)
