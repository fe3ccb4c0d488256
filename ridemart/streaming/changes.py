"""Streams of keyed changes: rider accounts and payments.

``start_rider_upsert`` applies the rider change feed as it is delivered.
The winning change per rider (latest ``changed_at``, then D over U over
I, then the greatest row) is a maximum, so a streaming ``groupBy`` keeps
it in the state store whatever the delivery order, and each micro-batch
writes the riders it touched.  ``current_riders`` lays the winners over
the riders snapshot and drops removed accounts: the current riders table.

``start_spend_by_month`` keeps live payment totals per calendar month in
which a payment id counts once, in its greatest version (by date, amount,
rider id), kept by the same kind of streaming maximum; ``spend_by_month``
adds up the winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemart.functions import time as T
from ridemart.operators.dedupe import greatest_per_key
from ridemart.operators.measures import money
from ridemart.plans.rider_changes import RIDER_COLUMNS, RIDER_VALUES, base_riders, op_rank
from ridemart.sources.schemas import PAYMENTS, RIDER_UPDATES
from ridemart.streaming.common import file_stream, read_batches, write_batch


def _trigger(w, available_now: bool):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def start_rider_upsert(spark: SparkSession, changes_folder: str, root: str,
                       available_now: bool = True) -> StreamingQuery:
    """Apply rider changes landing in ``changes_folder``; progress and state live under ``root``."""
    changes = file_stream(spark, changes_folder, RIDER_UPDATES).where(F.col("op").isin("I", "U", "D"))
    winners = (
        changes.groupBy("rider_id")
        .agg(F.max(F.struct("changed_at", op_rank(F.col("op")).alias("op_rank"), "op", *RIDER_VALUES)).alias("__w"))
        .select("rider_id", "__w.*")
    )
    w = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/rider_changes")
        .foreachBatch(lambda df, batch_id: write_batch(df, root, "rider_changes", batch_id))
    )
    return _trigger(w, available_now).start()


def current_riders(spark: SparkSession, riders: DataFrame, root: str) -> DataFrame:
    """The riders snapshot with every applied change laid over it; removed accounts left out."""
    applied = read_batches(spark, root, "rider_changes")
    snapshot = base_riders(riders).select(
        "rider_id", F.lit(0).alias("__src"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("int").alias("op_rank"), F.lit(None).cast("string").alias("op"), *RIDER_VALUES,
    )
    merged = snapshot
    if applied is not None:
        merged = snapshot.unionByName(
            applied.select("rider_id", F.lit(1).alias("__src"), "changed_at", "op_rank", "op", *RIDER_VALUES)
        )
    order = [F.col("__src"), F.col("changed_at"), F.col("op_rank")]
    winners = greatest_per_key(merged, ["rider_id"], order, ["rider_id", "op", *RIDER_VALUES])
    return winners.where(F.col("op").isNull() | (F.col("op") != "D")).select(*RIDER_COLUMNS)


def start_spend_by_month(spark: SparkSession, payments_folder: str, root: str,
                         available_now: bool = True) -> StreamingQuery:
    """Live payments and amounts per calendar month, each payment id once in its greatest version."""
    payments = file_stream(spark, payments_folder, PAYMENTS)
    winners = payments.groupBy("payment_id").agg(F.max(F.struct("date", "amount", "rider_id")).alias("__w")).select("payment_id", "__w.*")
    w = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/spend_by_month")
        .foreachBatch(lambda df, batch_id: write_batch(df, root, "payment_versions", batch_id))
    )
    return _trigger(w, available_now).start()


def spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Current totals per calendar month: kept payments and their summed amounts."""
    versions = read_batches(spark, root, "payment_versions")
    order = [F.col("date"), F.col("amount"), F.col("rider_id")]
    latest = greatest_per_key(versions, ["payment_id"], order, ["date", "amount"]).where(F.col("date").isNotNull())
    return latest.groupBy(T.month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("amount")
    )
