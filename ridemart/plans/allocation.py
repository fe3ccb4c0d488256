"""Every payment assigned to the rides it paid for, so that money per station, hour or rider adds up to what was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart import storage
from ridemart.functions import time as T
from ridemart.operators.sequence import sequence_within_key
from ridemart.plans.dimensions import parsed_trips
from ridemart.plans.quality import dedupe_payments, dedupe_trips
from ridemart.plans.trip_spend import payment_links


def payment_allocation(payments: DataFrame, trip_payments: DataFrame, trips: DataFrame) -> DataFrame:
    """(payment_id, trip_id, kind, amount): the parts of each payment, which add up to it.

    Money tied to an existing trip goes to that trip (``trip``).  What is left, such as the price of a pass, is spread
    over all rides of the payer in the month of the payment (``pass``), in whole cents that differ by one at most, the
    earlier rides getting more.  Without such a ride it stays in one row without a trip (``open``).
    """
    taken = storage.stored_once(dedupe_payments(payments).where("amount IS NOT NULL"), "payments")
    once = storage.stored_once(parsed_trips(dedupe_trips(trips)).select("trip_id", "member_id", "start_ts"), "trip_starts")
    tied = payment_links(trip_payments).join(once.select("trip_id"), "trip_id", "left_semi").join(taken.select("payment_id"), "payment_id", "left_semi")
    tied = tied.select("payment_id", "trip_id", F.coalesce("amount", F.lit(0)).alias("amount")).where("amount != 0")
    tied = storage.stored_once(tied, "tied_amounts")
    covered = tied.groupBy("payment_id").agg(F.sum("amount").alias("covered"))
    cents = ((F.col("amount") - F.coalesce("covered", F.lit(0))) * 100).cast("long")
    month = lambda day: F.date_format(day, "yyyy-MM")
    rest = taken.join(covered, "payment_id", "left").select("payment_id", F.concat_ws(" ", "rider_id", month("date")).alias("rider_month"), "rider_id", "date", cents.alias("cents"))
    rest = rest.where("cents != 0").withColumn("rider_month", F.when(F.col("rider_id").isNotNull() & F.col("date").isNotNull(), F.col("rider_month")))

    rides = once.where("member_id IS NOT NULL AND start_ts IS NOT NULL")
    rides = rides.select("trip_id", "start_ts", F.concat_ws(" ", "member_id", month(T.as_timestamp("start_ts"))).alias("rider_month"))
    counts = rides.groupBy("rider_month").agg(F.count("*").alias("rides"))
    placed = sequence_within_key(rides, "rider_month", [F.col("start_ts"), F.col("trip_id")], "rider_month", number="place").select("rider_month", "trip_id", "place")
    spread = storage.stored_once(rest.join(counts, "rider_month", "left").select("payment_id", "rider_month", "cents", "rides"), "amounts_to_spread")
    more = (F.col("place") <= F.abs("cents") % F.col("rides")).cast("long")
    part = F.signum("cents").cast("long") * (F.floor(F.abs("cents") / F.col("rides")) + more)
    passes = spread.where("rides IS NOT NULL").join(placed, "rider_month").select("payment_id", "trip_id", F.lit("pass").alias("kind"), part.alias("cents")).where("cents != 0")
    left = spread.where("rides IS NULL").select("payment_id", F.lit(None).cast("string").alias("trip_id"), F.lit("open").alias("kind"), "cents")
    money = (F.col("cents").cast("decimal(21,0)") / 100).cast("decimal(23,2)")
    return tied.select("payment_id", "trip_id", F.lit("trip").alias("kind"), F.col("amount").cast("decimal(23,2)").alias("amount")).union(
        passes.union(left).select("payment_id", "trip_id", "kind", money.alias("amount")))
