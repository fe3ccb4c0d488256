"""Reports over the wide fact, with the fact's grain kept as it is.

The wide fact multiplies each trip by the payments of its rider (and each
payment by the rider's trips), so these totals are inflated on purpose:
they are the star schema's long-standing reports, kept comparable from
run to run.  The trip-grain and payment-grain reports in ``plans.asked``
give the uninflated answers.

None of the aggregate reports materialises the fact.  Per rider the fact
holds ``T x N x R`` rows (usable trips weighted by start-station copies,
payments, rider rows), so every sum over it factorises: minutes are summed
per rider and station on the trip side, payments are counted and summed
per rider, rider rows are counted per rider (and age), and the small
per-rider aggregates are joined and multiplied ("eager aggregation", Yan &
Larson, VLDB 1995).  That keeps the shuffles proportional to the inputs
instead of to the fact's fan-out, which a rider with many trips and many
payments would otherwise blow up quadratically.  Trip minutes are whole
numbers (times have minute precision), so multiplying instead of adding
repeatedly gives the same doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.operators.measures import money
from ridemart.plans.warehouse import usable_trips


# ---------------------------------------------------------------------------
# Per-rider building blocks of the fact


def _station_copies(dim_stations: DataFrame) -> DataFrame:
    """Rows per station id: how often a trip is repeated by the station join."""
    return dim_stations.groupBy(F.col("station_id").alias("__sid")).agg(F.count(F.lit(1)).alias("__s"))


def _weighted_trips(dim_trips: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Usable trips with ``__s``: the number of fact copies from the start-station join."""
    return (
        usable_trips(dim_trips)
        .select("member_id", "start_station_id", "end_station_id", "trip_duration_minutes")
        .join(_station_copies(dim_stations), F.col("start_station_id") == F.col("__sid"), "left")
        .withColumn("__s", F.coalesce(F.col("__s"), F.lit(1)))
        .drop("__sid")
    )


def _payment_totals(dim_payments: DataFrame) -> DataFrame:
    """Per rider id: payment rows ``__n`` and their amount ``__a``."""
    return (
        dim_payments.where(F.col("rider_id").isNotNull())
        .groupBy(F.col("rider_id").alias("__pid"))
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__a"))
    )


def _rider_copies(dim_riders: DataFrame) -> DataFrame:
    """Per rider id: rider rows ``__r``."""
    return dim_riders.groupBy(F.col("rider_id").alias("__rid")).agg(F.count(F.lit(1)).alias("__r"))


def _rider_member_copies(dim_riders: DataFrame) -> DataFrame:
    """Per rider id and age: rider rows ``__c``."""
    return dim_riders.groupBy(F.col("rider_id").alias("__rid"), "age").agg(F.count(F.lit(1)).alias("__c"))


def _member_multiplier(dim_payments: DataFrame, dim_riders: DataFrame) -> DataFrame:
    """Per paying rider: ``__n``, ``__a``, ``__r`` and ``__mult`` = fact rows per trip copy."""
    return (
        _payment_totals(dim_payments)
        .join(_rider_copies(dim_riders), F.col("__pid") == F.col("__rid"), "left")
        .withColumn("__r", F.coalesce(F.col("__r"), F.lit(0)))
        .withColumn("__mult", F.col("__n") * F.greatest(F.col("__r"), F.lit(1)))
        .drop("__rid")
    )


def _per_member_trips(dim_trips: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Per rider of usable trips: ``__m`` station-weighted minutes and ``__t`` station-weighted trips."""
    return (
        _weighted_trips(dim_trips, dim_stations)
        .groupBy("member_id")
        .agg(
            F.sum(F.col("trip_duration_minutes") * F.col("__s")).alias("__m"),
            F.sum("__s").alias("__t"),
        )
    )


# ---------------------------------------------------------------------------
# Reports


def minutes_by_weekday(dim_trips: DataFrame) -> DataFrame:
    """Total ride minutes per start weekday over every trip (not the fact), largest first."""
    return (
        dim_trips.groupBy("week_day_name")
        .agg(F.sum("trip_duration_minutes").alias("trip_duration_minutes_sum"))
        .orderBy(F.col("trip_duration_minutes_sum").desc_nulls_last(), F.col("week_day_name").asc_nulls_last())
    )


def _minutes_by_station(role: str, dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    col = f"{role}_station_id"
    per_rider = (
        _weighted_trips(dim_trips, dim_stations)
        .groupBy("member_id", col)
        .agg(F.sum(F.col("trip_duration_minutes") * F.col("__s")).alias("__m"))
    )
    mult = _member_multiplier(dim_payments, dim_riders).select("__pid", "__mult")
    return (
        per_rider.join(mult, F.col("member_id") == F.col("__pid"), "left")
        .groupBy(col)
        .agg(F.sum(F.col("__m") * F.coalesce(F.col("__mult"), F.lit(1))).alias("sum_trip_duration_minutes"))
        .where(F.col(col).isNotNull())
        .orderBy(F.col("sum_trip_duration_minutes").desc_nulls_last(), F.col(col))
    )


def minutes_by_start_station(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Fact minutes per start station, largest first; each trip counts once per fact row."""
    return _minutes_by_station("start", dim_trips, dim_riders, dim_payments, dim_stations)


def minutes_by_end_station(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Fact minutes per end station, largest first; each trip counts once per fact row."""
    return _minutes_by_station("end", dim_trips, dim_riders, dim_payments, dim_stations)


def minutes_by_rider_age(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Fact minutes per (rider, current age), largest first.

    Age comes from the rider rows reached through the rider's payments, so it
    is null for riders without a payment or without a rider row; rider rows
    of different ages make separate groups.
    """
    per_member = _per_member_trips(dim_trips, dim_stations)
    pays = _payment_totals(dim_payments).select("__pid", "__n")
    ages = _rider_member_copies(dim_riders)
    joined = (
        per_member.join(pays, F.col("member_id") == F.col("__pid"), "left")
        .withColumn("__n", F.coalesce(F.col("__n"), F.lit(0)))
        .join(ages, (F.col("member_id") == F.col("__rid")) & (F.col("__n") > 0), "left")
    )
    minutes = F.col("__m") * F.greatest(F.col("__n"), F.lit(1)) * F.coalesce(F.col("__c"), F.lit(1))
    return (
        joined.groupBy("member_id", "age")
        .agg(F.sum(minutes).alias("trip_duration_minutes"))
        .select("trip_duration_minutes", "member_id", "age")
        .orderBy(F.col("trip_duration_minutes").desc_nulls_last(), "member_id", "age")
    )


def minutes_by_membership(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Fact minutes per membership flag, the fact joined (full outer) to riders on rider id.

    Fact rows of riders unknown to the rider table fall in the null group;
    riders without fact rows add nothing but can create a group whose sum
    is null.  Largest sum first, nulls last.
    """
    per_member = _per_member_trips(dim_trips, dim_stations)
    mult = _member_multiplier(dim_payments, dim_riders).select("__pid", "__mult")
    fact_minutes = (
        per_member.join(mult, F.col("member_id") == F.col("__pid"), "left")
        .select("member_id", (F.col("__m") * F.coalesce(F.col("__mult"), F.lit(1))).alias("__f"))
    )
    members = dim_riders.groupBy(F.col("rider_id").alias("__rid"), "is_member").agg(
        F.count(F.lit(1)).alias("__c")
    )
    paired = fact_minutes.join(members, F.col("member_id") == F.col("__rid"), "full")
    return (
        paired.groupBy("is_member")
        .agg(F.sum(F.col("__f") * F.coalesce(F.col("__c"), F.lit(1))).alias("trip_duration_minutes_sum"))
        .select("trip_duration_minutes_sum", "is_member")
        .orderBy(F.col("trip_duration_minutes_sum").desc_nulls_last(), F.col("is_member").asc_nulls_last())
    )


def _spend_by(part: Column, alias: str, dim_payments: DataFrame, ascending: bool) -> DataFrame:
    key = F.col(alias).asc_nulls_first() if ascending else F.col(alias).desc_nulls_last()
    return (
        dim_payments.groupBy(part.alias(alias))
        .agg(money(F.sum("amount")).alias("sum_of_amount"))
        .select("sum_of_amount", alias)
        .orderBy(key)
    )


def spend_by_month(dim_payments: DataFrame) -> DataFrame:
    """Payments per month of year, years pooled, month descending."""
    return _spend_by(F.col("month_date"), "payment_month", dim_payments, ascending=False)


def spend_by_quarter(dim_payments: DataFrame) -> DataFrame:
    """Payments per quarter of year, years pooled, quarter ascending."""
    return _spend_by(F.col("quarter_date"), "payment_quarter", dim_payments, ascending=True)


def spend_by_year(dim_payments: DataFrame) -> DataFrame:
    """Payments per calendar year, ascending; placeholder years count as years."""
    return _spend_by(F.col("year_date"), "payment_year", dim_payments, ascending=True)


def spend_by_age(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Fact amounts per current age, oldest first; each payment counts once per trip of its rider."""
    per_member = _per_member_trips(dim_trips, dim_stations).select("member_id", "__t")
    pays = _payment_totals(dim_payments)
    ages = _rider_member_copies(dim_riders).where(F.col("age").isNotNull())
    joined = (
        per_member.join(pays, F.col("member_id") == F.col("__pid"))
        .join(ages, F.col("member_id") == F.col("__rid"))
    )
    return (
        joined.groupBy("age")
        .agg(money(F.sum(F.col("__a") * F.col("__t") * F.col("__c"))).alias("amount"))
        .orderBy(F.col("age").desc())
    )


def spend_by_rider_month(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Payments joined (inner) to the fact on the fact's rider, per fact rider id and month of year.

    Each payment counts once per fact row of its rider.  Riders unknown to
    the rider table carry a null fact rider id and pool into one group.
    Rider id descending, then month descending.
    """
    per_member = _per_member_trips(dim_trips, dim_stations).select("member_id", "__t")
    mult = _member_multiplier(dim_payments, dim_riders).select("__pid", "__mult", "__r")
    fact_rows = per_member.join(mult, F.col("member_id") == F.col("__pid")).select(
        "member_id",
        (F.col("__t") * F.col("__mult")).alias("__rows"),
        F.when(F.col("__r") > 0, F.col("member_id")).alias("__fact_rider"),
    )
    pay_month = (
        dim_payments.where(F.col("rider_id").isNotNull())
        .groupBy(F.col("rider_id").alias("__prid"), F.col("month_date").alias("payment_month_date"))
        .agg(F.sum("amount").alias("__a"))
    )
    joined = pay_month.join(fact_rows, F.col("__prid") == F.col("member_id"))
    return (
        joined.groupBy(F.col("__fact_rider").alias("rider_id"), "payment_month_date")
        .agg(money(F.sum(F.col("__a") * F.col("__rows"))).alias("sum_of_amount"))
        .select("rider_id", "sum_of_amount", "payment_month_date")
        .orderBy(F.col("rider_id").desc_nulls_last(), F.col("payment_month_date").desc_nulls_last())
    )


def rider_minutes_and_spend(dim_trips, dim_riders, dim_payments, dim_stations) -> DataFrame:
    """Per known fact rider: fact minutes and fact amounts, most minutes first.

    Minutes count each trip once per payment of its rider and amounts each
    payment once per trip; riders whose minutes sum to null are dropped.
    """
    per_member = _per_member_trips(dim_trips, dim_stations)
    mult = _member_multiplier(dim_payments, dim_riders).where(F.col("__r") > 0)
    joined = per_member.join(mult, F.col("member_id") == F.col("__pid"))
    return (
        joined.select(
            F.col("member_id").alias("rider_id"),
            (F.col("__m") * F.col("__n") * F.col("__r")).alias("trip_duration_minutes"),
            money(F.col("__a") * F.col("__t") * F.col("__r")).alias("amount"),
        )
        .where(F.col("trip_duration_minutes").isNotNull())
        .orderBy(F.col("trip_duration_minutes").desc(), "rider_id")
    )


def spend_detail(fact: DataFrame, dim_riders: DataFrame, as_of=None, fact_key: str = "payment_id") -> DataFrame:
    """Fact payments beside the account start date of the rider whose id equals ``fact_key``.

    With the default ``fact_key="payment_id"`` this keeps the report's
    long-standing pairing of payment ids with rider ids: both are numbered
    alike, so each fact row meets an unrelated rider.  ``fact_key="rider_id"``
    gives the meaningful pairing with the payer's own account.  Pairs need
    the fact's age and rider id and the paired rider's account start;
    ordered by the paired rider's age at ``as_of`` then account start, both
    descending.
    """
    paired = dim_riders.select(
        F.col("rider_id").alias("__rid"),
        F.col("account_start_date"),
        A.age_from_text("birthday_date", A.as_of_date(as_of)).alias("__paired_age"),
    ).where(F.col("account_start_date").isNotNull())
    rows = fact.where(F.col("age").isNotNull() & F.col("rider_id").isNotNull()).select(
        "rider_id", "age", "amount", F.col(fact_key).alias("__fact_key")
    )
    return (
        rows.join(paired, F.col("__fact_key") == F.col("__rid"))
        .orderBy(F.col("__paired_age").desc_nulls_last(), F.col("account_start_date").desc_nulls_last())
        .select("rider_id", "account_start_date", "age", "amount")
    )
