"""Applying the rider change feed.

The feed carries ``I`` (new account), ``U`` (full new image) and ``D``
(account removed) changes, delivered out of order and sometimes twice.
Per rider the change with the latest ``changed_at`` wins; at the same
instant ``D`` beats ``U`` beats ``I``, then the greatest row.  Because the
winner is a maximum, applying the feed is a single grouped ``max`` over
the snapshot and the changes together: delivery order, repeats and
re-application cannot change the result, and each rider is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.dedupe import greatest_per_key
from ridemart.operators.sequence import sequence_within_key
from ridemart.plans.dimensions import dim_trips
from ridemart.sources.schemas import RIDERS

RIDER_COLUMNS = [f.name for f in RIDERS.fields]
RIDER_VALUES = RIDER_COLUMNS[1:]


def op_rank(op) -> F.Column:
    """Precedence of a change at equal ``changed_at``: D over U over I; unknown ops rank 0."""
    return F.when(op == "D", 3).when(op == "U", 2).when(op == "I", 1).otherwise(0)


def base_riders(riders: DataFrame) -> DataFrame:
    """One row per rider id: the greatest snapshot row comparing columns in table order."""
    return greatest_per_key(riders, ["rider_id"], [], RIDER_COLUMNS)


def merge_rider_changes(riders: DataFrame, changes: DataFrame) -> DataFrame:
    """Current riders: the snapshot with the change feed applied, latest change winning."""
    snapshot = base_riders(riders).select(
        "rider_id", F.lit(0).alias("__src"), F.lit(None).cast("timestamp").alias("__at"),
        F.lit(None).cast("int").alias("__rank"), F.lit(None).cast("string").alias("op"), *RIDER_VALUES,
    )
    feed = changes.where(F.col("op").isin("I", "U", "D")).select(
        "rider_id", F.lit(1).alias("__src"), F.col("changed_at").alias("__at"),
        op_rank(F.col("op")).alias("__rank"), "op", *RIDER_VALUES,
    )
    order = [F.col("__src"), F.col("__at"), F.col("__rank")]
    winners = greatest_per_key(snapshot.unionByName(feed), ["rider_id"], order, ["rider_id", "op", *RIDER_VALUES])
    return winners.where(F.col("op").isNull() | (F.col("op") != "D")).select(*RIDER_COLUMNS)


def rider_history(riders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each rider account with its validity interval.

    The snapshot row opens the history (``valid_from`` null); each distinct
    change instant whose winning change is ``I`` or ``U`` opens a version
    with that image; every version ends at the rider's next change instant
    (a ``D`` ends a version without opening one).  The next instant comes
    from ``sequence_within_key``, so a rider with very many changes is not
    ordered by a single task.
    """
    instants = greatest_per_key(
        changes.where(F.col("op").isin("I", "U", "D")).withColumn("__rank", op_rank(F.col("op"))),
        ["rider_id", "changed_at"],
        [F.col("__rank")],
        ["rider_id", "changed_at", "op", *RIDER_VALUES],
    )
    snapshot = base_riders(riders).select(
        "rider_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("string").alias("op"),
        *RIDER_VALUES,
    )
    versions = snapshot.unionByName(instants.select("rider_id", "changed_at", "op", *RIDER_VALUES))
    ordered = sequence_within_key(
        versions, "rider_id", [F.col("changed_at").asc_nulls_first()], "changed_at",
        number="__version", previous="__valid_before", following="valid_to",
    )
    return (
        ordered.where(F.col("op").isNull() | (F.col("op") != "D"))
        .select(
            *RIDER_COLUMNS,
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def valid_version(rider: Column, at: Column) -> Column:
    """Whether a version of the rider history belongs to ``rider`` and was valid at ``at``.  At most one was."""
    return (
        (rider == F.col("rider_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        & at.isNotNull()
    )


def rider_history_as_of(trips: DataFrame, riders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each trip with the version of its rider's account that was valid when it started.

    Versions of a rider never overlap, so a trip keeps one row; the version's columns are null where none was
    valid, the rider is unknown or the start does not parse.
    """
    started = dim_trips(trips).select("trip_id", "member_id", "started_at")
    valid = valid_version(F.col("member_id"), F.col("started_at"))
    return started.join(rider_history(riders, changes).drop("is_current"), valid, "left")
