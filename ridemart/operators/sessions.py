"""Sessions within a key: intervals that follow each other without a longer gap.

A window over the key would send a busy key to one task.  As in :mod:`ridemart.operators.sequence`, rows are cut into
ranges of (key, order), so a key can lie in many partitions.  A row begins a session if it starts later than the gap after
everything before it has ended.  That needs two facts from the partitions before: the latest end, and the start of the last
session.  Both are maxima, so each partition gives one row per key, and a running maximum over those few rows carries them on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carried(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` of the key in earlier partitions as ``name``."""
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("__pid", key).agg(F.max(value).alias("__top"))
    known = slices.select("__pid", key, F.max("__top").over(earlier).alias(name)).where(F.col(name).isNotNull())
    return rows.join(known, ["__pid", key], "left")


def with_session_start(df: DataFrame, key: str, order: Sequence[Column], start: str, end: str, gap_minutes: int, name: str = "session_start") -> DataFrame:
    """Add the start of the session that each row belongs to.

    ``order`` begins with ``start``; ``key``, ``start`` and ``end`` aren't null.  A row continues a session if it starts at
    most ``gap_minutes`` after the latest end so far, overlapping rows included.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(parts, F.col(key), *order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("__pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("__pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ended = F.greatest(F.max(end).over(before), F.col("__ended"))
    late = ended.isNull() | (F.col(start) > ended + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    marked = _carried(cut, key, F.col(end), "__ended").withColumn("__first", F.when(late, F.col(start)))
    begun = _carried(marked, key, F.col("__first"), "__begun")
    return begun.select(*df.columns, F.greatest(F.max("__first").over(so_far), F.col("__begun")).alias(name))
