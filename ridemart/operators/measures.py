"""Grouped measures shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ride_stats(df: DataFrame, keys: Sequence[str | Column], minutes: str = "trip_duration_minutes") -> DataFrame:
    """Rides, total and mean minutes per group; null groups are kept as groups.

    ``rides`` counts rows; ``total_minutes`` and ``avg_minutes`` use the
    non-null durations and are null when a group has none.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(minutes).alias("total_minutes"),
        F.avg(minutes).alias("avg_minutes"),
    )


def money(c: Column, precision: int = 22) -> Column:
    """Cast a money expression to ``decimal(precision, 2)``."""
    return c.cast(f"decimal({precision},2)")
