"""Numbering rows within a key in order, without gathering a key in one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a rider holding a third of all trips would be sorted by a single
task.  ``sequence_within_key`` instead:

1. range-partitions the rows by (key, order): Spark samples the composite
   key, so a hot key is cut across many partitions;
2. numbers the rows inside each (partition, key) slice with a window, whose
   groups are at most one partition large, and stores them, so that the cut
   stays fixed and the rows are shuffled once for both steps that follow;
3. summarises each slice (row count, first and last carried value) and,
   for the few keys that span several partitions (at most two per
   partition, so the table is bounded by twice the partition count and is
   broadcast), works out each slice's offset and its neighbours' values;
4. joins that small table back to turn slice-local numbers and
   neighbours into global ones.

The result equals ``row_number``, ``lag`` and ``lead`` over the key's
window in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart import storage


def sequence_within_key(df: DataFrame, key: str, order: Sequence[Column], carry: str,
                        number: str = "seq", previous: str = "previous", following: str = "following") -> DataFrame:
    """Add ``number`` (1-based position within ``key`` by ``order``) and the ``carry`` values of
    the previous and following rows of the same key (null at either end)."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(parts, F.col(key), *order).withColumn("__pid", F.spark_partition_id())
    slice_w = Window.partitionBy("__pid", key).orderBy(*order)
    slice_all = Window.partitionBy("__pid", key)
    local = cut.select(
        "*",
        F.row_number().over(slice_w).alias("__lrn"),
        F.count(F.lit(1)).over(slice_all).alias("__ln"),
        F.lag(carry).over(slice_w).alias("__lprev"),
        F.lead(carry).over(slice_w).alias("__lnext"),
    )
    local = storage.stored_once(local, "numbered_slices")
    slices = local.groupBy("__pid", key).agg(
        F.max("__ln").alias("__n"),
        F.min_by(carry, F.col("__lrn")).alias("__first"),
        F.max_by(carry, F.col("__lrn")).alias("__last"),
    )
    spanning = slices.groupBy(key).agg(F.count(F.lit(1)).alias("__slices")).where(F.col("__slices") > 1)
    across = Window.partitionBy(key).orderBy("__pid")
    fix = (
        slices.join(spanning, key, "left_semi")
        .select(
            "__pid",
            key,
            F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
            F.lag("__last").over(across).alias("__before"),
            F.lead("__first").over(across).alias("__after"),
        )
    )
    joined = local.join(F.broadcast(fix), ["__pid", key], "left")
    return joined.select(
        *[c for c in df.columns],
        (F.col("__lrn") + F.coalesce(F.col("__off"), F.lit(0))).cast("int").alias(number),
        F.when(F.col("__lrn") == 1, F.col("__before")).otherwise(F.col("__lprev")).alias(previous),
        F.when(F.col("__lrn") == F.col("__ln"), F.col("__after")).otherwise(F.col("__lnext")).alias(following),
    )
