"""Equal-width histograms computed on the executors.

Values are first counted per distinct value (a small grouped aggregate
with map-side combining), the range comes from that aggregate as scalar
subqueries, and bins are assigned to the distinct values, so no value list
ever reaches the driver.  Binning follows the common plotting convention:
``bins`` equal bins from the least to the greatest value, each closed on
the left, the last also on the right; a constant column spans value
+/- 0.5 and falls in the middle bin; empty bins are kept with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def equal_width_histogram(spark: SparkSession, values: DataFrame, column: str, bins: int = 10,
                          count_name: str = "count") -> DataFrame:
    """(bin, lower, upper, count) over the non-null integer values of ``column``; no rows if none."""
    per_value = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    lo = per_value.select(F.min("__v")).scalar()
    hi = per_value.select(F.max("__v")).scalar()
    width = (hi - lo).cast("double")
    nbins = F.lit(bins)
    bin_of = F.when(
        hi > lo, F.least(F.floor((F.col("__v") - lo) * nbins / (hi - lo)), nbins - 1)
    ).otherwise(F.lit(bins // 2)).cast("int")
    counts = per_value.groupBy(bin_of.alias("__bin")).agg(F.sum("__n").alias("__count"))
    start = F.when(hi > lo, lo.cast("double")).otherwise(lo.cast("double") - 0.5)
    step = F.when(hi > lo, width / bins).otherwise(F.lit(1.0 / bins))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = spine.select(
        "bin",
        (start + F.col("bin") * step).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.when(hi > lo, hi.cast("double")).otherwise(hi.cast("double") + 0.5))
        .otherwise(start + (F.col("bin") + 1) * step).alias("upper"),
    ).where(lo.isNotNull())
    return edges.join(counts, F.col("bin") == F.col("__bin"), "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("__count"), F.lit(0)).cast("long").alias(count_name)
    )
