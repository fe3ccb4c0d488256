"""Spark settings the jobs are designed for.

The jobs never change a session on their own; callers that own the
session apply these once (``apply(spark)``), typically when submitting the
batch.  They matter at scale:

* adaptive execution re-plans at run time from real shuffle sizes: it
  turns a sort-merge join into a broadcast join when one side turns out
  small (a size-checked broadcast with the shuffle join as the fallback),
  splits skewed join partitions (a station or rider holding a large share
  of trips) and coalesces small shuffle partitions;
* the number of shuffle partitions follows from the size of the input,
  where the caller gives it;
* the advisory partition size and file split size keep tasks near 128 MB
  so they fit executor memory and spill gracefully;
* the static broadcast threshold stays at Spark's default 10 MB: only
  tables whose estimated size is below it are broadcast up front;
* the session time zone is UTC so that zone-less wall-clock trip times
  read back with the clock reading they were written with;
* streaming state (one entry per trip, payment or rider id for the keyed
  upserts) lives in RocksDB on local disk rather than on the executor
  heap, and is checkpointed with the query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions(input_bytes: int) -> int:
    """Partitions that keep a shuffle of the whole input near 128 MB each.  Adaptive execution merges those that
    turn out small, but never makes more."""
    return max(200, -(-input_bytes // PARTITION_BYTES))


def apply(spark: SparkSession, settings: dict[str, str] | None = None, input_bytes: int | None = None) -> None:
    """Apply the recommended settings (or ``settings``) to a session the caller owns.  ``input_bytes``, the size of
    the tables a job reads, sets the number of shuffle partitions."""
    for key, value in (settings or RECOMMENDED).items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions(input_bytes)))
