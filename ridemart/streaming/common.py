"""Shared pieces of the streaming jobs.

Streams read files as they land in a folder (Spark's file source, oldest
file first); a micro-batch takes all that is new, or ``max_files`` at most
if the caller sets a limit.  Sinks that need more
than append go through ``foreachBatch`` and write each attempt at a
micro-batch to its own ``batch_id=<n>/attempt=<id>`` folder, then record
the attempt in a commits table.  When a stopped query restarts, Spark
replays the same input for an unfinished batch (its offsets are logged
first), so any two committed attempts of a batch hold the same rows;
readers take exactly one committed attempt per batch, and attempts that
never committed stay invisible.  Nothing is overwritten or deleted, and
nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridemart import storage


def file_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select(*[f.name for f in schema.fields])


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, commit_empty: bool = True) -> DataFrame:
    """Write one attempt at a micro-batch's rows for ``table``, commit it and return the rows as written."""
    attempt = "a" + uuid.uuid4().hex
    path = f"{root}/{table}/batch_id={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    if not commit_empty and written.isEmpty():
        return written
    commit = df.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
    commit.write.mode("append").parquet(f"{root}/{table}_commits")
    return written


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """One committed attempt of every batch of ``table``, with a ``batch_id`` column; None if none yet."""
    data = storage.read_table(spark, f"{root}/{table}")
    commits = storage.read_table(spark, f"{root}/{table}_commits")
    if data is None or commits is None:
        return None
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
