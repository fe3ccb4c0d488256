"""Incremental, restartable loading of landed trip files.

Each run loads the landed files that no earlier run committed:

1. list the file names in the landing table and drop those already in the
   manifest (a small table of ``file_name, load_id``);
2. check their lines (``sources.landing.checked_lines``) and write them,
   verdict included, as one new ``load_id=<id>`` partition of the
   ``landed_lines`` table;
3. append the files to the manifest under that load id.

Step 3 is the commit.  Readers see a file's lines only under the one load id
that the manifest gives it (the smallest, if two runs loaded it at once), so a run that stops between 2 and 3 leaves an invisible partial
partition and the next run loads those files again under a new id: no
line is lost or repeated, and each file name loads once.  Good lines form
the upload table, failed lines the quarantine table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart import storage
from ridemart.sources.landing import checked_lines

MANIFEST = "landing_manifest"
LINES = "landed_lines"


def load_landed_files(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Load files not loaded yet into ``<root>/landed_lines``; return all committed checked lines."""
    manifest_path = f"{root}/{MANIFEST}"
    lines_path = f"{root}/{LINES}"
    manifest = storage.read_table(spark, manifest_path)
    files = landing.select("file_name").distinct()
    pending = files if manifest is None else files.join(manifest.select("file_name"), "file_name", "left_anti")
    if pending.take(1):
        load_id = uuid.uuid4().hex
        batch = landing.join(pending, "file_name", "left_semi")
        (
            checked_lines(batch, keep_skipped=True)
            .withColumn("load_id", F.lit(load_id))
            .write.mode("append")
            .partitionBy("load_id")
            .option("compression", storage.COMPRESSION)
            .parquet(lines_path)
        )
        pending.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(manifest_path)
    return committed_lines(spark, root)


def committed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All checked lines of committed loads (skipped lines included, ``good`` null)."""
    manifest = storage.read_table(spark, f"{root}/{MANIFEST}")
    lines = storage.read_table(spark, f"{root}/{LINES}")
    if manifest is None or lines is None:
        raise RuntimeError(f"nothing loaded under {root}")
    # two loads at once can both take a file, so one load counts for each
    committed = manifest.groupBy("file_name").agg(F.min("load_id").alias("load_id"))
    return lines.join(committed, ["file_name", "load_id"], "left_semi").drop("load_id")


def uploads(lines: DataFrame) -> DataFrame:
    """Good lines of committed loads: the trip upload table."""
    return lines.where(F.col("good")).select(
        "trip_id", "rideable_type", "started_at", "ended_at", "start_station_id", "end_station_id",
        "member_id", "file_name", "line_no", "received_at",
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Failed lines of committed loads with their reason: the quarantine table."""
    return lines.where(~F.col("good")).select("file_name", "line_no", "line", "reason", "received_at")
