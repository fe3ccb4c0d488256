"""Runs that take in only the files no earlier run has taken.

A run writes its tables under ``<table>/run=<id>`` and then commits by adding its files to ``runs``.  Readers see committed
runs only, so a run that stops halfway has no effect, and the next one takes the same files again.  If two runs start from
the same state, one of them counts and the other's files stay open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart import storage

File = tuple[str, int, int]


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """The files of all runs that count: of runs with one number, the one with the smallest id."""
    runs = storage.read_table(spark, f"{root}/runs")
    if runs is None:
        return None
    return runs.join(runs.groupBy("number").agg(F.min("run").alias("run")), ["number", "run"])


def new_files(tables: list[DataFrame], done: DataFrame | None) -> list[File]:
    """The files of ``tables`` that no run in ``done`` has taken.  A file that was written anew counts as another one."""
    found = []
    for table in tables:
        m = F.col("_metadata")
        files = table.select(m.file_path.alias("path"), m.file_size.alias("size"), F.unix_micros(m.file_modification_time).alias("written")).distinct()
        found += map(tuple, (files if done is None else files.join(done, ["path", "size", "written"], "left_anti")).collect())
    return found


def within(files: list[File]) -> Column:
    """Whether a row comes from one of ``files``."""
    return F.col("_metadata.file_path").isin([f[0] for f in files]) if files else F.lit(False)


def stored(spark: SparkSession, root: str, table: str, done: DataFrame | None) -> DataFrame | None:
    """What the runs in ``done`` have written to ``table``, with each run's number; None before the first run."""
    if done is None:
        return None
    return storage.read_table(spark, f"{root}/{table}").join(done.select("number", "run").distinct(), "run")


def commit(spark: SparkSession, root: str, done: DataFrame | None, run: str, files: list[File]) -> None:
    """Make the tables of ``run`` visible and its files taken."""
    number = 0 if done is None else done.agg(F.max("number")).first()[0] + 1
    rows = [(*f, number, run) for f in files or [(None, None, None)]]
    spark.createDataFrame(rows, "path string, size long, written long, number int, run string").write.mode("append").parquet(f"{root}/runs")
