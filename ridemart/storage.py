"""Where jobs write their tables.

Jobs write into the shared folder the cluster names for checkpoints
(``spark.checkpoint.dir``), or into ``spark.ridemart.output.dir`` when set.
Each input dataset gets its own namespace under that root, derived from
its path, so incremental state (loaded-file manifests, merged tables) of
one dataset never leaks into another.  Tables are Parquet folders written
with Spark's commit protocol, and readers always read them back from the
shared folder, which also cuts the lineage of long plans.

Nothing is ever overwritten or deleted: every write of a table goes to a
new ``run=<id>`` folder beneath the table's location, and the job returns
what it just wrote.  Keeping or pruning earlier runs is left to the
operator's retention policy.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.ridemart.output.dir"
# Ids are mostly random letters and digits, which Zstandard packs into little more than half the space that Snappy needs.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        # the context appends a random sub-folder; its parent is the configured folder
        return d.rsplit("/", 1)[0]
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) or " + OUTPUT_CONF)


def output_root(spark: SparkSession) -> str:
    """Root folder for job output."""
    return spark.conf.get(OUTPUT_CONF, None) or shared_dir(spark).rstrip("/") + "/ridemart"


def dataset_root(spark: SparkSession, base_dir: str) -> str:
    """Output namespace of the dataset read from ``base_dir``."""
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    name = base_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    return f"{output_root(spark).rstrip('/')}/{name}-{key}"


def table_location(spark: SparkSession, base_dir: str, table: str) -> str:
    return f"{dataset_root(spark, base_dir)}/{table}"


def new_run_id() -> str:
    """A fresh, sortable run identifier: UTC time, then random letters."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new run of the table at ``path`` and return that run read back."""
    run = f"{path}/run={new_run_id()}"
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(run)
    return df.sparkSession.read.parquet(run)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, for plans that use it several times: compressed columns in the shared folder take a fraction
    of a checkpoint's space."""
    return write_table(df, f"{output_root(df.sparkSession).rstrip('/')}/intermediate/{name}")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read the Parquet table at ``path``; None when it does not exist yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
