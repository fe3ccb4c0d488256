"""Loading the operator's tables under their declared schemas.

``load`` reads one table of a dataset folder (``<base>/<name>.parquet``)
and conforms it to the declared schema: columns are selected by name in
declared order and converted with ``try_cast``, so a field that does not
fit its type becomes null while its row stays.  Only the declared columns
are projected, which lets the Parquet scan prune everything else.

``read_csv`` binds headerless CSV files by position, the way the feeds
are delivered as files; the CSV reader runs in PERMISSIVE mode, so bad
fields become null and rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemart.sources import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` and try-cast each to its type.

    Columns already of the right type pass through untouched, keeping the
    projection free for Catalyst to push into the scan.
    """
    have = dict((f.name.lower(), f) for f in df.schema.fields)
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.dataType == field.dataType:
            cols.append(F.col(src.name).alias(field.name))
        else:
            cols.append(F.col(src.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` of the dataset in ``base_dir`` under its declared schema.

    Rows keep their stored order.  Parquet splits between row groups, so a
    large table should be stored in row groups of the usual 128 MB.
    """
    return conform(spark.read.parquet(table_path(base_dir, name)), schema or schemas.BY_NAME[name])


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read headerless (by default) CSV under ``schema``, bad fields becoming null.

    Spark's CSV reader drops a leading byte order mark and accepts CRLF
    line ends.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


class Dataset:
    """The tables of one dataset folder, loaded lazily on first use; ``NAMES`` are the feeds that are profiled."""

    NAMES = ("stations", "trips", "trip_landing", "riders", "rider_updates", "payments")

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.BY_NAME:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.base_dir, name)
        return self._cache[name]
