"""Many-to-one lookups over dimension tables that may repeat a key.

A dimension export can list one id several times (exact copies or
conflicting versions).  ``consensus`` collapses it to one row per key and
keeps a field only where every row of the key agrees on it (nulls
included); a conflicting field becomes null.  Joining facts to the result
never multiplies fact rows.

The collapse is one grouped aggregation with map-side partial aggregation,
so a key repeated across many partitions is pre-reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consensus(df: DataFrame, key: str, fields: Sequence[str], key_alias: str | None = None,
              prefix: str = "") -> DataFrame:
    """One row per non-null ``key`` with each of ``fields`` kept only where all rows agree.

    Output columns: ``key_alias or key`` and ``prefix + field`` for each field.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        aggs += [
            F.min(f).alias(f"__min_{f}"),
            F.max(f).alias(f"__max_{f}"),
            F.count(f).alias(f"__cnt_{f}"),
        ]
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    out = [F.col(key).alias(key_alias or key)]
    for f in fields:
        agree = (F.col(f"__min_{f}") == F.col(f"__max_{f}")) & (F.col(f"__cnt_{f}") == F.col("__rows"))
        out.append(F.when(agree, F.col(f"__min_{f}")).alias(prefix + f))
    return grouped.select(*out)


def distinct_keys(df: DataFrame, key: str, alias: str | None = None, flag: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key``, optionally with a constant true ``flag`` column."""
    out = df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias or key)).distinct()
    if flag:
        out = out.withColumn(flag, F.lit(True))
    return out
