"""Keeping one row per key.

``greatest_per_key`` keeps, per key, the row that is greatest under an
ordering given as a list of columns (compared left to right, nulls lowest,
text by code point).  It is a single ``groupBy(key).agg(max(struct))``:
the maximum is associative, so Spark reduces each key inside every map
partition before the shuffle, and a key holding a large share of the rows
never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     payload: Sequence[str]) -> DataFrame:
    """Per ``keys``, the ``payload`` columns of the row greatest by ``order``.

    ``order`` entries are compared left to right; ties fall through to the
    payload columns in the given order, so the choice is deterministic.
    """
    carried = [p for p in payload if p not in keys]  # a key is the same in all rows it is compared with
    parts = [c.alias(f"__o{i}") for i, c in enumerate(order)]
    parts += [F.col(p).alias(f"__p{i}") for i, p in enumerate(carried)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*parts)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__p{i}").alias(p) for i, p in enumerate(carried)])
