"""Exact search for the vectors with the largest inner products, by multi-resolution segment statistics.

Vectors are cut into segments, and each segment is summarised by its mean and the length of what deviates
from it.  For any two vectors, the segments' means and deviations bound their inner product from above (and
so the distance in its sense from below): segment by segment, the means give their exact share and the
deviations at most the product of their lengths.  Bounds over few segments are cheap and loose, over many
they are tight.  Each query goes from coarse to fine, drops the candidates whose bound is below its k-th best
product so far, and computes exact products for the survivors only.  No candidate that could be in the result
is ever dropped.

Queries and candidates are dealt into blocks of bounded size; every block of queries meets every block of
candidates in a group of its own, and the best of each group are merged.  No side is broadcast or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
QUERIES_PER_BLOCK = 2_000
CANDIDATES_PER_BLOCK = 20_000
LEVELS = (1, 4, 16)
# Doubles hold whole numbers exactly up to here.
EXACT = 1 << 53


def whole_numbers(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(id, v): vectors as whole numbers, each component times ``scale`` rounded down.  Vectors that are null
    or hold a null or non-finite component are left out, and so are rows without an id.  Of rows that repeat an id, the
    one with the greatest vector counts."""
    v = F.col("v")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    one = rows.where(usable & F.col("id").isNotNull()).groupBy("id").agg(F.max("v").alias("v"))
    return one.select("id", F.transform(v, lambda x: F.floor(x * scale)).alias("v"))


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(n, -1)


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per vector, each segment's mean times the root of its size, then each segment's deviation: the product
    of two such rows bounds the product of their vectors from above."""
    edges = np.linspace(0, x.shape[1], segments + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(edges, edges[1:]) if b > a]
    means = [p.mean(1) for p in parts]
    spread = [np.sqrt(((p - m[:, None]) ** 2).sum(1)) for p, m in zip(parts, means)]
    return np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means)] + spread, 1)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products, by floating point where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[-1]
    if largest < EXACT:
        return (candidates.astype(float) @ queries.astype(float)).astype(np.int64)
    return candidates @ queries


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query id, id, product) of the ``k`` largest products of each query, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if not vectors.shape[1]:
        vectors, queries = np.zeros((len(ids), 1), np.int64), np.zeros((len(query_ids), 1), np.int64)
    levels = [s for s in LEVELS if s <= vectors.shape[1]]
    stats = [(_statistics(queries.astype(float), s), _statistics(vectors.astype(float), s)) for s in levels]
    found = []
    for i, query_id in enumerate(query_ids):
        others = ids != query_id
        left = np.flatnonzero(others)
        floor = None
        for of_query, of_vectors in stats:
            bound = of_vectors[left] @ of_query[i]
            bound += 1e-9 * np.abs(bound) + 1e-3  # rounding must not drop a candidate
            if len(left) > k:
                first = left[np.argpartition(-bound, k - 1)[:k]]
                seen = np.sort(_products(queries[i], vectors[first]))[0]
                floor = seen if floor is None else max(floor, seen)
                left = left[bound >= floor]
        products = _products(queries[i], vectors[left])
        top = np.lexsort((ids[left], -products))[:k]
        found.append((np.full(len(top), query_id), ids[left][top], products[top]))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each query (id, v) the ``k`` rows of ``vectors`` (id, v) with the largest inner product.

    Returns (query_id, rank, vec_id, score); a query's own id is not among its results, and fewer than ``k``
    candidates give fewer rows.  ``v`` holds whole numbers; only vectors of the same length are compared.
    """
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    n_queries, n_vectors = blocks(queries, QUERIES_PER_BLOCK), blocks(vectors, CANDIDATES_PER_BLOCK)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "v", F.size("v").alias("size"), own(n_queries).alias("q"), every(n_vectors).alias("c"))
    right = vectors.select("id", "v", F.size("v").alias("size"), own(n_vectors).alias("c"), every(n_queries).alias("q"))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            columns = [np.empty(0, np.int64)] * 3
        else:
            columns = best_of_block(a["id"].to_numpy(), _matrix(a["v"], a.num_rows), b["id"].to_numpy(), _matrix(b["v"], b.num_rows), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    keys = ["size", "q", "c"]
    best = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
