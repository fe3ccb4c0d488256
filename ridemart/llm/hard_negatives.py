"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors and candidates are dealt into tiles of bounded size, and every tile of anchors meets every tile of
candidates in a group of its own.  The inner products of a pair of tiles come from Strassen's recursive
multiplication: seven products of half the size instead of eight, on tiles padded with zeros to even sides.
Whole numbers are added and multiplied exactly, so the result doesn't depend on the order of the steps.

Each pair of tiles keeps small heaps, which are merged per anchor: first the best positives, then, once the
positives' scores are known, the best rows of other labels within the window below each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.session import ensure_checkpoint_dir

ANCHORS_PER_TILE = 8_192
CANDIDATES_PER_TILE = 8_192
# Scores held at once: a tile of anchors is multiplied in slices of this many rows.
SLICE = 512
# Below this side, halving a tile costs more additions than it saves multiplications.
SMALLEST_SIDE = 32
# Floating point holds whole numbers exactly up to here.
EXACT = 1 << 53


def _plain_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two small tiles, in floating point where no sum can leave its exact range."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if 0 <= most < EXACT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def _padded(x: np.ndarray) -> np.ndarray:
    rows, columns = x.shape
    return np.pad(x, ((0, rows % 2), (0, columns % 2))) if rows % 2 or columns % 2 else x


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion.

    Sums wrap around at 64 bits and so stay exact modulo 2^64, whatever happens on the way: every entry of the
    product that fits into 64 bits comes out right.
    """
    if min(*a.shape, b.shape[1]) <= SMALLEST_SIDE:
        return _plain_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a, b = _padded(a), _padded(b)
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * m, 2 * n), np.int64)
    product[:m, :n] = p1 + p4 - p5 + p7
    product[:m, n:] = p3 + p5
    product[m:, :n] = p2 + p4
    product[m:, n:] = p1 - p2 + p3 + p6
    return product[:rows, :columns]


def labelled_vectors(rows: DataFrame, label: str | Column = "label", scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, label, v): vectors as whole numbers, each component times ``scale`` rounded down.

    Rows without an id or a label, and vectors that are null or hold a null or non-finite component, are left out.
    Of rows that repeat an id, the one with the greatest label and then vector counts.
    """
    v = F.col("v")
    label = F.col(label) if isinstance(label, str) else label
    named = rows.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite)
    one = whole.groupBy("id").agg(F.max(F.struct("label", "v")).alias("row"))
    return one.select("id", "row.label", F.transform("row.v", lambda x: F.floor(x * scale)).alias("v"))


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(n, -1)


def _tiles(anchors: DataFrame, vectors: DataFrame, extra: tuple[str, ...] = ()):
    """Both sides grouped by pairs of tiles; only vectors of the same length meet."""
    size = F.size("v").alias("size")
    n_anchors = max(1, -(-anchors.count() // ANCHORS_PER_TILE))
    n_vectors = max(1, -(-vectors.count() // CANDIDATES_PER_TILE))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("id", "label", "v", *extra, size, own(n_anchors).alias("a"), every(n_vectors).alias("c"))
    named = [F.col(c).alias(c) for c in ("id", "label", "v")]  # both sides may come from one table
    right = vectors.select(*named, size, own(n_vectors).alias("c"), every(n_anchors).alias("a"))
    keys = ["size", "a", "c"]
    return left.groupBy(keys).cogroup(right.groupBy(keys))


def _scores(anchors: pa.Table, vectors: pa.Table):
    """Per anchor: its row, the order of all candidates by score, then id, and their ids, labels and scores."""
    if not anchors.num_rows or not vectors.num_rows:
        return
    vectors = vectors.sort_by("id")
    ids, labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()
    across = np.ascontiguousarray(_matrix(vectors["v"], len(ids)).T)
    of_anchors = _matrix(anchors["v"], anchors.num_rows)
    for lo in range(0, len(of_anchors), SLICE):
        scores = strassen(of_anchors[lo:lo + SLICE], across)
        for i, row in enumerate(scores, lo):
            yield i, ids, labels, row


def _first(score: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places among ``at`` with the highest scores, ties to the smaller place."""
    if len(at) > k:
        floor = np.partition(score[at], -k)[-k]
        at = at[score[at] >= floor]
    return at[np.argsort(-score[at], kind="stable")[:k]]


def _merged(heaps: DataFrame, keys: list[str], item: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def positives(anchors: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(anchor_id, positive_id, positive_score, rank): for each anchor the ``k`` best other rows of its label."""

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        names, own = a["id"].to_numpy(), a["label"].to_numpy()
        for i, ids, labels, score in _scores(a, b):
            top = _first(score, np.flatnonzero((labels == own[i]) & (ids != names[i])), k)
            found.append(np.stack([np.full(len(top), names[i]), ids[top], score[top]], 1))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found).T.copy())))

    heaps = _tiles(anchors, vectors).applyInArrow(run, "anchor_id long, positive_id long, positive_score long")
    return _merged(heaps, ["anchor_id"], "positive_id", "positive_score", k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, n_positives: int = 5, n_negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score at most as high as
    the positive and at least ``percent`` % of it.

    Both inputs are (id, label, v) from :func:`labelled_vectors`, and anchors are among the vectors.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Higher scores come first, ties by
    smaller id.  Anchors without a positive, and positives without a row in their window, have no result.
    """
    ensure_checkpoint_dir(anchors.sparkSession)
    anchors, vectors = anchors.checkpoint(), vectors.checkpoint()
    best = positives(anchors, vectors, n_positives).checkpoint()
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("known"))
    searched = anchors.join(windows, "id").withColumns({"known_id": F.col("known.positive_id"), "known_score": F.col("known.positive_score")})

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [np.empty((0, 5), np.int64)]
        names, own = a["id"].to_numpy(), a["label"].to_numpy()
        known = list(zip(a["known_id"].to_pylist(), a["known_score"].to_pylist()))
        for i, ids, labels, score in _scores(a, b):
            others = np.flatnonzero(labels != own[i])
            for positive, high in zip(*known[i]):
                low = -(-percent * high // 100)
                top = _first(score, others[(score[others] <= high) & (score[others] >= low)], n_negatives)
                same = np.ones(len(top), np.int64)
                found.append(np.stack([same * names[i], same * positive, ids[top], same * high, score[top]], 1))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, np.concatenate(found).T.copy())))

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    heaps = _tiles(searched, vectors, ("known_id", "known_score")).applyInArrow(run, schema)
    ranked = _merged(heaps, ["anchor_id", "positive_id"], "negative_id", "negative_score", n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
