"""Shortest paths between all nodes of a graph, as products of tiles.

The matrix of known costs is cut into square tiles.  Its product with itself, with sums for products and the minimum for
the sum, gives the best costs over twice as many edges, so the number of rounds is the logarithm of the longest path.  Each
task works on one tile at a time, whatever the number of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 100
FAR = 1 << 61
TILES = "i int, j int, costs binary, better boolean"


def _tile(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(TILE, TILE)


def _filled(edges: pd.DataFrame) -> pd.DataFrame:
    costs = np.full((TILE, TILE), FAR)
    np.minimum.at(costs, (edges.src.to_numpy() % TILE, edges.dst.to_numpy() % TILE), edges.cost.to_numpy())
    return pd.DataFrame({"i": edges.src[:1] // TILE, "j": edges.dst[:1] // TILE, "costs": [costs.tobytes()], "better": True})


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The new tile of each place (i, j) from its products (left, right) and its known tile (null, right), sorted by place."""

    def result():
        new = best if known is None else np.minimum(best, known)
        better = known is None or bool((new < known).any())
        return pa.RecordBatch.from_pydict({"i": pa.array([place[0]], pa.int32()), "j": pa.array([place[1]], pa.int32()), "costs": [new.tobytes()], "better": [better]})

    place = best = known = None
    for batch in batches:
        for i, j, left, right in zip(*(column.to_pylist() for column in batch.columns)):
            if place != (i, j):
                if place is not None:
                    yield result()
                place, best, known = (i, j), np.full((TILE, TILE), FAR), None
            if left is None:
                known = _tile(right)
                continue
            left, right = _tile(left), _tile(right)
            for k in range(TILE):
                np.minimum(best, left[:, k, None] + right[k], out=best)
    if place is not None:
        yield result()


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data in zip(*(column.to_pylist() for column in batch.columns)):
            costs = _tile(data)
            src, dst = np.nonzero(costs < FAR)
            yield pa.RecordBatch.from_pydict({"s": src + i * TILE, "d": dst + j * TILE, "cost": costs[src, dst]})


def shortest_paths(edges: DataFrame) -> DataFrame:
    """(src, dst, cost) for all ordered pairs of different nodes that ``edges`` (src, dst, cost) join, directly or over others.

    Costs are whole numbers from 0 to 2^60 in all.  Nodes are numbered in one task, so they must fit one machine; edges and pairs needn't.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    nodes = nodes.select("id", (F.row_number().over(Window.orderBy("id")) - 1).cast("long").alias("n")).checkpoint(eager=True)
    named = lambda column, number: nodes.select(F.col("id").alias(column), F.col("n").alias(number))
    cells = edges.join(named("src", "s"), "src").join(named("dst", "d"), "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"), F.col("cost").cast("long").alias("cost"))
    tiles = cells.groupBy(F.floor(F.col("src") / TILE), F.floor(F.col("dst") / TILE)).applyInPandas(_filled, TILES).checkpoint(eager=True)
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not tiles.where("better").isEmpty():
        left = tiles.select("i", F.col("j").alias("k"), F.col("costs").alias("left"))
        right = tiles.select(F.col("i").alias("k"), "j", F.col("costs").alias("right"))
        known = tiles.select("i", "j", F.lit(None).cast("binary").alias("left"), F.col("costs").alias("right"))
        pairs = left.join(right, "k").select("i", "j", "left", "right").union(known)
        pairs = pairs.repartition(partitions, "i", "j").sortWithinPartitions("i", "j")
        tiles = pairs.mapInArrow(_best, TILES).checkpoint(eager=True)
    found = tiles.select("i", "j", "costs").mapInArrow(_cells, "s long, d long, cost long").where("s != d")
    return found.join(named("src", "s"), "s").join(named("dst", "d"), "d").select("src", "dst", "cost")
