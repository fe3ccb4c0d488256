"""Reusable operators against straightforward versions of the same computation."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import as_bag
from ridemart.operators.dedupe import greatest_per_key
from ridemart.operators.lookup import consensus
from ridemart.operators.sequence import sequence_within_key


def test_sequence_matches_window_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(400)}"
        rows.append((key, rng.randrange(50_000), i))
    rows.append(("lonely", 5, 10**6))
    df = spark.createDataFrame(rows, "k string, t int, id int")
    order = [F.col("t"), F.col("id")]
    got = sequence_within_key(df, "k", order, "t", number="n", previous="p", following="f")
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.select("*", F.row_number().over(w).alias("n"), F.lag("t").over(w).alias("p"),
                         F.lead("t").over(w).alias("f"))
    assert as_bag(got.collect()) == as_bag(expected.collect())
    # the hot key really was cut across several partitions
    spread = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "k", *order)
              .where(F.col("k") == "hot").select(F.spark_partition_id()).distinct().count())
    assert spread > 1


def test_greatest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 1, None), ("a", 1, "b"), ("b", None, None), ("b", None, "z")],
        "k string, o int, v string",
    )
    got = {r.k: (r.o, r.v) for r in greatest_per_key(df, ["k"], [F.col("o")], ["k", "o", "v"]).collect()}
    assert got == {"a": (1, "b"), "b": (None, "z")}


def test_consensus_keeps_only_agreeing_fields(spark):
    df = spark.createDataFrame(
        [(1, "x", True), (1, "x", False), (2, "y", None), (2, "y", None), (3, None, True), (3, "z", True),
         (None, "n", True)],
        "id int, name string, flag boolean",
    )
    got = {r.id: (r.name, r.flag) for r in consensus(df, "id", ["name", "flag"]).collect()}
    assert got == {1: ("x", None), 2: ("y", None), 3: (None, True)}


def test_k_nearest_with_crowded_spots_matches_brute_force(spark):
    import math

    from ridemart.operators.spatial import k_nearest

    # made-up stations: a third stacked on one placeholder spot, a cluster on another, the rest scattered
    rng = random.Random(11)
    pts = [(f"P{i:03d}", 0.0, 0.0) for i in range(100)]
    pts += [(f"Q{i:03d}", 41.9, -87.6) for i in range(40)]
    pts += [(f"R{i:03d}", 41.8 + rng.random() * 0.2, -87.7 + rng.random() * 0.2) for i in range(160)]
    pts += [("Z", -33.9, 151.2)]

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dl = math.radians(b[2] - a[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    expected = set()
    for a in pts:
        ranked = sorted((hav(a, b), b[0]) for b in pts if b[0] != a[0])[:3]
        expected |= {(a[0], r + 1, nid, round(d, 6)) for r, (d, nid) in enumerate(ranked)}
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.id, r.rank, r.neighbor_id, round(r.distance_km, 6)) for r in k_nearest(df, 3).collect()}
    assert got == expected


def test_rows_are_numbered_once_for_all_that_follows(spark):
    rows = spark.range(100).selectExpr("id % 3 AS key", "id")
    numbered = sequence_within_key(rows, "key", [F.col("id")], "id")
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.key, r.seq, r.previous) for r in numbered.collect()} == {(i % 3, i // 3 + 1, i - 3 if i > 2 else None) for i in range(100)}
