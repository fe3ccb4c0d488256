"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the graph as DataFrames (one row per node, one per
weighted edge) and run each round as a join and a grouped aggregation in
which the previous state appears exactly once, so a plan of several
unrolled rounds grows linearly.  After a block of rounds the state is
checkpointed to the shared checkpoint folder: that cuts the
lineage (a lost executor recomputes from the last checkpoint only) and
lets the driver compare the new state with the previous checkpoint,
reading back a single number to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# PageRank rounds between extrapolation steps (the last two are kept to estimate the decay rate).
PAGERANK_ROUNDS_PER_BLOCK = 5


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 1000) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    Nodes are all ids appearing in ``edges``.  The rank solves
    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + D / N), with W(u)
    the out-weight of u and D the rank held by nodes without out-edges;
    ranks sum to 1.

    Since D / N adds the same amount to every node, r is proportional to
    the solution x of x = (1 - d) / N + d * sum_u x(u) w(u, v) / W(u): power
    iteration runs on x (each round needs only the previous x once) and
    the result is normalised to sum 1 at the end.  Nodes without incoming
    edges keep x = (1 - d) / N, so their contributions are computed once
    and only nodes with incoming edges iterate.

    After each block of rounds the error is dominated by the slowest
    mode of the iteration, whose decay rate is estimated from the last two
    round-to-round changes; the iterate then jumps to the limit of that
    geometric tail (power extrapolation, as in Kamvar et al., "Extrapolation
    Methods for Accelerating PageRank Computations", WWW 2003).  Plain
    rounds follow, so the fixed point is unchanged and any poor jump is
    corrected.  Iteration stops when the L1 change over a block of rounds
    falls below ``tol``; not getting there within ``max_rounds`` is an error.
    """
    spark = edges.sparkSession
    # the edge list feeds several setup steps; compute it once
    edges = edges.checkpoint(eager=True)
    nodes = _nodes(edges).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    base = (1.0 - damping) / n
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("__w_out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("__w_out")).alias("__p"))
    targets = edges.select(F.col("dst").alias("id")).distinct()
    sources_only = nodes.join(targets, "id", "left_anti")
    # contributions of nodes without incoming edges, constant from the first round on
    fixed = (
        links.join(sources_only.withColumnRenamed("id", "src"), "src", "left_semi")
        .groupBy("dst")
        .agg(F.sum(F.lit(base) * F.col("__p")).alias("__in"))
    )
    moving_links = links.join(targets.withColumnRenamed("id", "src"), "src", "left_semi")
    targets = targets.checkpoint(eager=True)
    fixed = targets.withColumnRenamed("id", "dst").join(fixed, "dst", "left").select(
        "dst", F.coalesce(F.col("__in"), F.lit(0.0)).alias("__in")
    ).checkpoint(eager=True)
    moving_links = moving_links.checkpoint(eager=True)

    x = targets.select("id", F.lit(1.0 / n).alias("x")).checkpoint(eager=True)

    def step(prev: DataFrame) -> DataFrame:
        flow = prev.join(moving_links, prev["id"] == moving_links["src"]).select(
            "dst", (F.col("x") * F.col("__p")).alias("__in")
        )
        return (
            flow.unionByName(fixed)
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(base) + F.lit(damping) * F.sum("__in")).alias("x"))
        )

    rounds = 0
    while True:
        nxt = x
        for _ in range(PAGERANK_ROUNDS_PER_BLOCK - 2):
            nxt = step(nxt)
        a = nxt.checkpoint(eager=True)
        b = step(a).checkpoint(eager=True)
        c = step(b).checkpoint(eager=True)
        rounds += PAGERANK_ROUNDS_PER_BLOCK
        joined = (
            c.join(b.withColumnRenamed("x", "__b"), "id")
            .join(a.withColumnRenamed("x", "__a"), "id")
            .join(x.withColumnRenamed("x", "__start"), "id")
        )
        change, num, den = joined.agg(
            F.sum(F.abs(F.col("x") - F.col("__start"))),
            F.sum((F.col("x") - F.col("__b")) * (F.col("__b") - F.col("__a"))),
            F.sum(F.pow(F.col("__b") - F.col("__a"), 2)),
        ).first()
        if change is None or change < tol:
            x = c
            break
        if rounds >= max_rounds:
            raise RuntimeError(f"ranks still change by {change:.3g} after {rounds} rounds")
        ratio = num / den if den else 0.0
        if 0.0 < ratio < 1.0:
            # the error left after a few rounds lies mostly along the slowest mode, which shrinks by
            # ``ratio`` each round: jump to the limit of that geometric tail
            x = (
                c.join(b.withColumnRenamed("x", "__b"), "id")
                .select("id", (F.col("x") + F.lit(ratio / (1.0 - ratio)) * (F.col("x") - F.col("__b"))).alias("x"))
                .checkpoint(eager=True)
            )
        else:
            x = c
    every = x.unionByName(sources_only.select("id", F.lit(base).alias("x")))
    total = every.select(F.sum("x")).scalar()
    return every.select("id", (F.col("x") / total).alias("rank"))


def _star(edges: DataFrame) -> DataFrame:
    """One contraction step over (u, v) links with u > v: first every neighbour above a node, then
    every neighbour below it, is linked to the smallest node around it.  Keeps components as they
    are and adds no links in total."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("__m"))
    up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("__m").alias("v")).distinct()
    lowest = up.groupBy("u").agg(F.min("v").alias("__m"))
    across = up.join(lowest, "u").where("v > __m").select(F.col("v").alias("u"), F.col("__m").alias("v"))
    return lowest.select("u", F.col("__m").alias("v")).union(across).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst), ids of any orderable type.

    Returns (id, component): every node with the smallest id of its component.  Links are contracted
    towards the smallest node around them (the alternating large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond", SoCC 2014) until each component is a star around
    its smallest node.  The rounds grow with the logarithm of a component's size, not with its diameter,
    and each one is a grouped minimum and a join, so a node with very many links is reduced before the
    shuffle.  Raises an error if ``max_rounds`` do not suffice.  Links with a null end are left out.
    """
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").distinct().checkpoint(eager=True)
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = links.distinct()
    state = None
    for _ in range(max_rounds):
        links = _star(links).checkpoint(eager=True)
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return _nodes(edges).join(links.withColumnRenamed("u", "id"), "id", "left").select(
                "id", F.coalesce("v", "id").alias("component")
            )
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
