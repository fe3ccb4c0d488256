"""Station graph jobs against plain-Python versions of the same algorithms."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridemart.operators.graph import connected_components, pagerank
from ridemart.plans import network
from ridemart.sources.tables import load


def route_counts(base):
    rows = pq.read_table(f"{base}/trips.parquet", columns=["start_station_id", "end_station_id"]).to_pylist()
    w = defaultdict(int)
    for r in rows:
        if r["start_station_id"] is not None and r["end_station_id"] is not None:
            w[(r["start_station_id"], r["end_station_id"])] += 1
    return w


def dense_pagerank(w, d=0.85):
    nodes = sorted({u for u, _ in w} | {v for _, v in w})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), c in w.items():
        m[idx[v], idx[u]] += c
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    # solve (I - d P - d/N * 1 dangling^T) r = (1 - d)/N * 1 directly
    a = np.eye(n) - d * p - d / n * np.outer(np.ones(n), dangling.astype(float))
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_pagerank_matches_direct_solution(spark, which, tiny_dir, odd_dir):
    base = tiny_dir if which == "tiny" else odd_dir
    expected = dense_pagerank(route_counts(base))
    got = {r.station_id: r.rank for r in network.station_flow_rank(load(spark, base, "trips")).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-12)


def test_components_match_union_find(spark, odd_dir):
    w = route_counts(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in w:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.station_id: (r.component, r.component_size)
           for r in network.station_clusters(load(spark, odd_dir, "trips")).collect()}
    assert got == expected


def test_long_chain_settles_in_few_rounds(spark):
    chain = spark.range(600).selectExpr("id AS src", "id + 1 AS dst").union(spark.createDataFrame([(9000, 9000)], "src long, dst long"))
    got = {r.id: r.component for r in connected_components(chain, max_rounds=15).collect()}
    assert got == {**{i: 0 for i in range(601)}, 9000: 9000}


def test_unfinished_results_are_errors(spark):
    chain = spark.range(600).selectExpr("id AS src", "id + 1 AS dst", "1.0D AS weight")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=2)
    with pytest.raises(RuntimeError):
        pagerank(chain, tol=0.0, max_rounds=5)
