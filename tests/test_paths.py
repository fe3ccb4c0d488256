"""Fastest connections against Dijkstra's algorithm."""

import heapq
import random
import statistics
from collections import defaultdict

from ridemart.operators import paths
from ridemart.plans.network import fastest_connections
from ridemart.sources.schemas import TRIPS


def test_connections_match_dijkstra(spark):
    pick, rows, times = random.Random(2), [], defaultdict(list)
    names = [f"s{i:03}" for i in range(paths.TILE + 30)]
    routes = [(names[i], names[i + 1]) for i in range(40)] + [tuple(pick.sample(names[35:], 2)) for _ in range(260)]
    for a, b in routes:
        for _ in range(pick.randint(1, 4)):
            minutes = pick.randint(1, 50)
            times[a, b].append(minutes)
            rows.append((f"t{len(rows)}", "x", "05/03/2021 07:00", f"05/03/2021 07:{minutes:02}", a, b, 1))
    rows += [rows[0], ("u", "x", "05/03/2021 07:00", "05/03/2021 07:00", "s000", "s100", 1), ("v", "x", None, None, "s000", "s100", 1), ("w", "x", "05/03/2021 07:00", "05/03/2021 07:01", "s001", "s001", 1)]
    direct = {route: statistics.median(m) for route, m in times.items()}
    following = defaultdict(list)
    for (a, b), minutes in direct.items():
        following[a].append((b, minutes))
    expected = {}
    for source in names:
        best, heap = {}, [(0, 0, source)]
        while heap:
            minutes, rides, at = heapq.heappop(heap)
            if at not in best:
                best[at] = (minutes, rides)
                for to, more in following[at]:
                    heapq.heappush(heap, (minutes + more, rides + 1, to))
        expected |= {(source, to): (*way, direct.get((source, to))) for to, way in best.items() if to != source}
    got = fastest_connections(spark.createDataFrame(rows, TRIPS)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert fastest_connections(spark.createDataFrame([], TRIPS)).count() == 0
