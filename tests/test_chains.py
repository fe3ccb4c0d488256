"""Frequent station chains against enumerating every chain of every rider."""

import datetime
import random
from collections import Counter, defaultdict

from ridemart.plans.chains import frequent_station_chains

TRIPS = "trip_id string, rideable_type string, started_at string, ended_at string, start_station_id string, end_station_id string, member_id long"


def test_chains_match_full_enumeration(spark):
    pick, rows, sequences = random.Random(4), [], defaultdict(list)
    commute = ["a", "b", "a", "b", "c", "d"]
    for rider in range(40):
        at = datetime.datetime(2021, 5, 1)
        for _ in range(pick.randint(1, 6)):
            for station in commute if pick.random() < 0.5 else pick.choices(["a", "b", "c", None, "e"], k=3):
                at += datetime.timedelta(minutes=pick.choice([0, 30, 900]))  # trips at the same time follow in order of their ids
                sequences[rider].append((at, f"t{len(rows):05}", station))
                rows.append((f"t{len(rows):05}", "x", at.strftime("%d/%m/%Y %H:%M"), None, station, "z", rider))
    rows += [rows[3], ("u", "x", "soon", None, "a", "z", 1), ("v", "x", rows[0][2], None, "a", "z", None)]
    riders, places = defaultdict(set), Counter()
    for rider, trips in sequences.items():
        stations = [s for *_, s in sorted(trips)]
        for i in range(len(stations)):
            for j in range(i + 2, len(stations) + 1):
                if None not in stations[i:j]:
                    riders[tuple(stations[i:j])].add(rider)
                    places[tuple(stations[i:j])] += 1
    expected = {(c, len(r), places[c]) for c, r in riders.items() if len(r) >= 10}
    got = frequent_station_chains(spark.createDataFrame(rows, TRIPS)).collect()
    assert {(tuple(r.stations), r.riders, r.occurrences) for r in got} == expected and len(got) == len(expected)
    assert max(len(c) for c, *_ in expected) >= 6
    assert frequent_station_chains(spark.createDataFrame(rows[:5], TRIPS)).count() == 0
