"""Outings against a plain loop, and account survival against a worked example."""

import datetime
import random
from collections import defaultdict

import pytest

from helpers import as_bag
from ridemart.plans import habits

TRIPS = "trip_id string, rideable_type string, started_at string, ended_at string, start_station_id string, end_station_id string, member_id long"
RIDERS = "rider_id long, first_name string, last_name string, address string, birthday_date string, account_start_date date, account_end_date date, is_member boolean"


def plain_outings(rides, gap=60):
    found, by_rider = [], defaultdict(list)
    for trip_id, start, end, a, b, rider in rides:
        by_rider[rider].append((start, trip_id, end, a, b))
    for rider, trips in by_rider.items():
        outing = []
        for trip in [*sorted(trips), None]:
            if outing and (trip is None or trip[0] > max(t[2] for t in outing) + datetime.timedelta(minutes=gap)):
                start, end = outing[0][0], max(t[2] for t in outing)
                minutes = lambda d: d.total_seconds() / 60
                found.append((rider, start, end, len(outing), sum(minutes(t[2] - t[0]) for t in outing), minutes(end - start), [t[3] for t in outing] + [outing[-1][4]]))
                outing = []
            if trip:
                outing.append(trip)
    return as_bag([(*r[:-1], str(r[-1])) for r in found])


def test_outings_match_a_plain_loop_and_spread_a_busy_rider(spark):
    pick = random.Random(2)
    day = datetime.datetime(2021, 3, 1)
    rides = []
    for i in range(900):
        start = day + datetime.timedelta(minutes=pick.randrange(60_000))
        length = pick.choice([0, 5, 20, 60, 90, 4000 if i % 90 == 0 else 30])
        rides.append((f"t{i}", start, start + datetime.timedelta(minutes=length), pick.choice(["a", "b", None]), pick.choice(["c", None]), pick.choice([1, 1, 1, 2, 3, 4])))
    text = lambda t: t.strftime("%d/%m/%Y %H:%M")
    rows = [(i, "x", text(s), text(e), a, b, m) for i, s, e, a, b, m in rides]
    rows += [rows[0], ("u1", "x", text(day), text(day), "a", "b", None), ("u2", "x", "N/A", text(day), "a", "b", 1), ("u3", "x", text(day), "01/01/2020 00:00", "a", "b", 1)]
    trips = spark.createDataFrame(rows, TRIPS)
    got = habits.rider_outings(trips)
    assert as_bag([(*r[:-1], str(r[-1])) for r in got.collect()]) == plain_outings(rides)
    assert habits.rider_outings(trips.limit(0)).count() == 0


def test_survival_counts_open_accounts_until_today(spark):
    d = datetime.date
    dates = [(d(2020, 1, 31), d(2020, 2, 29)), (d(2020, 1, 1), d(2020, 1, 1)), (d(2020, 1, 10), None), (d(2020, 2, 1), d(2021, 1, 1)), (d(2020, 3, 15), None),
             (d(2020, 5, 1), None), (d(2020, 2, 2), d(2020, 1, 1)), (None, None), (d(2019, 4, 15), d(2020, 4, 15))]
    rows = [(i, None, None, None, None, a, b, None) for i, (a, b) in enumerate(dates)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in habits.account_survival(spark.createDataFrame(rows + rows[:1], RIDERS), "2020-04-20").collect()}
    # months of the accounts of 2020: 2 (closed), 1 (closed), 4, 3 and 2 (still open)
    assert {k[1]: v for k, v in got.items() if k[0] == 2020} == {
        1: (5, 1, pytest.approx(4 / 5)), 2: (4, 1, pytest.approx(3 / 5)), 3: (2, 0, pytest.approx(3 / 5)), 4: (1, 0, pytest.approx(3 / 5))}
    assert [got[2019, m] for m in (1, 12, 13)] == [(1, 0, 1.0), (1, 0, 1.0), (1, 1, 0.0)] and len(got) == 17
