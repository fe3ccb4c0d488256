"""Operational reports on a handful of made-up rows, with the expected figures worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import as_bag
from ridemart.plans import analytics, quality
from ridemart.sources import schemas

MARCH_1, MARCH_2, APRIL_5 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 4, 5)


@pytest.fixture(scope="module")
def tables(spark):
    """A repeated trip, a ride over midnight, unreadable times, an unknown rider and one listed twice."""
    trips = [
        ("T1", " Classic_Bike ", "01/03/2021 08:00", "01/03/2021 08:10", "A", "B", 1),
        ("T1", " Classic_Bike ", "01/03/2021 08:00", "01/03/2021 08:10", "A", "B", 1),
        ("T2", "classic_bike", "01/03/2021 23:50", "02/03/2021 00:05", "A", "A", 2),
        ("T3", None, "02/03/2021 09:00", None, "A", "b", 9),
        ("T4", "electric_bike", "2021-03-02 09:00", "02/03/2021 10:00", "B", "A", None),
        ("T5", "electric_bike", "05/04/2021 08:30", "05/04/2021 08:20", None, "B", 3),
    ]
    riders = [(i, "A", "B", None, None, None, None, member) for i, member in ((1, True), (2, False), (3, True), (3, False), (4, True))]
    payments = [
        (1, dt.date(2021, 3, 5), Decimal("10.00"), 1), (2, dt.date(2021, 3, 6), None, 1),
        (3, dt.date(2021, 5, 1), Decimal("4.00"), 8), (4, None, Decimal("1.00"), 2),
    ]
    stations = [("A", "Dock A", 0.0, 0.0), ("B", "Dock B", 0.0, 0.0)]
    rows = {"trips": trips, "riders": riders, "payments": payments, "stations": stations}
    return {name: spark.createDataFrame(r, schemas.BY_NAME[name]) for name, r in rows.items()}


EXPECTED = {
    (quality.orphan_references, "trips payments riders stations"): [
        ("trips.member_id", "9", 1), ("payments.rider_id", "8", 1), ("trips.end_station_id", "b", 1),
    ],
    (analytics.membership_share_by_station, "trips riders"): [("A", 2, 1, 1, 2 / 3), ("B", 0, 0, 1, None)],
    (analytics.monthly_active_riders, "trips payments"): [
        (MARCH_1, 3, 1), (dt.date(2021, 4, 1), 1, 0), (dt.date(2021, 5, 1), 0, 1),
    ],
    (analytics.rider_lifetime_summary, "riders trips payments"): [
        (1, 2, dt.datetime(2021, 3, 1, 8), dt.datetime(2021, 3, 1, 8), 20.0, 2, 10.0),
        (2, 1, dt.datetime(2021, 3, 1, 23, 50), dt.datetime(2021, 3, 1, 23, 50), 15.0, 1, 1.0),
        (3, 1, dt.datetime(2021, 4, 5, 8, 30), dt.datetime(2021, 4, 5, 8, 30), -10.0, 0, 0.0),
        (4, 0, None, None, 0.0, 0, 0.0),
    ],
    (analytics.station_daily_flow, "trips"): [
        ("A", MARCH_1, 3, 0, -3), ("A", MARCH_2, 1, 2, 1), ("B", MARCH_1, 0, 2, 2), ("B", APRIL_5, 0, 1, 1),
    ],
    (analytics.hourly_demand_by_type, "trips"): [
        ("classic_bike", 1, 8, 2), ("classic_bike", 1, 23, 1), (None, 2, 9, 1), ("electric_bike", 1, 8, 1),
    ],
    (analytics.station_peak_hour, "trips"): [("A", 8, 2)],
}


@pytest.mark.parametrize(("report", "inputs"), EXPECTED, ids=lambda x: getattr(x, "__name__", ""))
def test_report(tables, report, inputs):
    got = report(*[tables[name] for name in inputs.split()])
    assert as_bag(got.collect()) == as_bag(EXPECTED[report, inputs])
