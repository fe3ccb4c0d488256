"""Parts of payments are worked out from versions of trips and payments that were chosen once."""

import datetime
from decimal import Decimal

from ridemart.plans.allocation import payment_allocation
from ridemart.sources.schemas import PAYMENTS, TRIPS


def test_versions_are_chosen_once_for_all_kinds_of_parts(spark):
    trips = spark.createDataFrame([(t, "classic", f"0{d}/02/2021 10:00", f"0{d}/02/2021 10:20", "1", "2", 7) for t, d in (("a", 1), ("b", 2), ("c", 3), ("c", 3))], TRIPS)
    payments = spark.createDataFrame([(1, datetime.date(2021, 2, 5), Decimal("10.00"), 7), (2, datetime.date(2021, 3, 5), Decimal("4.00"), 7)], PAYMENTS)
    links = spark.createDataFrame([(1, "a", Decimal("5.00"))], "payment_id long, trip_id string, amount decimal(12,2)")
    parts = payment_allocation(payments, links, trips)
    assert "ended_at" not in parts._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in parts.collect()} == {
        (1, "a", "trip", Decimal("5.00")), (1, "a", "pass", Decimal("1.67")), (1, "b", "pass", Decimal("1.67")), (1, "c", "pass", Decimal("1.66")),
        (2, None, "open", Decimal("4.00")),
    }
