"""Hand-built star schema read through the CSV reader, with answers worked out by hand.

The riders, payments, stations and trips below are invented for the test:
rider 2 has a leap-day birthday, 3 never pays, 4 never rides, 5 does
neither; payments carry cents, two years and an unknown rider; one station
is unused and one id is alphanumeric; trips cross midnight, use an unknown
station or rider, last zero minutes, carry an impossible date or lack an
end station.  Ages are taken on 2023-01-01.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ridemart.plans import asked, coded, dimensions, facts, warehouse
from ridemart.plans.analytics import rider_age_histogram
from ridemart.sources import schemas
from ridemart.sources.tables import read_csv

AS_OF = "2023-01-01"

RIDERS = """1,Ada,Stone,"1 Elm St, Apt 2",1990-02-15,2019-02-14,,True
2,Bo,Reed,2 Oak St,2000-02-29,2020-06-01,2021-06-01,False
3,Cy,Lane,3 Ash St,1975-07-01,2018-07-01,,True
4,Di,Moss,4 Fir St,1960-12-31,2015-01-01,,False
5,Ed,Park,5 Yew St,,2020-01-01,,
"""
PAYMENTS = """1,2021-01-01,9.00,1
2,2021-02-01,9.50,1
3,2022-02-01,4.49,1
4,2021-02-01,20.25,2
10,2021-04-01,7.00,4
11,2021-02-01,3.00,99
"""
STATIONS = """101,North Dock,-87.63,41.90
102,South Dock,-87.62,41.85
103,Idle Dock,-87.70,41.95
AB-7,Lake Dock,-87.61,41.88
"""
TRIPS = """T1,classic_bike,01/02/2021 08:00,01/02/2021 08:10,101,102,1
T2,electric_bike,19/02/2021 23:40,20/02/2021 00:10,102,101,1
T3,classic_bike,02/03/2021 12:00,02/03/2021 12:20,AB-7,101,1
T4,docked_bike,28/02/2021 17:00,28/02/2021 17:45,101,101,2
T5,classic_bike,06/02/2021 05:59,06/02/2021 06:14,102,999,3
T6,classic_bike,06/02/2021 18:00,06/02/2021 18:05,101,102,99
T7,classic_bike,08/02/2021 09:00,08/02/2021 09:00,101,101,2
T8,classic_bike,31/02/2021 10:00,01/03/2021 10:00,102,102,3
T9,classic_bike,10/02/2021 07:00,10/02/2021 07:08,101,,2
"""


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    frames = {}
    # the trips file carries a byte order mark and CRLF line ends, like exported sheets
    for name, text, schema in [
        ("riders", RIDERS, schemas.RIDERS),
        ("payments", PAYMENTS, schemas.PAYMENTS),
        ("stations", STATIONS, schemas.STATIONS),
        ("trips", "\ufeff" + TRIPS.replace("\n", "\r\n"), schemas.TRIPS),
    ]:
        path = root / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        frames[name] = read_csv(spark, str(path), schema).cache()
    dims = (
        dimensions.dim_trips(frames["trips"]),
        dimensions.dim_riders(frames["riders"], AS_OF),
        dimensions.dim_payments(frames["payments"]),
        dimensions.dim_stations(frames["stations"]),
    )
    return frames, dims


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_reader_strips_bom_and_crlf(star):
    frames, _ = star
    got = rows(frames["trips"].orderBy("trip_id"))
    assert got[0][0] == "T1" and got[0][6] == 1
    assert got[-1][5] is None and got[-1][6] == 2


def test_wide_fact_totals(star):
    _, dims = star
    fact = warehouse.fact_wide(*dims)
    got = fact.selectExpr("count(*)", "count(distinct trip_id)", "sum(trip_duration_minutes)", "sum(amount)").first()
    assert tuple(got) == (14, 8, 245.0, Decimal("112.47"))


def test_minutes_by_weekday(star):
    _, dims = star
    got = rows(coded.minutes_by_weekday(dims[0]))
    assert got == [("Sunday", 45.0), ("Friday", 30.0), ("Saturday", 20.0), ("Tuesday", 20.0),
                   ("Monday", 10.0), ("Wednesday", 8.0), (None, None)]


def test_minutes_by_station(star):
    _, dims = star
    assert rows(coded.minutes_by_start_station(*dims)) == [("102", 105.0), ("101", 80.0), ("AB-7", 60.0)]
    assert rows(coded.minutes_by_end_station(*dims)) == [("101", 195.0), ("102", 35.0), ("999", 15.0)]


def test_minutes_by_rider_age_and_membership(star):
    _, dims = star
    assert sorted(rows(coded.minutes_by_rider_age(*dims)), key=lambda r: r[1]) == [
        (180.0, 1, 32), (45.0, 2, 22), (15.0, 3, None), (5.0, 99, None)]
    assert rows(coded.minutes_by_membership(*dims)) == [(195.0, True), (45.0, False), (5.0, None)]


def test_spend_by_calendar(star):
    _, dims = star
    assert rows(coded.spend_by_month(dims[2])) == [(Decimal("7.00"), 4), (Decimal("37.24"), 2), (Decimal("9.00"), 1)]
    assert rows(coded.spend_by_quarter(dims[2])) == [(Decimal("46.24"), 1), (Decimal("7.00"), 2)]
    assert rows(coded.spend_by_year(dims[2])) == [(Decimal("48.75"), 2021), (Decimal("4.49"), 2022)]


def test_spend_over_fact(star):
    _, dims = star
    assert rows(coded.spend_by_age(*dims)) == [(32, Decimal("68.97")), (22, Decimal("40.50"))]
    assert rows(coded.rider_minutes_and_spend(*dims)) == [(1, 180.0, Decimal("68.97")), (2, 45.0, Decimal("40.50"))]
    assert rows(coded.spend_by_rider_month(*dims)) == [
        (2, Decimal("40.50"), 2), (1, Decimal("125.91"), 2), (1, Decimal("81.00"), 1), (None, Decimal("3.00"), 2)]


def test_spend_detail_pairs_payment_ids_with_rider_ids(star):
    _, dims = star
    got = rows(coded.spend_detail(warehouse.fact_wide(*dims), dims[1], AS_OF))
    assert sorted(got) == sorted(
        [(1, dt.date(2018, 7, 1), 32, Decimal("4.49"))] * 3
        + [(1, dt.date(2019, 2, 14), 32, Decimal("9.00"))] * 3
        + [(1, dt.date(2020, 6, 1), 32, Decimal("9.50"))] * 3
        + [(2, dt.date(2015, 1, 1), 22, Decimal("20.25"))] * 2
    )
    # ordered by the paired rider's age, oldest first
    assert [r[1] for r in got][:2] == [dt.date(2015, 1, 1)] * 2


def test_trip_grain_reports(star):
    frames, _ = star
    ft = facts.fact_trips(frames["trips"], frames["stations"], frames["riders"])
    assert ft.count() == 9
    assert ft.selectExpr("sum(trip_duration_minutes)").first()[0] == 133.0
    by_member = {r[0]: (r[1], r[2]) for r in rows(asked.ride_time_by_membership(ft))}
    assert by_member == {True: (5, 75.0), False: (3, 53.0), None: (1, 5.0)}
    by_age = {r[0]: (r[1], r[2]) for r in rows(asked.ride_time_by_age_at_ride(ft))}
    assert by_age == {20: (2, 8.0), 21: (1, 45.0), 30: (1, 10.0), 31: (2, 50.0), 45: (1, 15.0), None: (2, 5.0)}
    by_station = {r[0]: (r[1], r[2], r[3]) for r in rows(asked.ride_time_by_start_station(ft))}
    assert by_station == {"101": (5, 68.0, 13.6), "102": (3, 45.0, 22.5), "AB-7": (1, 20.0, 20.0)}


def test_payment_grain_reports(star):
    frames, _ = star
    fp = facts.fact_payments(frames["payments"], frames["riders"])
    period = {(r[0], r[1], r[2], r[3]): r[4] for r in rows(asked.spend_by_period(fp))}
    assert period[(None, None, None, 7)] == Decimal("53.24")
    assert period[(2021, 1, 2, 0)] == Decimal("32.75")
    assert period[(2021, 1, None, 1)] == Decimal("41.75")
    assert period[(2022, None, None, 3)] == Decimal("4.49")
    signup = {r[0]: (r[1], r[2]) for r in rows(asked.spend_by_age_at_signup(fp))}
    assert signup == {1: (28, Decimal("22.99")), 2: (20, Decimal("20.25")), 4: (54, Decimal("7.00")),
                      99: (None, Decimal("3.00"))}


def test_rider_month_activity(star):
    frames, _ = star
    act = asked.rider_month_activity(frames["trips"], frames["payments"])
    got = sorted(rows(act), key=lambda r: (r[0], r[1]))
    assert got == [
        (1, dt.date(2021, 1, 1), 0, 0.0, Decimal("9.00")),
        (1, dt.date(2021, 2, 1), 2, 40.0, Decimal("9.50")),
        (1, dt.date(2021, 3, 1), 1, 20.0, Decimal("0.00")),
        (1, dt.date(2022, 2, 1), 0, 0.0, Decimal("4.49")),
        (2, dt.date(2021, 2, 1), 3, 53.0, Decimal("20.25")),
        (3, dt.date(2021, 2, 1), 1, 15.0, Decimal("0.00")),
        (4, dt.date(2021, 4, 1), 0, 0.0, Decimal("7.00")),
        (99, dt.date(2021, 2, 1), 1, 5.0, Decimal("3.00")),
    ]
    rides = {r[0]: (r[1], r[2]) for r in rows(asked.spend_by_monthly_rides(act))}
    assert rides[1] == (4, 0.75) and rides[2] == (1, 3.0)
    minutes = {r[0]: (r[1], r[2]) for r in rows(asked.spend_by_monthly_minutes(act))}
    assert minutes[1] == (4, 15.0) and minutes[99] == (1, 5.0)


def test_age_histogram(spark, star):
    frames, _ = star
    got = rows(rider_age_histogram(spark, frames["riders"], AS_OF).orderBy("bin"))
    assert [r[3] for r in got] == [1, 0, 1, 0, 0, 0, 1, 0, 0, 1]
    assert got[0][1] == 22.0 and got[-1][2] == 62.0


@pytest.fixture(scope="module")
def narrow_star(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden_narrow")
    frames = {}
    for name, text, schema in [
        ("riders", RIDERS, schemas.NARROW_RIDERS),
        ("payments", PAYMENTS, schemas.NARROW_PAYMENTS),
        ("stations", STATIONS, schemas.NARROW_STATIONS),
        ("trips", TRIPS, schemas.NARROW_TRIPS),
    ]:
        path = root / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        frames[name] = read_csv(spark, str(path), schema).cache()
    return (
        dimensions.dim_trips(frames["trips"]),
        dimensions.dim_riders(frames["riders"], AS_OF),
        dimensions.dim_payments(frames["payments"]),
        dimensions.dim_stations(frames["stations"]),
    )


def test_narrow_schemas_lose_text_station_ids_and_cents(narrow_star):
    dims = narrow_star
    fact = warehouse.fact_wide(*dims)
    got = fact.selectExpr("count(*)", "count(distinct trip_id)", "sum(trip_duration_minutes)", "sum(amount)").first()
    assert tuple(got) == (11, 7, 185.0, Decimal("89"))
    assert [(str(r[0]), r[1]) for r in rows(coded.minutes_by_end_station(*dims))] == [
        ("101", 135.0), ("102", 35.0), ("999", 15.0)]
    assert rows(coded.minutes_by_membership(*dims)) == [(135.0, True), (45.0, False), (5.0, None)]
    assert [(r[1], float(r[0])) for r in rows(coded.spend_by_month(dims[2]))] == [(4, 7.0), (2, 37.0), (1, 9.0)]
    assert [(r[0], r[1], float(r[2])) for r in rows(coded.rider_minutes_and_spend(*dims))] == [
        (1, 120.0, 46.0), (2, 45.0, 40.0)]
    assert [(r[0], r[2], float(r[1])) for r in rows(coded.spend_by_rider_month(*dims))] == [
        (2, 2, 40.0), (1, 2, 84.0), (1, 1, 54.0), (None, 2, 3.0)]


def test_reports_run_as_sql_over_published_views(spark, star):
    _, dims = star
    for name, df in zip(("g_dim_trips", "g_dim_riders", "g_dim_payments", "g_dim_stations"), dims):
        df.createOrReplaceTempView(name)
    warehouse.fact_wide(*dims).createOrReplaceTempView("g_fact_table")
    by_sql = spark.sql(
        "SELECT start_station_id, sum(trip_duration_minutes) AS sum_trip_duration_minutes FROM g_fact_table "
        "GROUP BY start_station_id HAVING start_station_id IS NOT NULL ORDER BY sum_trip_duration_minutes DESC"
    )
    assert rows(by_sql) == rows(coded.minutes_by_start_station(*dims))
    weekday_sql = spark.sql(
        "SELECT week_day_name, sum(trip_duration_minutes) AS trip_duration_minutes_sum FROM g_dim_trips "
        "GROUP BY week_day_name"
    )
    assert sorted(rows(weekday_sql), key=str) == sorted(rows(coded.minutes_by_weekday(dims[0])), key=str)


def test_spend_detail_can_pair_payers_with_their_own_account(star):
    _, dims = star
    got = rows(coded.spend_detail(warehouse.fact_wide(*dims), dims[1], AS_OF, fact_key="rider_id"))
    assert {(r[0], r[1]) for r in got} == {(1, dt.date(2019, 2, 14)), (2, dt.date(2020, 6, 1))}


def test_star_schema_builds_from_csv_exports(spark, tmp_path):
    for name, text in [("riders", RIDERS), ("payments", PAYMENTS), ("stations", STATIONS), ("trips", TRIPS)]:
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    from ridemart import jobs

    fact = jobs.warehouse_build_csv(spark, str(tmp_path), as_of=AS_OF, view_prefix="csv_")
    got = fact.selectExpr("count(*)", "sum(trip_duration_minutes)", "sum(amount)").first()
    assert tuple(got) == (14, 245.0, Decimal("112.47"))
    assert spark.sql("SELECT count(*) FROM csv_dim_trips").first()[0] == 9
    narrow = jobs.warehouse_build_csv(spark, str(tmp_path), as_of=AS_OF, narrow=True, view_prefix="narrow_")
    assert tuple(narrow.selectExpr("count(*)", "sum(amount)").first()) == (11, Decimal("89"))
