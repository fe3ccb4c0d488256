"""Clean and erased tables over made-up rows."""

import datetime

from pyspark.sql import functions as F

from ridemart.plans import cleaning, erasure
from ridemart.sources.schemas import RIDER_UPDATES, RIDERS, STATIONS, TRIP_LANDING, TRIPS


def test_times_are_read_in_every_known_shape(spark):
    shapes = {
        "05/03/2021 07:08": "2021-03-05 07:08:00", "5/3/2021 7:08": "2021-03-05 07:08:00", "03/25/2021 07:08:09": "2021-03-25 07:08:09",
        "2021-3-5 07:08": "2021-03-05 07:08:00", " \t2021-03-05 07:08:59\n": "2021-03-05 07:08:59", "30/02/2021 07:08": None, "05/03/21 07:08": None,
        "05/03/2021  07:08": None, "05/03/2021 24:00": None, "05/03/2021 07:60": None, "05/03/2021 07:08:60": None, "2021/03/05 07:08": None,
        "05/03/2021T07:08": None, "N/A": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in shapes], "t string").select("t", cleaning.read_time(cleaning.trimmed("t")).cast("string").alias("at"))
    assert {r.t: r.at for r in df.collect()} == shapes
    days = {"1984-08-18": 18, " 18/8/1984": 18, "08/18/1984": 18, "19840818": 18, "30/02/1984": None, "1984081": None}
    df = spark.createDataFrame([(t,) for t in days], "t string").select("t", F.dayofmonth(cleaning.read_date(cleaning.trimmed("t"))).alias("day"))
    assert {r.t: r.day for r in df.collect()} == days


def test_clean_tables_and_what_they_could_not_read(spark):
    stations = spark.createDataFrame([("Ab", " A ", 0.0, 0.0), ("AB", "B", 1.0, 0.0), ("Ab", " A ", 0.0, 0.0)], STATIONS)
    rows = [("t", " E_Bike ", "1/2/2021 3:04", "2021-02-01 03:30", "ab", " Ab", 1), ("t", "e", "x", "01/02/2021 03:10", "AB", "zz", 1), ("u", "", "soon", None, "", None, None)]
    trips = spark.createDataFrame(rows, TRIPS)
    at = lambda minute: datetime.datetime(2021, 2, 1, 3, minute)
    got = {r.trip_id: tuple(r)[1:] for r in cleaning.clean_trips(trips, stations).collect()}
    assert got == {"t": ("e_bike", at(4), at(30), "AB", "Ab", 1), "u": (None,) * 6}
    assert sorted(tuple(r) for r in cleaning.clean_stations(stations).collect()) == [("AB", "B", 1.0, 0.0), ("Ab", "A", None, None)]
    riders = spark.createDataFrame([(1, " Ann", "", "x", "8/18/1984", None, None, True), (2, None, None, None, "unknown", None, None, None)], RIDERS)
    assert [(r.first_name, r.last_name, str(r.birthday_date)) for r in cleaning.clean_riders(riders).orderBy("rider_id").collect()] == [("Ann", None, "1984-08-18"), (None, None, "None")]
    assert sorted(tuple(r) for r in cleaning.unreadable(trips, riders).collect()) == [
        ("riders", "2", "birthday_date", "unknown"), ("trips", "t", "started_at", "x"), ("trips", "u", "started_at", "soon")]


def test_erased_riders_leave_only_their_removal(spark):
    at = lambda day: datetime.datetime(2021, 1, day)
    riders = spark.createDataFrame([(i, "Ann", None, None, None, None, None, True) for i in (1, 2, 3)], RIDERS)
    change = lambda rider, op, day: (rider, op, None if op == "D" else "Bo", None, None, None, None, None, None, at(day))
    changes = spark.createDataFrame([change(1, "D", 3), change(1, "U", 2), change(2, "I", 3), change(2, "D", 2), change(7, "I", 1), change(7, "D", 2)], RIDER_UPDATES)
    erased = erasure.removed_riders(riders, changes)
    assert {r.erased for r in erased.collect()} == {1, 7}
    left = erasure.only_removals(changes, erased)
    assert sorted((r.rider_id, r.op, r.first_name) for r in left.where("rider_id != 2").collect()) == [(1, "D", None), (7, "D", None)] and left.count() == 4
    again = erasure.removed_riders(riders.where("rider_id != 1"), left)
    assert {r.erased for r in again.collect()} == {1, 7}

    lines = {  # riders' ids stand in the seventh field; station ids may look alike
        "t,b,x,y,1,7,1": "t,b,x,y,1,7,", "t,b,x,y,1,7,2\r": "t,b,x,y,1,7,2\r", 't,"b,1",x,y,1,1,"7"\r': 't,"b,1",x,y,1,1,""\r', "t,b,x,y,1,7,1,extra,7": "t,b,x,y,1,7,,extra,",
        "t,b,x,y,1": "t,b,x,y,1", "": "", "t,b,x,y,1,1,12.5": "t,b,x,y,1,1,12.5", "t,b,x,y,1,1,XY1": "t,b,x,y,1,1,XY1",
    }
    landing = spark.createDataFrame([("f", n, line, at(1)) for n, line in enumerate(lines)] + [("f", 0, "t,b,x,y,1,7,1", at(1))], TRIP_LANDING)
    got = erasure.lines_without_ids(landing, erased)
    assert got.count() == len(lines) + 1 and {r.line_no: r.line for r in got.collect()} == dict(enumerate(lines.values()))


def test_a_text_is_trimmed_once_however_it_is_read(spark):
    rows = spark.createDataFrame([(" 31/1/2021 9:05 ",)], "t string")
    for read in (cleaning.read_time, cleaning.read_date):
        plan = rows.select(read(cleaning.trimmed("t")).alias("v"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_replace(") == 1
