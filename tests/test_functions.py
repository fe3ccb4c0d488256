"""Edge cases of the column functions: time parsing, durations, weekdays and ages."""

import datetime as dt

from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.functions import time as T


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


def test_trip_time_accepts_only_the_exact_shape(spark):
    parse = T.parse_trip_time("v")
    assert one(spark, parse, "01/02/2022 10:00") == dt.datetime(2022, 2, 1, 10, 0)
    for bad in ["31/02/2022 10:00", "1/2/2022 9:00", "01/02/2022 10:00:33", " 01/02/2022 10:00",
                "01/02/2022 10:00 ", "01/02/2022 10:00\n", "01/02/2022 10:00\r", "2022-02-01 10:00:00", "N/A",
                "", "24/12/2021 24:00", None]:
        assert one(spark, parse, bad) is None, bad


def test_duration_is_wall_clock_and_keeps_negatives(spark):
    df = spark.createDataFrame(
        [("14/03/2021 01:50", "14/03/2021 03:10"), ("02/01/2021 10:00", "01/01/2021 10:00")], "s string, e string"
    )
    got = [r[0] for r in df.select(T.duration_minutes(T.parse_trip_time("s"), T.parse_trip_time("e"))).collect()]
    assert got == [80.0, -1440.0]


def test_duration_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("14/03/2021 01:50", "14/03/2021 03:10")], "s string, e string")
        got = df.select(T.duration_minutes(T.parse_trip_time("s"), T.parse_trip_time("e"))).first()[0]
        assert got == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_number_and_name(spark):
    ts = T.parse_trip_time("v")
    assert one(spark, T.weekday_number(ts), "01/05/2022 08:00") == 7
    assert one(spark, T.weekday_name(ts), "01/05/2022 08:00") == "Sunday"
    assert one(spark, T.weekday_number(ts), "02/05/2022 08:00") == 1


def age_on(spark, birthday, on):
    df = spark.createDataFrame([(birthday, on)], "b string, d date")
    return df.select(A.age_from_text("b", F.col("d"))).first()[0]


def test_age_completes_on_the_birthday(spark):
    assert age_on(spark, "2000-06-15", dt.date(2021, 6, 14)) == 20
    assert age_on(spark, "2000-06-15", dt.date(2021, 6, 15)) == 21
    assert age_on(spark, "2000-06-15", dt.date(2000, 1, 1)) == 0


def test_leap_day_birthday_completes_on_28_february(spark):
    assert age_on(spark, "2000-02-29", dt.date(2021, 2, 28)) == 21
    assert age_on(spark, "2000-02-29", dt.date(2024, 2, 28)) == 23


def test_birthday_text_rules(spark):
    assert age_on(spark, "  1990-01-01 ", dt.date(2020, 1, 1)) == 30
    for bad in ["unknown", "", "01/02/1990", "19900101", "1990-02-30", "1990-2-3", "1990-01-01\n", None]:
        assert age_on(spark, bad, dt.date(2020, 1, 1)) is None, bad


def test_duration_in_a_zone_counts_elapsed_time(spark):
    df = spark.createDataFrame([("14/03/2021 01:50", "14/03/2021 03:10")], "s string, e string")
    s, e = T.parse_trip_time("s"), T.parse_trip_time("e")
    got = df.select(T.duration_minutes(s, e, "America/Chicago"), T.duration_minutes(s, e)).first()
    assert tuple(got) == (20.0, 80.0)


def test_epoch_seconds_of_a_wall_clock_time(spark):
    assert one(spark, T.epoch_seconds(T.parse_trip_time("v")), "02/01/1970 00:01") == 86_460
