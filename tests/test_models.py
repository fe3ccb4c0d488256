"""Model jobs checked on made-up rows with a known pattern: held-out accuracy and exact forecasts."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridemart.plans import models
from ridemart.sources import schemas
from ridemart.sources.tables import load

BASE = dt.datetime(2021, 3, 1, 8, 0)


def fmt(t: dt.datetime) -> str:
    return t.strftime("%d/%m/%Y %H:%M")


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented riders: members ride and pay often, casual riders rarely; stations on a line."""
    rng = random.Random(3)
    riders, trips, payments, stations = [], [], [], []
    for s in range(20):
        stations.append((f"S{s}", f"Dock {s}", -87.6 + 0.01 * s, 41.9))
    trip_no = 0
    for r in range(1, 401):
        member = r % 2 == 0
        riders.append((r, "A", "B", "1 Main St", "1990-05-05", dt.date(2020, 1, 1), None, member))
        for _ in range(rng.randint(12, 20) if member else rng.randint(1, 2)):
            a, b = rng.randrange(20), rng.randrange(20)
            start = BASE + dt.timedelta(days=rng.randrange(60), minutes=rng.randrange(600))
            km = abs(a - b) * 0.01 * 111.32 * math.cos(math.radians(41.9))
            minutes = max(1, round(4 * km + rng.gauss(0, 0.5)))
            trips.append((f"T{trip_no:06d}", "classic_bike", fmt(start), fmt(start + dt.timedelta(minutes=minutes)),
                          f"S{a}", f"S{b}", r))
            trip_no += 1
        for i in range(rng.randint(5, 9) if member else rng.randint(0, 1)):
            payments.append((r * 100 + i, dt.date(2021, 3, 1) + dt.timedelta(days=i), Decimal("10.00"), r))
    return {
        "riders": spark.createDataFrame(riders, schemas.RIDERS).cache(),
        "trips": spark.createDataFrame(trips, schemas.TRIPS).cache(),
        "payments": spark.createDataFrame(payments, schemas.PAYMENTS).cache(),
        "stations": spark.createDataFrame(stations, schemas.STATIONS).cache(),
    }


def test_habits_of_single_riders(spark):
    """Made-up rides and payments of one busy, one paying and one inactive rider."""
    riders = spark.createDataFrame([(r, "A", "B", None, None, None, None, True) for r in (1, 1, 2, 3)], schemas.RIDERS)
    trips = spark.createDataFrame([
        ("T1", "electric_bike", "06/03/2021 10:00", "06/03/2021 10:10", "A", "A", 1),
        ("T2", " Electric_Bike", "08/03/2021 10:00", "08/03/2021 10:20", "A", "B", 1),
        ("T3", "classic_bike", "05/04/2021 10:00", "07/04/2021 10:00", "A", None, 1),
        ("T4", None, "N/A", None, "A", "B", 1),
        ("T5", "classic_bike", "05/04/2021 10:00", "05/04/2021 10:10", "A", "B", None),
    ], schemas.TRIPS)
    payments = spark.createDataFrame([
        (1, dt.date(2021, 4, 1), Decimal("5.00"), 1), (2, dt.date(2021, 5, 1), None, 1), (3, None, Decimal("2.50"), 2),
    ], schemas.PAYMENTS)
    got = {r.rider_id: r.asDict() for r in models.rider_habits(riders, trips, payments).collect()}
    assert len(got) == 3
    assert got[1] == {
        "rider_id": 1, "rides": 4, "minutes": 2910.0, "usual_minutes": 30.0, "avg_minutes": 15.0,
        "round_trip_share": pytest.approx(1 / 3), "weekend_share": pytest.approx(1 / 3), "electric_share": pytest.approx(2 / 3),
        "payments": 2, "amount": 5.0, "active_months": 3,
    }
    assert (got[2]["payments"], got[2]["amount"], got[2]["active_months"], got[2]["rides"]) == (1, 2.5, 0, 0)
    assert set(got[3].values()) == {3, 0}


def test_segments_separate_heavy_and_light_riders(made_up):
    seg = models.rider_segments(made_up["riders"], made_up["trips"], made_up["payments"], k=2)
    got = {r.rider_id: r.segment for r in seg.collect()}
    assert len(got) == 400
    members = [got[r] for r in got if r % 2 == 0]
    casual = [got[r] for r in got if r % 2 == 1]
    top_member = max(set(members), key=members.count)
    top_casual = max(set(casual), key=casual.count)
    assert top_member != top_casual
    assert members.count(top_member) >= 0.9 * len(members) and casual.count(top_casual) >= 0.9 * len(casual)


def test_propensity_ranks_held_out_riders(spark, made_up):
    frame = models._propensity_frame(made_up["riders"], made_up["trips"], made_up["payments"])
    train, test = frame.randomSplit([0.7, 0.3], seed=11)
    model, _ = models.membership_model(made_up["riders"], made_up["trips"], made_up["payments"], training=train)
    scored = model.transform(test.withColumn("__label", F.col("is_member").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="__label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.95
    out = models.membership_propensity(made_up["riders"], made_up["trips"], made_up["payments"])
    assert out.count() == 200
    assert out.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0


def test_forecast_repeats_a_weekly_pattern(spark):
    # made-up history: station A has 3 departures on Mondays and 1 on other days, for five weeks
    start = dt.date(2021, 3, 1)
    history = [("A", start + dt.timedelta(days=d), 3 if (start + dt.timedelta(days=d)).weekday() == 0 else 1)
               for d in range(35)]
    daily = spark.createDataFrame(history, "start_station_id string, date date, departures bigint")
    stations = spark.createDataFrame([("A", "Dock", 0.0, 0.0), ("B", "Dock", 0.0, 0.0)], schemas.STATIONS)
    got = {(r.station_id, r.date): r.forecast_departures
           for r in models.station_demand_forecast(None, stations, history=daily).collect()}
    last = start + dt.timedelta(days=34)
    for ahead in range(1, 8):
        day = last + dt.timedelta(days=ahead)
        assert got[("A", day)] == (3.0 if day.weekday() == 0 else 1.0)
        assert got[("B", day)] == 0.0


def test_forecast_of_a_held_back_week_beats_repeating_the_last_one(spark, small_dir):
    daily = models.daily_departures(load(spark, small_dir, "trips")).cache()
    week = dt.timedelta(days=7)
    end = dt.date(2022, 6, 30)
    forecast = models.station_demand_forecast(None, load(spark, small_dir, "stations"), history=daily.where(F.col("date") <= end))
    seen = {(r.start_station_id, r.date): r.departures for r in daily.collect()}
    rows = forecast.collect()
    assert {r.date for r in rows} == {end + dt.timedelta(days=d) for d in range(1, 8)}
    actual = [seen.get((r.station_id, r.date), 0) for r in rows]
    off = lambda guesses: sum((g - a) ** 2 for g, a in zip(guesses, actual))
    assert off([r.forecast_departures for r in rows]) < off([seen.get((r.station_id, r.date - week), 0) for r in rows])


def test_duration_model_beats_the_mean_on_held_out_trips(made_up):
    model, frame, test = models.trip_duration_model(made_up["trips"], made_up["stations"], made_up["riders"])
    pred = model.transform(test)
    mean = test.agg(F.avg("trip_duration_minutes")).first()[0]
    rmse = pred.agg(F.sqrt(F.avg(F.pow(F.col("predicted_minutes") - F.col("trip_duration_minutes"), 2)))).first()[0]
    base = test.agg(F.sqrt(F.avg(F.pow(F.col("trip_duration_minutes") - F.lit(mean), 2)))).first()[0]
    assert rmse < 0.5 * base


def test_rides_with_a_wrong_date_do_not_move_the_forecast(spark):
    start = dt.date(2021, 3, 1)
    rows = [("a", start + dt.timedelta(days=i), 20 + i % 7) for i in range(35)]
    wrong = [("a", dt.date(2099, 1, 1), 1), ("a", dt.date(2021, 12, 3), 1)]
    stations = spark.createDataFrame([("a", "A", 0.0, 0.0)], "station_id string, name string, longitude double, latitude double")
    frame = lambda r: spark.createDataFrame(r, "start_station_id string, date date, departures long")
    plain, disturbed = (
        {r.date: r.forecast_departures for r in models.station_demand_forecast(None, stations, history=frame(r)).collect()} for r in (rows, rows + wrong)
    )
    assert plain == disturbed == {start + dt.timedelta(days=35 + i): 20 + i for i in range(7)}
