"""Models over rider and trip behaviour, trained with Spark ML.

* ``rider_segments``: k-means on each rider's ride and spend habits.
* ``membership_propensity``: logistic regression of the membership flag on
  ride behaviour, scoring casual riders.
* ``station_demand_forecast``: next week's daily departures per station from
  the same weekday's recent history.
* ``trip_duration_model``: gradient-boosted trees predicting ride minutes from
  start time, stations, distance, bike type and rider attributes.

Features are built with grouped aggregations and joins; the estimators are
Spark ML's distributed implementations, so training scales with the
cluster like the rest of the jobs.  Training frames are cached because
the estimators pass over them many times (a lost cached block is simply
recomputed).  Seeds are fixed for repeatable runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import age as A
from ridemart.functions import time as T
from ridemart.functions.geo import haversine_km
from ridemart.operators.lookup import consensus
from ridemart.plans.analytics import station_coordinates
from ridemart.plans.dimensions import parsed_trips

SEED = 42


def rider_habits(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per rider id of ``riders`` with ride and spend habits (zeros when inactive).

    Trips and payments are each summed once, per rider and month; all habits follow from these sums.
    """
    ids = riders.where(F.col("rider_id").isNotNull()).select("rider_id").distinct()
    minutes = F.when(F.col("trip_duration_minutes").between(0, 1440), F.col("trip_duration_minutes"))
    measures = {
        "avg_minutes": minutes,
        "round_trip_share": F.col("end_station_id") == F.col("start_station_id"),
        "weekend_share": F.weekday("start_ts") >= 5,
        "electric_share": F.lower(F.trim("rideable_type")) == "electric_bike",
    }
    sums = [f(c.cast("double")).alias(f"{name}_{kind}") for name, c in measures.items()
            for kind, f in (("sum", F.sum), ("count", F.count))]
    rides = (
        parsed_trips(trips)
        .where(F.col("member_id").isNotNull())
        .groupBy(F.col("member_id").alias("rider_id"), T.month_start("start_ts").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("trip_duration_minutes").alias("minutes"), *sums)
    )
    pays = (
        payments.where(F.col("rider_id").isNotNull())
        .groupBy("rider_id", T.month_start("date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("amount"))
    )
    habits = rides.unionByName(pays, allowMissingColumns=True).groupBy("rider_id").agg(
        *[F.sum(c).alias(c) for c in ("rides", "minutes", "payments", "amount")],
        F.sum("avg_minutes_sum").alias("usual_minutes"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(c) for c in measures],
        F.count_distinct("month_start").alias("active_months"),
    )
    return ids.join(habits, "rider_id", "left").select(
        "rider_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in habits.columns if c != "rider_id"]
    )


# usual_minutes leaves out rides over a day and negative ones, which say more about docks than about riders
HABIT_FEATURES = ["rides", "usual_minutes", "avg_minutes", "round_trip_share", "weekend_share", "electric_share",
                  "payments", "amount", "active_months"]


def _log_features(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({f"__l_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in cols})


def rider_segments(riders: DataFrame, trips: DataFrame, payments: DataFrame, k: int = 4) -> DataFrame:
    """Each rider's behaviour segment (0 .. k-1) from k-means on log-scaled, standardised habits."""
    habits = _log_features(rider_habits(riders, trips, payments), HABIT_FEATURES).cache()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"__l_{c}" for c in HABIT_FEATURES], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(featuresCol="__features", predictionCol="segment", k=k, seed=SEED, maxIter=20),
    ])
    model = pipeline.fit(habits)
    return model.transform(habits).select(
        "rider_id", F.col("segment").cast("int").alias("segment"), "rides", "minutes", "payments", "amount",
        "active_months",
    )


def _propensity_frame(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    member = consensus(riders, "rider_id", ["is_member"])
    habits = _log_features(rider_habits(riders, trips, payments), HABIT_FEATURES)
    return habits.join(member, "rider_id", "left")


def membership_model(riders: DataFrame, trips: DataFrame, payments: DataFrame, training: DataFrame | None = None):
    """Fit the propensity pipeline on riders whose membership flag is known (or on ``training``)."""
    frame = _propensity_frame(riders, trips, payments).cache()
    known = training if training is not None else frame.where(F.col("is_member").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"__l_{c}" for c in HABIT_FEATURES], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="__features", labelCol="__label", regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(known.withColumn("__label", F.col("is_member").cast("double"))), frame


def membership_propensity(riders: DataFrame, trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Probability that each casual rider behaves like a member, highest first."""
    model, frame = membership_model(riders, trips, payments)
    casual = frame.where(F.col("is_member") == F.lit(False))
    scored = model.transform(casual.withColumn("__label", F.lit(0.0)))
    return scored.select(
        "rider_id", vector_to_array("probability")[1].alias("propensity"), "rides", "minutes", "amount"
    ).orderBy(F.col("propensity").desc(), "rider_id")


def daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and day (stations without rides on a day are absent)."""
    return (
        parsed_trips(trips)
        .where(F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull())
        .groupBy("start_station_id", F.to_date("start_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def station_demand_forecast(trips: DataFrame, stations: DataFrame, horizon: int = 7, weeks: int = 4,
                            history: DataFrame | None = None) -> DataFrame:
    """Forecast daily departures per listed station for the ``horizon`` days after the last usual day.

    A day is usual from a tenth of the median day's rides on, so that a few rides with a wrong date, however late,
    don't move the forecast.

    Each forecast is the mean departures of the same weekday over the
    ``weeks`` weeks before the forecast window (days without rides count
    0), the seasonal average that suits weekly commuting patterns.
    """
    daily = history if history is not None else daily_departures(trips)
    days = daily.groupBy("date").agg(F.sum("departures").alias("rides"))
    last = days.where(10 * F.col("rides") >= days.select(F.median("rides")).scalar()).select(F.max("date")).scalar()
    listed = stations.where(F.col("station_id").isNotNull()).select(
        F.col("station_id").alias("start_station_id")).distinct()
    targets = listed.select(
        "start_station_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("__ahead")
    ).withColumn("date", F.date_add(last, F.col("__ahead")))
    # the same weekday in each of the ``weeks`` weeks that end on or before the last ride date
    first_back = F.floor((F.col("__ahead") - 1) / 7).cast("int") + 1
    lookback = targets.select(
        "start_station_id", "date", first_back.alias("__first"),
        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("__w"),
    ).withColumn("__past", F.date_sub(F.col("date"), (F.col("__first") + F.col("__w")) * 7))
    history_rows = lookback.join(
        daily.select("start_station_id", F.col("date").alias("__past"), "departures"),
        ["start_station_id", "__past"], "left",
    )
    return history_rows.groupBy("start_station_id", "date").agg(
        (F.sum(F.coalesce(F.col("departures"), F.lit(0))) / weeks).alias("forecast_departures")
    ).withColumnRenamed("start_station_id", "station_id")


def _duration_frame(trips: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    coords = station_coordinates(stations)
    start = coords.select(F.col("station_id").alias("__s"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon"))
    end = coords.select(F.col("station_id").alias("__e"), F.col("lat").alias("__elat"), F.col("lon").alias("__elon"))
    profile = consensus(riders, "rider_id", ["is_member", "birthday_date"]).select(
        F.col("rider_id").alias("__r"), "is_member", "birthday_date"
    )
    p = (
        parsed_trips(trips)
        .join(start, F.col("start_station_id") == F.col("__s"), "left")
        .join(end, F.col("end_station_id") == F.col("__e"), "left")
        .join(profile, F.col("member_id") == F.col("__r"), "left")
    )
    return p.select(
        "trip_id",
        "trip_duration_minutes",
        F.hour("start_ts").cast("double").alias("hour"),
        F.weekday("start_ts").cast("double").alias("weekday"),
        F.coalesce(F.lower(F.trim("rideable_type")), F.lit("unknown")).alias("bike_type"),
        F.coalesce(haversine_km("__slat", "__slon", "__elat", "__elon"), F.lit(-1.0)).alias("distance_km"),
        F.coalesce((F.col("start_station_id") == F.col("end_station_id")).cast("double"), F.lit(0.0))
        .alias("round_trip"),
        F.coalesce(F.col("is_member").cast("double"), F.lit(0.5)).alias("member"),
        F.coalesce(A.age_from_text("birthday_date", F.to_date("start_ts")).cast("double"), F.lit(-1.0)).alias("age"),
        F.col("start_ts").isNotNull().alias("__usable"),
    )


DURATION_FEATURES = ["hour", "weekday", "distance_km", "round_trip", "member", "age"]


def trip_duration_model(trips: DataFrame, stations: DataFrame, riders: DataFrame, train_share: float = 0.8):
    """Fit a gradient-boosted tree model of ride minutes on trips with a sane duration.

    Returns (model, frame, test): the fitted pipeline, the feature frame of
    every trip and the held-out trips (not used in fitting).
    """
    # fitting passes over the features many times and scoring once more: join them up only once
    frame = _duration_frame(trips, stations, riders).checkpoint(eager=True)
    labelled = frame.where(F.col("__usable") & F.col("trip_duration_minutes").between(1, 1440))
    chosen = F.pmod(F.xxhash64("trip_id", F.lit(SEED)), F.lit(1000)) < int(train_share * 1000)
    train, test = labelled.where(chosen), labelled.where(~chosen)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="bike_type", outputCol="__bike", handleInvalid="keep"),
        OneHotEncoder(inputCols=["__bike"], outputCols=["__bike_vec"]),
        VectorAssembler(inputCols=[*DURATION_FEATURES, "__bike_vec"], outputCol="__features"),
        GBTRegressor(featuresCol="__features", labelCol="trip_duration_minutes", predictionCol="predicted_minutes",
                     maxIter=20, maxDepth=5, seed=SEED),
    ])
    return pipeline.fit(train), frame, test


def trip_duration_predictions(trips: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """Predicted ride minutes for every trip with a parsed start, beside the actual minutes."""
    model, frame, _ = trip_duration_model(trips, stations, riders)
    return model.transform(frame.where(F.col("__usable"))).select(
        "trip_id", "trip_duration_minutes", "predicted_minutes"
    )
