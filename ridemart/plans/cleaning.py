"""Clean versions of the delivered tables, so that reports lose no rows to differently written values.

Every table is one aggregation per key over its rows; trips look up the spelling of their station ids in a small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import time as T
from ridemart.operators.dedupe import greatest_per_key
from ridemart.plans.quality import dedupe_payments
from ridemart.sources.schemas import RIDERS, STATIONS, TRIPS

BLANKS = r"[\x09-\x0D\x{85}\p{Z}]+"
CLOCK = r" [0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?"
SLASHED, DASHED = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
NAMES = {schema: [f.name for f in schema.fields] for schema in (TRIPS, RIDERS, STATIONS)}


def trimmed(column: str) -> Column:
    """Text without white space of any kind at its ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(column, rf"^{BLANKS}|{BLANKS}\z", ""), F.lit(""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _from_parts(text: Column, use: Callable[..., Column]) -> Column:
    """``use`` of the first six numbers in ``text``."""
    numbers = F.transform(F.split(text, "[-/ :]"), lambda part: part.try_cast("int"))
    return _once(numbers, lambda n: use(*[F.get(n, F.lit(i)) for i in range(6)]))


def read_time(text: Column) -> Column:
    """A wall-clock time written day/month/year, month/day/year (if the former is no real date) or year-month-day."""
    at = lambda year, month, day, hour, minute, second: F.try_make_timestamp_ntz(year, month, day, hour, minute, F.coalesce(second, F.lit(0)))
    slashed = lambda a, b, c, *clock: F.coalesce(at(c, b, a, *clock), at(c, a, b, *clock))
    return _once(text, lambda t: F.when(t.rlike(rf"^{SLASHED}{CLOCK}\z"), _from_parts(t, slashed)).when(t.rlike(rf"^{DASHED}{CLOCK}\z"), _from_parts(t, at)))


def read_date(text: Column) -> Column:
    """A date in one of the ways of :func:`read_time`, or as eight digits from the year on."""
    on = lambda year, month, day: F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    digits = lambda t: [F.substring(t, start, n).try_cast("int") for start, n in ((1, 4), (5, 2), (7, 2))]
    return _once(text, lambda t: (
        F.when(t.rlike(rf"^{SLASHED}\z"), _from_parts(t, lambda a, b, c, d, e, f: F.coalesce(on(c, b, a), on(c, a, b))))
        .when(t.rlike(rf"^{DASHED}\z"), _from_parts(t, lambda a, b, c, d, e, f: on(a, b, c)))
        .when(t.rlike(r"^[0-9]{8}\z"), on(*digits(t)))
    ))


def _spelled_like(trips: DataFrame, column: str, stations: DataFrame) -> DataFrame:
    """``trips`` with the ids in ``column`` written as in ``stations`` where they differ in upper and lower case only."""
    known = stations.groupBy(F.lower("station_id").alias("__lower")).agg(F.sort_array(F.collect_set("station_id")).alias("__ids"))
    joined = trips.join(known, F.lower(column) == F.col("__lower"), "left")
    spelled = F.when(F.array_contains("__ids", F.col(column)), F.col(column)).otherwise(F.coalesce(F.get("__ids", F.lit(0)), F.col(column)))
    return joined.withColumn(column, spelled).drop("__lower", "__ids")


def clean_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per trip id, the version with the latest end, with readable times, bike types and station ids."""
    rows = greatest_per_key(trips, ["trip_id"], [read_time(trimmed("ended_at"))], NAMES[TRIPS]).select(
        "trip_id", F.lower(trimmed("rideable_type")).alias("rideable_type"),
        *[T.as_timestamp(read_time(trimmed(c))).alias(c) for c in ("started_at", "ended_at")],
        *[trimmed(c).alias(c) for c in ("start_station_id", "end_station_id")], "member_id",
    )
    for column in ("start_station_id", "end_station_id"):
        rows = _spelled_like(rows, column, stations)
    return rows


def clean_riders(riders: DataFrame) -> DataFrame:
    """One row per rider id, with trimmed texts and the birthday as a date."""
    texts = {c: trimmed(c) for c in ("first_name", "last_name", "address")}
    return greatest_per_key(riders, ["rider_id"], [], NAMES[RIDERS]).withColumns({**texts, "birthday_date": read_date(trimmed("birthday_date"))})


def clean_stations(stations: DataFrame) -> DataFrame:
    """One row per station id, with a trimmed name; a position of (0, 0) becomes null."""
    placed = (F.col("longitude") != 0) | (F.col("latitude") != 0)
    return greatest_per_key(stations, ["station_id"], [], NAMES[STATIONS]).select(
        "station_id", trimmed("name").alias("name"), *[F.when(placed, F.col(c)).alias(c) for c in ("longitude", "latitude")]
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id."""
    return dedupe_payments(payments)


def unreadable(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """(table_name, row_id, column_name, value): every distinct text that holds something but can't be read as the time or date it stands for."""

    def of(table: str, df: DataFrame, key: str, column: str, read) -> DataFrame:
        bad = df.where(trimmed(column).isNotNull() & read(trimmed(column)).isNull())
        return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"), F.lit(column).alias("column_name"), F.col(column).alias("value"))

    times = of("trips", trips, "trip_id", "started_at", read_time).union(of("trips", trips, "trip_id", "ended_at", read_time))
    return times.union(of("riders", riders, "rider_id", "birthday_date", read_date)).distinct()
