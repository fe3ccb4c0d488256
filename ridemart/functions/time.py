"""Trip time columns.

Trip times arrive as zone-less wall-clock text ``dd/MM/yyyy HH:mm``.  They
are parsed into ``timestamp_ntz`` values so that durations, weekdays and
hours are taken by the wall clock, independent of the session time zone
(clock changes are ignored).  Only the exact shape counts: two-digit day,
month, hour and minute, four-digit year, no surrounding spaces, and a real
calendar date-time; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shape of a trip time: dd/MM/yyyy HH:mm.
TRIP_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

# Exact text shape of an ISO time with seconds: yyyy-MM-dd HH:mm:ss.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(t: Column, start: int, length: int) -> Column:
    return F.substring(t, start, length).cast("int")


def parse_trip_time(text) -> Column:
    """``dd/MM/yyyy HH:mm`` text to a wall-clock ``timestamp_ntz``; null unless exact.

    One regular-expression test validates the shape; the parts then sit at
    fixed positions, so they are cut out with ``substring`` instead of
    further regular expressions.
    """
    t = _col(text)
    return F.when(
        t.rlike(TRIP_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            _digits(t, 7, 4), _digits(t, 4, 2), _digits(t, 1, 2), _digits(t, 12, 2), _digits(t, 15, 2), F.lit(0)
        ),
    )


def parse_iso_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null unless exact."""
    t = _col(text)
    return F.when(
        t.rlike(ISO_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            _digits(t, 1, 4), _digits(t, 6, 2), _digits(t, 9, 2), _digits(t, 12, 2), _digits(t, 15, 2),
            _digits(t, 18, 2),
        ),
    )


def duration_minutes(start, end, zone: str | None = None) -> Column:
    """Minutes from ``start`` to ``end``, unrounded; negative kept.

    Without ``zone`` the wall-clock readings are subtracted (clock changes
    ignored).  With a time-zone name such as ``America/Chicago`` both
    readings are first placed in that zone, so the result is the elapsed
    time across a clock change.
    """
    s, e = _col(start), _col(end)
    if zone is not None:
        s = F.convert_timezone(F.lit(zone), F.lit("UTC"), s)
        e = F.convert_timezone(F.lit(zone), F.lit("UTC"), e)
    return F.timestamp_diff("SECOND", s, e).cast("double") / F.lit(60.0)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock time read as UTC."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def minutes_between(start, end) -> Column:
    """Minutes between two instants or wall-clock values as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(60_000_000.0)


def weekday_number(ts) -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def weekday_name(ts) -> Column:
    """Full English day name, Monday ... Sunday."""
    return F.date_format(_col(ts), "EEEE")


def month_start(ts) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def as_timestamp(ts) -> Column:
    """A wall-clock ``timestamp_ntz`` as a session ``timestamp`` with the same clock reading."""
    return _col(ts).cast("timestamp")
