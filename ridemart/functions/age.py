"""Rider ages.

A birthday counts only as ``yyyy-MM-dd`` text (after trimming spaces) that
forms a real date.  Age is completed years between the birthday and a
reference date: Spark's ``months_between`` counts a month as complete when
the day of month is reached or both days are month ends (so 29 February
completes on 28 February); whole years are the months over 12, truncated
toward zero.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shape of a birthday: yyyy-MM-dd.
BIRTHDAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_birthday(text) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a date; null for any other shape or an impossible date."""
    t = F.trim(_col(text))
    return F.when(t.rlike(BIRTHDAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def as_of_date(as_of=None) -> Column:
    """A reference date column: ``current_date()`` when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return F.lit(as_of.isoformat()[:10]).cast("date")
    return F.lit(str(as_of)).cast("date")


def age_years(birthday, on) -> Column:
    """Completed years from ``birthday`` (a date) to ``on`` (a date); null if either is null."""
    months = F.months_between(_col(on).cast("date"), _col(birthday).cast("date"))
    return (months / F.lit(12)).cast("int")


def age_from_text(birthday_text, on) -> Column:
    """Age at ``on`` from birthday text, null when the text is not a valid ``yyyy-MM-dd`` date."""
    return age_years(parse_birthday(birthday_text), on)
