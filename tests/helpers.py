import datetime
import decimal
import math


def norm(v):
    """Comparable form of a result value: floats and decimals rounded, timestamps as text."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def as_bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)
