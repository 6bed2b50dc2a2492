"""Time expressions: parsing text, epoch conversions, calendar parts and formatting.

All of them assume the session time zone is UTC (see ``lakeworks.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(col: str | Column, n: int) -> Column:
    """Exact long division that cuts toward zero (SQL ``div``), never passing through a double."""
    return F.call_function("div", _c(col).cast("long"), F.lit(n).cast("long"))


def parse_timestamp(col: str | Column, pattern: str) -> Column:
    """Text to timestamp with a datetime pattern; null when the text does not match."""
    return F.try_to_timestamp(_c(col), F.lit(pattern))


def parse_post_time(col: str | Column) -> Column:
    """Parse feed times such as ``Thu Mar 05 12:00:03 +0000 2026``.

    Spark's parser does not accept weekday names, so the leading weekday and its space are cut off
    and not checked; the rest must match ``MMM dd HH:mm:ss +0000 yyyy``.
    """
    c = _c(col)
    rest = c.substr(F.lit(5), F.length(c))
    return F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss '+0000' yyyy"))


def from_epoch(col: str | Column, unit: str) -> Column:
    """Epoch number to timestamp.

    ``s``: seconds. ``ms``: milliseconds cut to whole seconds. ``us``: microseconds.
    ``ns``: nanoseconds cut to whole microseconds. Integer division keeps results exact; dividing
    nanoseconds by 1e9 as a double can be a microsecond off.
    """
    c = _c(col).cast("long")
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_seconds(int_div(c, 1000))
    if unit == "us":
        return F.timestamp_micros(c)
    if unit == "ns":
        return F.timestamp_micros(int_div(c, 1000))
    raise ValueError(f"unknown epoch unit {unit!r}")


def date_parts(col: str | Column) -> dict[str, Column]:
    """Date, year, month, day and hour of a timestamp, as named columns."""
    c = _c(col)
    return {
        "date": F.to_date(c),
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
    }


def date_key(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """``year*10000 + month*100 + day``; null when any part is null."""
    return _c(year) * 10000 + _c(month) * 100 + _c(day)


def format_time(col: str | Column, pattern: str) -> Column:
    """Render a timestamp with a pattern such as ``MMM-dd HH:mm`` (English month names)."""
    return F.date_format(_c(col), pattern)


def month_start(col: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")
