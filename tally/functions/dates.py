"""Date expressions. All day and month boundaries are UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Upper-case English three-letter day names, Sunday first (the order of Spark's dayofweek 1..7).
_DAY_NAMES = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: Column | str) -> Column:
    """Parse ``M/d/yyyy`` text (one or two digits for month and day, four-digit year) to a DATE.

    Returns null for anything else, including impossible days such as 2/30/2015: the shape is
    checked with a pattern and the calendar by Spark's strict parser.
    """
    text = _col(c)
    return F.when(text.rlike(_MDY_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def weekday_name(d: Column | str, thursday: str = "THR") -> Column:
    """Upper-case three-letter weekday of a DATE; Thursday is written as ``thursday``."""
    names = [thursday if name == "THU" else name for name in _DAY_NAMES]
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(_col(d)))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a DATE."""
    day = _col(d)
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone is."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a TIMESTAMP."""
    return F.trunc(utc_day(ts), "month")
