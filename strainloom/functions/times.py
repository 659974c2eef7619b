"""UTC timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def _to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _floor_to_units(micros: Column, unit: timedelta) -> Column:
    """Floor-divide by `unit` using integer arithmetic, since a double cannot represent every microsecond."""
    unit_micros = F.lit(_to_micros(unit))
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), UTC)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of units from `start` to `end`, rounded down; negative if `end` is earlier."""
    return _floor_to_units(F.unix_micros(end) - F.unix_micros(start), unit)


def add_duration(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_micros(span))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _floor_to_units(F.unix_micros(timestamp), DAY).cast("int")
    )
