"""Calendar arithmetic on local timestamps.

The store chain's timestamps have no time zone. ``date_trunc``, ``date_format`` and
``timestampdiff`` would convert them through the session time zone and shift values that fall in a
daylight-saving gap, so these expressions use only calendar fields and intervals.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    expr,
    hour,
    lit,
    localtimestamp,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def local_time(value: date | None) -> Column:
    """Return a date or datetime as a ``timestamp_ntz``, or the current local time if None."""
    if value is None:
        return localtimestamp()
    return lit(value.isoformat()).cast("timestamp_ntz")


def calendar_year_diff(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries between two dates: 31 December to 1 January is 1."""
    return year(end) - year(start)


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Count the full years between two dates, as when calculating a person's age."""

    def month_and_day(date_col: Column | str) -> Column:
        return month(date_col) * 100 + dayofmonth(date_col)

    return calendar_year_diff(start, end) - (
        month_and_day(end) < month_and_day(start)
    ).cast("int")


def month_start(time: str) -> Column:
    return trunc(col(time).cast("date"), "month")


def hour_start(time: str) -> Column:
    return make_timestamp_ntz(
        year(time), month(time), dayofmonth(time), hour(time), lit(0), lit(0)
    )


def to_interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def completed_periods(start: Column, end: Column, duration: timedelta) -> Column:
    """Count the full periods of the given duration between two timestamps."""
    return call_function("div", end - start, to_interval(duration))
