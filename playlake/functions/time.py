"""Date and time expressions. The session time zone must be UTC; see `playlake.session`."""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def timestamp_literal(dt: date) -> Column:
    """Return a timestamp literal. Naive values are treated as UTC, regardless of the Python process's time zone."""
    return F.lit(dt.isoformat()).cast("timestamp")


def epoch_seconds(dt: datetime) -> int:
    """Return seconds since the Unix epoch, treating naive datetimes as UTC."""
    return calendar.timegm(dt.utctimetuple())


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_millis(
        F.when(millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def is_on_day(ts: str, day: date) -> Column:
    """Check whether `ts` falls on `day`, using a range condition to allow predicate pushdown."""
    return (F.col(ts) >= timestamp_literal(day)) & (
        F.col(ts) < timestamp_literal(day + timedelta(days=1))
    )


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Return the year, month, day and hour columns that the lake adds to each event."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def epoch_hour(ts: Column | str) -> Column:
    """Convert `ts` to hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday on or before `ts`."""
    return F.trunc(F.to_date(ts), "week")


def day_of_week(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - 1


def is_weekend(weekday: Column) -> Column:
    """Check whether a `day_of_week` value is Saturday or Sunday."""
    return weekday.isin(0, 6)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes for timestamp arithmetic."""
    return F.make_dt_interval(mins=F.lit(count))


def hours(count: int | Column) -> Column:
    """Return an interval of `count` hours for timestamp arithmetic."""
    return F.make_dt_interval(hours=F.lit(count))
