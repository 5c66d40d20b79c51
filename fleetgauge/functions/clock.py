"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

# A calendar date. Dates read from data use `np.datetime64`, as a faulty clock can report years outside `date`'s range.
Day = date | np.datetime64

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Target refresh interval for the silver and gold tables.
REFRESH_PERIOD = 15 * MINUTE


def _floor_micros_sql(timestamp: str, period: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period}))"


def period_number(timestamp: str, period: int) -> Column:
    """Return the index of the `period` containing the timestamp, counted from the epoch (negative before 1970)."""
    return expr(f"{_floor_micros_sql(timestamp, period)} div {period}")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return expr(f"timestamp_micros({_floor_micros_sql(timestamp, HOUR)})")


def start_of_hour(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to a timestamp; the inverse of `period_number(..., HOUR)`."""
    return timestamp_micros(epoch_hour * HOUR)


def date_literal(day: Day | None) -> Column:
    """Return the date as a literal column, or null if `day` is None."""
    epoch_day = None if day is None else int(np.datetime64(day, "D").astype(int))
    return date_from_unix_date(lit(epoch_day).cast("int"))


def format_date(day: Day) -> str:
    """Format the date as Spark does: YYYY-MM-DD, with a leading `+` for years after 9999."""
    return f"+{day}" if np.datetime64(day) > np.datetime64(date.max) else str(day)


def first_hour_of(day: Day | None) -> Column:
    """Return the start of the date in hours since the epoch, or null if `day` is None."""
    return unix_date(date_literal(day)).cast("bigint") * 24


def utc_date(timestamp: str) -> Column:
    """Extract the UTC date from the timestamp."""
    return expr(
        f"date_from_unix_date(int({_floor_micros_sql(timestamp, DAY)} div {DAY}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Extract the UTC hour of day (0 to 23) from the timestamp."""
    return expr(f"pmod(unix_micros({timestamp}), {DAY}) div {HOUR}")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def whole_millis_between(start: str, end: str) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero: 0.2 ms gives 0 and -1.9 ms gives -1."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) div {MILLISECOND}")


def midnight(day: Column) -> Column:
    """Return the timestamp at the start of the date in UTC."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)


def falls_on(timestamp: str, day: Column) -> Column:
    """Check whether the timestamp falls on `day`, using a range filter to allow Parquet predicate pushdown."""
    return (col(timestamp) >= midnight(day)) & (
        col(timestamp) < midnight(date_add(day, 1))
    )
