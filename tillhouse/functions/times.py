"""Date and time arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc`, `unix_timestamp` and `timestampdiff` first convert these values to the session
time zone, which shifts them around daylight saving transitions. These functions avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, hour, lit, make_dt_interval, trunc


def date_of(time_col: str) -> Column:
    return col(time_col).cast("date")


def month_of(time_col: str) -> Column:
    """Return the first date of the timestamp's calendar month."""
    return trunc(date_of(time_col), "month")


def hour_of(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def days(num_days: int) -> Column:
    return make_dt_interval(days=lit(num_days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    return whole_seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
