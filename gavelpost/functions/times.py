"""Date and time arithmetic on ``timestamp_ntz`` columns that hold UTC values.

Spark's ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts
values that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    when,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

EPOCH = datetime(1970, 1, 1)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def time_of_day() -> datetime:
    """Return the current UTC datetime, for the few jobs that depend on wall-clock time."""
    return as_utc(datetime.now(timezone.utc))


def moment(value: datetime) -> Column:
    """Create a UTC ``timestamp_ntz`` literal. Naive input is assumed to be UTC already."""
    return lit(as_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add hours to a timestamp. The offset may vary per row and may be negative."""
    return timestamp_add("HOUR", lit(hours), time)


def add_minutes(time: Column | str, minutes: Column | int) -> Column:
    """Add minutes to a timestamp."""
    return timestamp_add("MINUTE", lit(minutes), time)


def add_days(time: Column | str, days: int) -> Column:
    """Add 24-hour days to a timestamp."""
    return add_hours(time, days * HOURS_PER_DAY)


def truncate_to_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time - make_dt_interval(secs=extract(lit("SECOND"), time) % 1)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return add_hours(to_date(time).cast("timestamp_ntz"), hour(time))


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time), "month")


def day_number(time: Column | str) -> Column:
    """Return the number of calendar days since the Unix epoch (1970-01-01)."""
    return unix_date(to_date(time))


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return day_number(end) - day_number(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional days."""
    return seconds_between(start, end).cast("double") / (
        HOURS_PER_DAY * SECONDS_PER_HOUR
    )


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours elapsed from ``start`` to a later ``end``."""
    return (end - start).cast("interval hour").cast("bigint")


def bucket_days(days: Column, upper_bounds: Sequence[int]) -> Column:
    """Assign a day count to a labelled bucket.

    For example, upper bounds 30 and 60 give '0-30', '31-60' and 'over_60'. Null gives 'unknown'.
    """
    bucket = when(days.isNull(), "unknown")
    lower = 0
    for upper in upper_bounds:
        bucket = bucket.when(days <= upper, f"{lower}-{upper}")
        lower = upper + 1
    return bucket.otherwise(f"over_{upper_bounds[-1]}")
