"""Date and time arithmetic on UTC values stored as `timestamp_ntz`.

Nothing is cast to a timezone-aware timestamp, so results are independent of the session and system time zones.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_text(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp string in UTC."""
    return to_naive_utc(timestamp).isoformat(sep=" ")


def time_literal(timestamp: datetime) -> Column:
    return F.lit(time_text(timestamp)).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(time_literal(EPOCH), timestamp)


def utc_time(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    seconds = F.unix_micros(timestamp).cast("decimal(19,0)") / MICROS_PER_SECOND
    return time_literal(EPOCH) + F.make_dt_interval(secs=seconds)


def local_time(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return (
        as_column(timestamp)
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    )


def business_date(zone: str = "UTC") -> Column:
    """Return a payment's or trip's reporting date: its creation date, falling back to the update or version date."""
    return local_time(F.coalesce("created_at", "updated_at", "version_ts"), zone).cast(
        "date"
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.trunc(as_column(day).cast("date"), "week")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(as_column(day).cast("date"), "month")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(as_column(day).cast("date")) + 1


def is_weekend(day: ColumnOrName) -> Column:
    return day_of_week(day) >= 6
