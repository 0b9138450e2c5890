"""UTC date and time helpers, computed from the Unix epoch to be independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from tablon.functions.numbers import floor_div

SECONDS_PER_DAY = 86_400
UNKNOWN_TIMESTAMP = "unknown"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def format_utc(timestamp: Column | str, time_format: str = " %02d:%02d:%02d") -> Column:
    """Format a timestamp as its UTC date followed by the hour, minute and whole second in ``time_format``."""
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_of_day = format_string(
        time_format, floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return concat(utc_date(timestamp).cast("string"), time_of_day)


def run_stamp(started_at: Column | str) -> Column:
    """Format a run's start time as ``yyyy-MM-dd_HH-mm-ss`` for use in folder names."""
    return format_utc(started_at, "_%02d-%02d-%02d")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional days."""
    return (unix_micros(end) - unix_micros(start)) / _to_microseconds(timedelta(days=1))


def period_number(
    timestamp: Column | str, origin: Column | str, duration: timedelta
) -> Column:
    """Return the number of whole periods from ``origin`` to ``timestamp``; negative before the origin."""
    return floor_div(
        unix_micros(timestamp) - unix_micros(origin), _to_microseconds(duration)
    )


def period_start(
    timestamp: Column | str, origin: Column | str, duration: timedelta
) -> Column:
    """Return the start of the period containing ``timestamp``, with periods aligned to ``origin``."""
    offset_micros = period_number(timestamp, origin, duration) * _to_microseconds(
        duration
    )
    return timestamp_micros(unix_micros(origin) + offset_micros)


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
