"""Strict parsing of timezone-naive timestamps. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    substring,
    unix_date,
    when,
)

HOURS_PER_DAY = 24

_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_FRAGMENT}[ T]\d\d:\d\d(?::\d\d)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` with a space or ``T`` separator. Return null for invalid input.

    The format is validated first because a plain cast also accepts ``2024``, padding and time zone suffixes.
    """
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for invalid input."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def format_time(text: Column) -> Column:
    """Extract ``HH:mm`` from a timestamp string. Return null for invalid input."""
    return when(
        parse_timestamp(text).isNotNull(),
        substring(text, len("yyyy-MM-ddT") + 1, len("HH:mm")),
    )


def date_key(timestamp: Column) -> Column:
    return timestamp.cast("date")


def is_on_the_hour(timestamp: Column) -> Column:
    return (minute(timestamp) == 0) & (second(timestamp) == 0)


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(date_key(timestamp)) * HOURS_PER_DAY + hour(timestamp)


def count_distinct_hours(timestamp: Column) -> Column:
    """Aggregate: count distinct hours of the day, using a bitmask to avoid the shuffle of a distinct count."""
    return bit_count(bit_or(call_function("shiftleft", lit(1), hour(timestamp))))


def period_start(timestamp: Column, minutes: int) -> Column:
    """Truncate ``timestamp`` to the start of its tumbling window, with windows aligned to midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = date_key(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
