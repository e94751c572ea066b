"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a wall-clock time to an instant first,
which shifts it if it falls in a DST gap of the session time zone. These functions avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    floor,
    lit,
    pmod,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE


def wall_clock_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string."""
    return lit(text).cast("timestamp_ntz")


def shift(timestamp: Column, amount: Column | int, unit: str) -> Column:
    """Shift a timestamp by a number of units, such as ``MILLISECOND`` or ``MINUTE``."""
    return timestamp_add(unit, lit(amount), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    return floor(seconds_between(start, end) / MINUTE)


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(wall_clock_literal("1970-01-01"), timestamp)


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Round a second-precision timestamp down to a multiple of ``step_seconds``."""
    return shift(
        timestamp, -pmod(epoch_seconds(timestamp), lit(step_seconds)), "SECOND"
    )


def ceil_time(timestamp: Column, step_seconds: int) -> Column:
    """Round a second-precision timestamp up to a multiple of ``step_seconds``."""
    return shift(
        timestamp, pmod(-epoch_seconds(timestamp), lit(step_seconds)), "SECOND"
    )


def to_instant(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Convert a wall-clock time in ``time_zone`` to an instant with second precision.

    A time that falls in a DST gap uses the offset from before the transition.
    """
    utc_time = (
        timestamp
        if time_zone == "UTC"
        else convert_timezone(lit(time_zone), lit("UTC"), timestamp)
    )
    return timestamp_seconds(epoch_seconds(utc_time))


def to_utc_wall_clock(instant: Column) -> Column:
    return shift(wall_clock_literal("1970-01-01"), unix_micros(instant), "MICROSECOND")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or wall-clock time."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a date or wall-clock time as ``yyyy-MM``, such as ``2024-03``."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a wall-clock time as a string like ``5998-12-31 23:59:59.999000``.

    Use this for clients whose timestamp type cannot represent the value.
    """
    text = timestamp.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )
