"""Expressions for HHMM integer times: 905 is 09:05, and 2400 is midnight at the end of the day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, lpad, pmod, when

from airstrata.functions.timestamps import shift

MINUTES_PER_DAY = 24 * 60


def split_clock(hhmm: Column) -> tuple[Column, Column]:
    """Split an HHMM time into its hour and minute."""
    return (hhmm / 100).cast("int"), hhmm % 100


def is_valid_clock(hhmm: Column) -> Column:
    """Return whether an HHMM time is from 0 to 2400 with minutes below 60; null for null input."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def clock_minutes(hhmm: Column) -> Column:
    """Convert an HHMM time to minutes since midnight, or null if it is invalid."""
    hour, minute = split_clock(hhmm)
    return when(is_valid_clock(hhmm), hour * 60 + minute)


def format_clock(hhmm: Column) -> Column:
    """Format an HHMM time as zero-padded ``HH:MM``, or null if it is invalid."""
    parts = (lpad(part.cast("string"), 2, "0") for part in split_clock(hhmm))
    return when(is_valid_clock(hhmm), concat_ws(":", *parts))


def clock_to_timestamp(
    day: Column, hhmm: Column, legacy_minutes: bool = False
) -> Column:
    """Combine ``day`` and ``hhmm`` into a ``timestamp_ntz``, or null if the time is invalid.

    With ``legacy_minutes``, minutes 1 to 9 become 0, matching warehouses that were loaded without
    zero-padding them. This allows row-by-row reconciliation during a migration.
    """
    minutes = clock_minutes(hhmm)
    if legacy_minutes:
        minutes -= when(hhmm % 100 < 10, hhmm % 100).otherwise(0)
    return shift(day.cast("timestamp_ntz"), minutes, "MINUTE")


def next_clock_occurrence(hhmm: Column, not_before: Column) -> Column:
    """Return the first whole minute at or after ``not_before`` whose time of day is ``hhmm``."""
    start_minutes = F.hour(not_before) * 60 + F.minute(not_before)
    offset_minutes = pmod(clock_minutes(hhmm) - start_minutes, lit(MINUTES_PER_DAY))
    return shift(not_before, offset_minutes, "MINUTE")
