"""Strict parsers for numbers, dates and timestamps in source text.

Each returns null for malformed input, so that a job can quarantine the row instead of failing.
Spark's casts alone are too permissive: they accept ``NaN``, ``1d``, tabs and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, trim, when

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
MONTH_FIRST_DATE_PATTERN = (
    r"(?s)\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?: .*)?\z"
)
DAY_FIRST_TIMESTAMP_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)\z"

# Smaller magnitudes round to zero at every decimal scale that Spark supports.
ZERO_THRESHOLD = 1e-40


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer within the type's range, ignoring surrounding spaces."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it overflows the type."""
    # Treat tiny values as zero: rescaling 1e-999999999 digit by digit would stall a task for hours.
    safe_text = when(F.abs(text.try_cast("double")) < ZERO_THRESHOLD, "0").otherwise(
        text
    )
    return when(text.rlike(NUMBER_PATTERN), safe_text.try_cast(data_type))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a source field as its declared type."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double":
        return parse_double(text)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    raise ValueError(f"source fields cannot be declared as {data_type}")


def parse_month_first_date(text: Column) -> Column:
    """``1/5/2024 12:00:00 AM`` is the 5th of January; what follows the first space is ignored."""
    iso = regexp_replace(text, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(MONTH_FIRST_DATE_PATTERN), iso.try_cast("date"))


def parse_day_first_timestamp(text: Column) -> Column:
    """``05.01.2024 06:00``, with optional seconds, as a wall-clock time on the 5th of January."""
    iso = regexp_replace(text, DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return when(text.rlike(DAY_FIRST_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def is_parse_failure(text: Column, parsed: Column) -> Column:
    """Return whether non-null, non-blank text failed to parse."""
    return parsed.isNull() & text.isNotNull() & (trim(text) != "")
