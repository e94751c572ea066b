"""Stage raw flights into ``stg.flights``: parse, filter by period, project and deduplicate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from airstrata import tables
from airstrata.functions.clocks import clock_to_timestamp
from airstrata.functions.keys import content_uuid
from airstrata.functions.parsing import (
    is_parse_failure,
    parse_integer,
    parse_month_first_date,
)
from airstrata.functions.values import (
    any_of,
    any_exceeds_max_length,
    overflows_int,
    flag_to_boolean,
    round_half_even,
)
from airstrata.operators.projection import evaluate_once
from airstrata.plans.quarantine import ValidationResult, quarantine_table, refresh_table
from airstrata.settings import REPORTING_PERIOD, Period
from airstrata.warehouse import Load, Warehouse
from airstrata.warehouse.table import UNDATED_PARTITION

# Maps staged column names to raw column names, where they differ.
RAW_COLUMN_NAMES = {
    "origin_airport_dk": "origin_code",
    "dest_airport_dk": "dest_code",
    "distance_miles": "distance",
}
FRACTIONAL_COLUMNS = ("distance_miles", *tables.FLIGHT_DELAY_COLUMNS)
NATURAL_KEY = (
    "carrier_flight_num",
    "flight_date",
    "scheduled_dep_tm",
    "origin_airport_dk",
)


def get_raw_column_name(staged_name: str) -> str:
    return RAW_COLUMN_NAMES.get(staged_name, staged_name)


def scheduled_departure() -> Column:
    """Return a staged flight's scheduled departure as wall-clock time, or null if invalid."""
    return clock_to_timestamp(col("flight_date"), col("scheduled_dep_tm"))


def with_validation_columns(
    raw_df: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Add parsed values and validation results to raw flights.

    ``is_dropped`` marks rows without a date or outside the period. For other rows, ``reason`` is
    the first failed validation rule, or null. The parsed values are in ``flight_date`` and
    ``parsed_<clock>``.
    """
    validated_df = evaluate_once(
        evaluate_once(raw_df, _parsed_columns()), {"reason": _rejection_reason()}
    )
    is_outside_period = ~col("flight_date").between(period.first, period.last)
    return validated_df.withColumn(
        "is_dropped", coalesce(is_outside_period, col("flight_dt").isNull())
    )


def validate_flights(
    raw_df: DataFrame,
    period: Period = REPORTING_PERIOD,
    keep: Sequence[str] = (),
    required: Sequence[str] = (),
) -> ValidationResult:
    """Split raw flights (batch or streaming) into valid and rejected rows, without deduplicating.

    Valid rows contain the unrounded staged values and the raw columns named in ``keep``.
    A row is also rejected, as ``incomplete``, if a staged column named in ``required`` is null.
    """
    staged_columns = _staged_columns()
    df = with_validation_columns(raw_df, period).filter("NOT is_dropped")
    if required:
        incomplete_reason = when(
            any_of(staged_columns[name].isNull() for name in required), "incomplete"
        )
        df = df.withColumn("reason", coalesce("reason", incomplete_reason))
    return ValidationResult(
        df.filter("reason IS NULL").select(*staged_columns.values(), *keep),
        df.filter("reason IS NOT NULL").select(
            "reason", "flight_date", *raw_df.columns
        ),
    )


def with_flight_id(df: DataFrame) -> DataFrame:
    """Add a deterministic id derived from the unrounded values, so duplicates share an id."""
    return df.select(_flight_id(), "*")


def round_fractional_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: round_half_even(col(name)) for name in FRACTIONAL_COLUMNS}
    )


def to_staged_flights(valid_df: DataFrame) -> DataFrame:
    """Prepare valid, deduplicated flights for ``stg.flights``: add an id, then round."""
    return round_fractional_columns(with_flight_id(valid_df))


def stage_flights(
    raw_df: DataFrame, period: Period = REPORTING_PERIOD
) -> ValidationResult:
    """Stage flights from all origins. Duplicates are dropped before rounding."""
    valid_df, rejected_df = validate_flights(raw_df, period)
    return ValidationResult(to_staged_flights(valid_df.distinct()), rejected_df)


def refresh_staged_flights(
    warehouse: Warehouse,
    period: Period = REPORTING_PERIOD,
    strict: bool = False,
    load: Load | None = None,
) -> None:
    """Rebuild ``stg.flights`` and its quarantine table from ``ods.flights``."""
    result = stage_flights(warehouse.read(tables.RAW_FLIGHTS), period)
    refresh_table(warehouse, tables.STAGED_FLIGHTS, result, strict, load)


def reload_month(
    warehouse: Warehouse, year: int, month: int, load: Load | None = None
) -> None:
    """Restage one month to pick up late-arriving rows. Other months are not read or rewritten."""
    period = Period.of_month(year, month)
    partitions = [*period.months(), UNDATED_PARTITION]
    staged_df, rejected_df = stage_flights(
        warehouse.read(tables.RAW_FLIGHTS, partitions), period
    )
    quarantine = quarantine_table(tables.STAGED_FLIGHTS, rejected_df)
    warehouse.replace_months(quarantine, rejected_df, partitions, load)
    warehouse.replace_months(tables.STAGED_FLIGHTS, staged_df, period.months(), load)


# Cache these expressions: they take hundreds of JVM calls to build, and every micro-batch uses them.


@cache
def _parsed_columns() -> dict[str, Column]:
    clock_columns = {
        f"parsed_{name}": parse_integer(col(name))
        for name in tables.FLIGHT_CLOCK_COLUMNS
    }
    return {"flight_date": parse_month_first_date(col("flight_dt")), **clock_columns}


@cache
def _rejection_reason() -> Column:
    has_invalid_clock = any_of(
        is_parse_failure(col(name), col(f"parsed_{name}"))
        for name in tables.FLIGHT_CLOCK_COLUMNS
    )
    has_overflow = any_of(
        overflows_int(col(get_raw_column_name(name))) for name in FRACTIONAL_COLUMNS
    )
    max_lengths = {
        get_raw_column_name(name): limit
        for name, limit in tables.FLIGHT_TEXT_LIMITS.items()
    }
    return (
        when(col("flight_date").isNull(), "bad_date")
        .when(has_invalid_clock, "bad_clock")
        .when(has_overflow, "bad_number")
        .when(any_exceeds_max_length(max_lengths), "too_long")
    )


@cache
def _staged_columns() -> dict[str, Column]:
    columns = {
        name: col(get_raw_column_name(name)) for name in tables.FLIGHT_VALUE_COLUMNS
    }
    columns |= {name: col(f"parsed_{name}") for name in tables.FLIGHT_CLOCK_COLUMNS}
    columns["cancelled_flag"] = flag_to_boolean(col("cancelled_flg"))
    return {name: column.alias(name) for name, column in columns.items()}


@cache
def _flight_id() -> Column:
    return content_uuid(*map(col, tables.FLIGHT_VALUE_COLUMNS)).alias("flight_id")
