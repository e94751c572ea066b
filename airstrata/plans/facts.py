"""Build the completed and cancelled flight fact tables from staged home airport departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    rtrim,
    struct,
    when,
)

from airstrata import tables
from airstrata.functions.clocks import clock_to_timestamp, is_valid_clock
from airstrata.functions.timestamps import to_instant
from airstrata.functions.values import any_of, any_exceeds_max_length
from airstrata.operators.joins import lookup_join
from airstrata.plans.quarantine import ValidationResult, refresh_table
from airstrata.settings import HOME_AIRPORTS
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import LOAD_TIME, Load, Table, Warehouse

# Maps each delay cause column in the completed flights fact table to its staging column.
DELAY_CAUSES = {
    "carrier_delay_min": "carrier_delay_min",
    "weather_delay_min": "weather_delay_min",
    "nas_delay_min": "nas_delay_min",
    "security_delay_min": "security_delay_min",
    "late_aircraft_min": "late_aircraft_delay_min",
}
DUPLICATE_KEY_REASON = "shared_key"


def get_fact_value_columns(table: Table) -> list[str]:
    """Return a fact table's columns except its primary key and load time, which change each run."""
    return [
        name for name in table.columns if name not in (*table.primary_key, LOAD_TIME)
    ]


def completed_flights(
    staged: DataFrame,
    dictionary: DataFrame,
    origins: Sequence[str] = HOME_AIRPORTS,
    time_zone: str = "UTC",
    legacy_minutes: bool = False,
    scratch: Scratch | None = None,
) -> ValidationResult:
    """Build completed flight facts, with clock times as instants and null delay causes as 0.

    All four clock times use the flight date in ``time_zone``; only 2400 rolls over to the next day.
    Pass ``scratch`` when reading both results, so duplicate keys are computed only once.
    """
    fact_exprs = {
        name: col(name) for name in get_fact_value_columns(tables.COMPLETED_FLIGHTS)
    }
    fact_exprs |= {
        name: coalesce(source, lit(0)) for name, source in DELAY_CAUSES.items()
    }
    for name in tables.FLIGHT_CLOCK_COLUMNS:
        local_ts = clock_to_timestamp(col("flight_date"), col(name), legacy_minutes)
        fact_exprs[name] = to_instant(local_ts, time_zone)
    has_invalid_clock = any_of(
        ~is_valid_clock(col(name)) for name in tables.FLIGHT_CLOCK_COLUMNS
    )
    completed = _build_departures(
        staged.filter(~col("cancelled_flag")), dictionary, origins
    )
    return _validate_departures(
        completed, fact_exprs, when(has_invalid_clock, "bad_clock"), scratch
    )


def cancelled_flights(
    staged: DataFrame,
    dictionary: DataFrame,
    origins: Sequence[str] = HOME_AIRPORTS,
    legacy_minutes: bool = False,
    scratch: Scratch | None = None,
) -> ValidationResult:
    """Build cancelled flight facts with the scheduled wall-clock time and decoded reason."""
    table = tables.CANCELLED_FLIGHTS
    dep_time = col("scheduled_dep_tm")
    fact_exprs = {name: col(name) for name in get_fact_value_columns(table)}
    fact_exprs |= {name: build_expr() for name, build_expr in table.generated.items()}
    fact_exprs["scheduled_dep_tm"] = clock_to_timestamp(
        col("flight_date"), dep_time, legacy_minutes
    )
    is_too_long = any_exceeds_max_length(table.max_lengths)
    reject_reason = when(is_too_long, "too_long").when(
        ~is_valid_clock(dep_time), "bad_clock"
    )
    cancelled = staged.filter("cancelled_flag").withColumn(
        "cancellation_code", rtrim("cancellation_code")
    )
    return _validate_departures(
        _build_departures(cancelled, dictionary, origins),
        fact_exprs,
        reject_reason,
        scratch,
    )


def explode_candidates(flights: DataFrame) -> DataFrame:
    """Flatten the ``fact`` struct of accepted or rejected flights into one row per candidate."""
    copies = explode(array_repeat(lit(True), col("candidates").cast("int")))
    return flights.select("fact", copies).select("fact.*")


def refresh_completed_flights(
    warehouse: Warehouse,
    origins: Sequence[str] = HOME_AIRPORTS,
    time_zone: str = "UTC",
    legacy_minutes: bool = False,
    strict: bool = False,
    load: Load | None = None,
) -> None:
    """Replace ``dds.completed_flights`` and its quarantine. The dictionary must exist."""
    with Scratch(warehouse.spark) as scratch:
        result = completed_flights(
            *_read_inputs(warehouse), origins, time_zone, legacy_minutes, scratch
        )
        refresh_table(warehouse, tables.COMPLETED_FLIGHTS, result, strict, load)


def refresh_cancelled_flights(
    warehouse: Warehouse,
    origins: Sequence[str] = HOME_AIRPORTS,
    legacy_minutes: bool = False,
    strict: bool = False,
    load: Load | None = None,
) -> None:
    """Replace ``dds.cancelled_flights`` and its quarantine. The dictionary must exist."""
    with Scratch(warehouse.spark) as scratch:
        result = cancelled_flights(
            *_read_inputs(warehouse), origins, legacy_minutes, scratch
        )
        refresh_table(warehouse, tables.CANCELLED_FLIGHTS, result, strict, load)


def _read_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(tables.STAGED_FLIGHTS), warehouse.read(
        tables.AIRPORT_DICTIONARY
    )


def _build_departures(
    staged: DataFrame, dictionary: DataFrame, origins: Sequence[str]
) -> DataFrame:
    """Filter flights to ``origins`` and add ``candidates``, the dictionary join's fan-out.

    A code with multiple dictionary entries would duplicate its flights. A count is stored instead,
    since nearly all copies are rejected as duplicate keys. Flights with unknown codes are kept.
    """
    match_counts = (
        dictionary.filter(col("iata_code").isin(list(origins)))
        .groupBy(col("iata_code").alias("origin_airport_dk"))
        .agg(count("*").alias("candidates"))
    )
    # Safe to broadcast: at most one row per origin, regardless of dictionary size.
    return (
        staged.filter(col("origin_airport_dk").isin(list(origins)))
        .join(broadcast(match_counts), "origin_airport_dk", "left")
        .fillna({"candidates": 1})
    )


def _validate_departures(
    departures: DataFrame,
    fact_exprs: dict[str, Column],
    reject_reason: Column,
    scratch: Scratch | None,
) -> ValidationResult:
    """Reject invalid flights, then all remaining flights that violate the fact's unique key.

    Rejected rows keep their staging columns, with the derived fact row in the ``fact`` struct.
    """
    key_exprs = {f"key_{name}": fact_exprs[name] for name in tables.FACT_KEY}
    flights = departures.withColumns({"fault": reject_reason, **key_exprs})
    duplicate_keys = (
        flights.filter("fault IS NULL")
        .groupBy(*key_exprs)
        .agg(F.sum("candidates").alias("holders"))
        .filter("holders > 1")
    )
    validated = lookup_join(
        flights,
        scratch.materialize(duplicate_keys) if scratch else duplicate_keys,
        list(key_exprs),
    ).select(
        coalesce("fault", when(col("holders").isNotNull(), DUPLICATE_KEY_REASON)).alias(
            "reason"
        ),
        *departures.columns,
        struct(*(expr.alias(name) for name, expr in fact_exprs.items())).alias("fact"),
    )
    return ValidationResult(
        explode_candidates(validated.filter("reason IS NULL")),
        validated.filter("reason IS NOT NULL"),
    )
