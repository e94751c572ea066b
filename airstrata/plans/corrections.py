"""Maintain the latest record for each flight by upserting corrections from later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    lag,
    min_by,
    struct,
    unix_micros,
    xxhash64,
)

from airstrata import tables
from airstrata.functions.keys import nulls_last_sort_key
from airstrata.functions.timestamps import month_start, to_utc_wall_clock
from airstrata.plans.flights import (
    NATURAL_KEY,
    round_fractional_columns,
    validate_flights,
)
from airstrata.plans.quarantine import ValidationResult, append_to_quarantine
from airstrata.session import run_concurrently
from airstrata.settings import REPORTING_PERIOD, Period
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import LOAD_TIME, Load, Table, Warehouse

# Columns a correction can update. Ties within a load go to the smallest values, in this order.
REPORTED_COLUMNS = (
    "carrier_code",
    "dest_airport_dk",
    "cancelled_flag",
    "cancellation_code",
    "dep_delay_min",
    "arr_delay_min",
)
LATE_AFTER_MONTHS = 2

LATEST_FLIGHTS = Table(
    "dds.latest_flights",
    {
        **{
            name: tables.FLIGHT_VALUE_COLUMNS[name]
            for name in (*NATURAL_KEY, *REPORTED_COLUMNS)
        },
        "first_loaded": "timestamp",
        "last_loaded": "timestamp",
    },
    partitioned_by_month_of="flight_date",
)


def validate_report_keys(
    raw: DataFrame, period: Period = REPORTING_PERIOD
) -> ValidationResult:
    """Validate reports, keeping their load time and rejecting incomplete natural keys."""
    accepted, rejected = validate_flights(
        raw, period, keep=[LOAD_TIME], required=NATURAL_KEY
    )
    return ValidationResult(
        round_fractional_columns(accepted).select(
            *NATURAL_KEY, *REPORTED_COLUMNS, LOAD_TIME
        ),
        rejected,
    )


def latest_per_flight(reports: DataFrame) -> DataFrame:
    """Return the latest record per natural key from rows with the ``dds.latest_flights`` schema.

    Row order and duplicates do not affect the result, so merges are idempotent and loads can be
    applied in any order.
    """
    precedence = struct(
        -unix_micros("last_loaded"), nulls_last_sort_key(*REPORTED_COLUMNS)
    )
    return (
        reports.groupBy(*NATURAL_KEY)
        .agg(
            min_by(struct(*REPORTED_COLUMNS), precedence).alias("latest"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .select(*NATURAL_KEY, "latest.*", "first_loaded", "last_loaded")
    )


def merge_flight_reports(
    warehouse: Warehouse, raw: DataFrame, load: Load, period: Period = REPORTING_PERIOD
) -> None:
    """Upsert raw flights into ``dds.latest_flights``, rewriting only affected month partitions."""
    reports, rejected = validate_report_keys(raw, period)
    load_time = col(LOAD_TIME)
    updates = reports.withColumns(
        {"first_loaded": load_time, "last_loaded": load_time}
    ).drop(LOAD_TIME)
    run_concurrently(
        warehouse.spark,
        lambda: append_to_quarantine(warehouse, LATEST_FLIGHTS, rejected, load),
        lambda: _upsert_latest(warehouse, updates, load),
    )


def _upsert_latest(warehouse: Warehouse, rows: DataFrame, load: Load) -> None:
    """Merge incoming rows with matching stored flights, copying unmatched flights unchanged.

    Flights are matched by key hash. A flight matched only by a hash collision is left unchanged.
    """
    table = LATEST_FLIGHTS
    key_hash = xxhash64(*NATURAL_KEY)
    with Scratch(warehouse.spark, "reports") as scratch:
        rows = scratch.materialize(rows)
        months = table.months_of(rows)
        unmatched = table.empty(warehouse.spark)
        if existing_months := sorted(set(months) & set(warehouse.months(table))):
            update_hashes = rows.filter(table.month().isin(existing_months)).select(
                key_hash.alias("named")
            )
            update_hashes, existing = scratch.materialize(
                update_hashes.distinct()
            ), warehouse.read(table, existing_months)
            unmatched = existing.join(
                update_hashes, key_hash == col("named"), "left_anti"
            )
            rows = existing.join(
                update_hashes, key_hash == col("named"), "left_semi"
            ).unionByName(rows)
        merged = unmatched.unionByName(latest_per_flight(rows))
        warehouse.replace_months(table, merged, months, load)


def summarize_load_changes(
    raw: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count the new, late-arriving, changed and unchanged flights in each load."""
    deduplicated = (
        validate_report_keys(raw, period)
        .accepted.groupBy(*NATURAL_KEY, LOAD_TIME)
        .agg(
            min_by(
                struct(*REPORTED_COLUMNS), nulls_last_sort_key(*REPORTED_COLUMNS)
            ).alias("report")
        )
    )
    # After deduplication, each flight has at most one row per load.
    previous_report = lag("report").over(
        Window.partitionBy(*NATURAL_KEY).orderBy(LOAD_TIME)
    )
    is_new = col("before").isNull()
    is_unchanged = col("before").eqNullSafe(col("report"))
    late_cutoff = add_months(month_start(col("flight_date")), LATE_AFTER_MONTHS)
    is_late = to_utc_wall_clock(col(LOAD_TIME)).cast("date") >= late_cutoff
    return (
        deduplicated.withColumn("before", previous_report)
        .groupBy(LOAD_TIME)
        .agg(
            count_if(is_new).alias("new_keys"),
            count_if(is_new & is_late).alias("late_keys"),
            count_if(~is_new & ~is_unchanged).alias("changed_keys"),
            count_if(is_unchanged).alias("unchanged_keys"),
        )
    )
