"""Incrementally load one month of flight files into an existing warehouse, without a rebuild.

Each step compares the rows derived from the month's files with the stored rows and writes the
difference. Reruns are idempotent: no rows are lost or duplicated, even after a failure between
any two commits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)

from airstrata import tables
from airstrata.functions.clocks import clock_to_timestamp
from airstrata.functions.timestamps import to_instant
from airstrata.operators.joins import lookup_join, null_safe_filter_join
from airstrata.plans import facts, flights, raw
from airstrata.plans.build import BuildSettings, get_latest_build
from airstrata.plans.quarantine import (
    RowsRejectedError,
    ValidationResult,
    append_missing_to_quarantine,
    quarantine_name,
)
from airstrata.session import run_concurrently
from airstrata.sources.scratch import Scratch
from airstrata.tables import FACT_KEY, RAW_FLIGHTS, STAGED_FLIGHTS
from airstrata.warehouse import Load, Table, Warehouse
from airstrata.warehouse.table import UNDATED_PARTITION


def append_flight_month(
    warehouse: Warehouse, location: str, month: str, scratch: Scratch
) -> list[DataFrame]:
    """Load the files named ``<prefix>-<month>.csv`` into the raw, staged and fact tables.

    Uses the settings of the latest build, whose period must cover the month. Returns the changed
    rows of the completed and cancelled fact tables, readable for the lifetime of ``scratch``.
    Their ``change_type`` is ``added``, or ``withdrawn`` if a new flight has the same key as an
    existing one. All other rows keep their ids and load times.
    """
    _, settings = get_latest_build(warehouse)
    if month not in settings.period.months():
        raise ValueError(f"{month} lies outside the period of the latest build")
    load = Load()
    raw_df = _append_raw_files(warehouse, location, month, settings, load, scratch)
    staged_df, rejected_df = map(
        scratch.materialize, flights.stage_flights(raw_df, settings.period)
    )
    _quarantine_rejected_rows(warehouse, STAGED_FLIGHTS, rejected_df, settings.strict)
    warehouse.append(
        STAGED_FLIGHTS, warehouse.lacking(STAGED_FLIGHTS, staged_df, "flight_id"), load
    )

    options = {"origins": settings.origins, "legacy_minutes": settings.legacy_minutes}
    clock = col("scheduled_dep_tm")
    local_time = clock_to_timestamp(col("flight_date"), clock, settings.legacy_minutes)
    instant = to_instant(local_time, settings.time_zone)
    build_completed = partial(
        facts.completed_flights, time_zone=settings.time_zone, **options
    )
    build_cancelled = partial(facts.cancelled_flights, **options)
    update_fact = partial(_update_fact, warehouse, staged_df, settings, load, scratch)
    return run_concurrently(
        warehouse.spark,
        lambda: update_fact(tables.COMPLETED_FLIGHTS, build_completed, instant),
        lambda: update_fact(tables.CANCELLED_FLIGHTS, build_cancelled, local_time),
    )


def _append_raw_files(
    warehouse: Warehouse,
    location: str,
    month: str,
    settings: BuildSettings,
    load: Load,
    scratch: Scratch,
) -> DataFrame:
    """Append the month's new, valid files to ``ods.flights``; return all the month's raw rows."""
    suffixes = raw.get_month_suffixes([month])
    is_month_file = col("file_name").endswith(suffixes[0])
    records_df = raw.read_records(
        location, tables.FLIGHT_FORMAT, scratch, suffixes, settings.multiline
    )
    previous_report_df = warehouse.read(raw.report_table(RAW_FLIGHTS))
    # Infer the expected feeds from the file names of earlier months.
    known_files_df = previous_report_df.filter(col("status") != "hidden").select(
        "file_name"
    )
    report_df = raw.build_flight_file_report(records_df, [month], known_files_df)
    report_df = scratch.materialize(
        raw.with_hidden_files(report_df, location, suffixes)
    )
    raw.log_failed_files(RAW_FLIGHTS, report_df)
    other_files_df = previous_report_df.join(report_df, "file_name", "left_anti")
    warehouse.replace(
        raw.report_table(RAW_FLIGHTS), other_files_df.unionByName(report_df)
    )
    if settings.strict and not report_df.filter(col("status") != "loaded").isEmpty():
        raise raw.LoadFailedError(
            f"{RAW_FLIGHTS} was not changed; see {raw.report_table(RAW_FLIGHTS)}"
        )

    loaded_files_df = (
        warehouse.read(RAW_FLIGHTS).filter(is_month_file).select("file_name").distinct()
    )
    pending_files_df = scratch.materialize(
        lookup_join(report_df, loaded_files_df, ["file_name"], "left_anti")
    )
    warehouse.append(
        RAW_FLIGHTS, raw.filter_loaded_records(records_df, pending_files_df), load
    )
    return warehouse.read(RAW_FLIGHTS).filter(is_month_file)


def _quarantine_rejected_rows(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame, strict: bool
) -> None:
    append_missing_to_quarantine(warehouse, table, rejected_df)
    if strict and not rejected_df.isEmpty():
        raise RowsRejectedError(
            f"{table} was not changed; see {quarantine_name(table)}"
        )


def _update_fact(
    warehouse: Warehouse,
    delivered: DataFrame,
    settings: BuildSettings,
    load: Load,
    scratch: Scratch,
    table: Table,
    build_fact: Callable[..., ValidationResult],
    scheduled: Column,
) -> DataFrame:
    """Recompute the fact rows for every key in ``delivered``, then write and return the changes."""

    def filter_origins_and_add_key(staged_df: DataFrame) -> DataFrame:
        key = struct(*FACT_KEY).withField("scheduled_dep_tm", scheduled)
        is_home_origin = col("origin_airport_dk").isin(list(settings.origins))
        return staged_df.filter(is_home_origin).withColumn("key", key)

    keys_df = scratch.materialize(
        filter_origins_and_add_key(delivered).select("key", "flight_date").distinct()
    )
    fact_months = table.months_of(keys_df.select("key.*"))
    # Keys can match across dates: 2400 equals 0000 of the next day, and null times match on any day.
    adjacent_days = explode(
        sequence(date_sub("flight_date", 1), date_add("flight_date", 1))
    )
    candidate_months = STAGED_FLIGHTS.months_of(
        keys_df.select(adjacent_days.alias("flight_date"))
    )
    other_months = (
        set(warehouse.months(STAGED_FLIGHTS)) - set(candidate_months)
        if UNDATED_PARTITION in fact_months
        else ()
    )
    unscheduled_df = warehouse.read(STAGED_FLIGHTS, other_months).filter(
        isnull("scheduled_dep_tm")
    )
    matched_df = null_safe_filter_join(
        filter_origins_and_add_key(
            warehouse.read(STAGED_FLIGHTS, candidate_months).union(unscheduled_df)
        ),
        keys_df,
        ["key"],
    )
    matched_df = scratch.materialize(matched_df.drop("key"))
    expected_df, rejected_df = build_fact(
        matched_df, warehouse.read(tables.AIRPORT_DICTIONARY), scratch=scratch
    )
    _quarantine_rejected_rows(
        warehouse, table, scratch.materialize(rejected_df), settings.strict
    )

    value_columns = facts.get_fact_value_columns(table)
    existing_df = null_safe_filter_join(
        warehouse.read(table, fact_months), keys_df.select("key.*"), FACT_KEY
    )
    expected_df = expected_df.select(value_columns)
    existing_df = existing_df.select(value_columns)
    inserts_df, deletes_df = map(
        scratch.materialize,
        (expected_df.exceptAll(existing_df), existing_df.exceptAll(expected_df)),
    )
    months_to_rewrite = table.months_of(deletes_df)
    retained_df = null_safe_filter_join(
        warehouse.read(table, months_to_rewrite), deletes_df, value_columns, "left_anti"
    )
    output_df = retained_df.unionByName(table.conform(inserts_df, load.time))
    warehouse.append(table, output_df, load, instead_of_months=months_to_rewrite)
    return inserts_df.withColumn("change_type", lit("added")).union(
        deletes_df.withColumn("change_type", lit("withdrawn"))
    )
