"""Structured Streaming jobs that incrementally load the raw, staging and history tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata import tables
from airstrata.plans import flights, raw, weather_changes
from airstrata.plans.quarantine import append_to_quarantine
from airstrata.session import run_concurrently
from airstrata.settings import REPORTING_PERIOD, Period
from airstrata.sources.folders import Folder
from airstrata.sources.lines import number_lines, scan_lines
from airstrata.sources.scratch import Scratch
from airstrata.streaming import sink
from airstrata.warehouse import Load, Warehouse


def start_flight_files(
    warehouse: Warehouse, location: str, months: Sequence[str], **trigger: Any
) -> StreamingQuery:
    """Append monthly flight files to ``ods.flights`` as they arrive under ``location``.

    Files must be delivered atomically, e.g. by a rename; names starting with ``_`` or ``.`` are
    ignored. A file with a malformed line is rejected entirely without failing the stream.
    ``ods.flights_files`` records the load status of each file.
    """
    source = Folder(warehouse.spark, location)
    table = tables.RAW_FLIGHTS

    def append_files(lines_df: DataFrame, load: Load, scratch: Scratch) -> None:
        records_df = number_lines(tables.FLIGHT_FORMAT.parse(lines_df), source, scratch)
        report_df = scratch.materialize(raw.build_file_report(records_df))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                table, raw.filter_loaded_records(records_df, report_df), load
            ),
            lambda: warehouse.append(raw.report_table(table), report_df, load),
            lambda: raw.log_failed_files(table, report_df),
        )

    lines_df = scan_lines(source, raw.get_month_suffixes(months), streaming=True)
    return sink.start(warehouse, table, lines_df, append_files, **trigger)


def start_flight_staging(
    warehouse: Warehouse,
    raw_flights: DataFrame,
    period: Period = REPORTING_PERIOD,
    **trigger: Any,
) -> StreamingQuery:
    """Append new flights to ``stg.flights``, skipping those already in the table.

    Duplicates share a flight ID, so each batch is deduplicated against the target table, including
    rows written by batch jobs. Only the IDs in the affected month partitions are read.
    """
    table = tables.STAGED_FLIGHTS

    def append_new_flights(batch_df: DataFrame, load: Load, scratch: Scratch) -> None:
        valid_df, rejected_df = flights.validate_flights(batch_df, period)
        deduplicated_df, _ = run_concurrently(
            warehouse.spark,
            lambda: scratch.materialize(valid_df.distinct()),
            lambda: append_to_quarantine(warehouse, table, rejected_df, load),
        )
        # Derive the IDs after materializing: they take twice the space of all other columns.
        staged_df = flights.to_staged_flights(deduplicated_df)
        warehouse.append(table, warehouse.lacking(table, staged_df, "flight_id"), load)

    return sink.start(warehouse, table, raw_flights, append_new_flights, **trigger)


def start_weather_history(
    warehouse: Warehouse, raw_weather: DataFrame, **trigger: Any
) -> StreamingQuery:
    """Merge readings into ``dds.h2_weather`` as they arrive, in or out of order."""
    merge_batch = partial(weather_changes.merge_readings, warehouse)
    return sink.start(
        warehouse, tables.WEATHER_HISTORY, raw_weather, merge_batch, **trigger
    )
