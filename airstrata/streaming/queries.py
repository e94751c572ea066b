"""Queries that replay an extract through a stream, with one restart, and return the final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airstrata import tables
from airstrata.extract import Extract
from airstrata.plans import weather
from airstrata.session import run_concurrently
from airstrata.settings import REPORTING_PERIOD
from airstrata.streaming import loads, monitors
from airstrata.streaming.replay import FileDeliverySimulator, replay
from airstrata.streaming.sink import read_raw_stream
from airstrata.warehouse import Table, Warehouse


def stream_flight_files(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Ingest monthly files as they arrive and return the raw flights."""
    extract = Extract(spark, extract_dir)
    warehouse = extract.new_warehouse()
    simulator = FileDeliverySimulator.of_archive(
        extract.archive("flight_lines"), extract.scratch
    )
    months = REPORTING_PERIOD.months()
    replay(
        partial(loads.start_flight_files, warehouse, simulator.watched.uri, months),
        [simulator],
    )
    raw_df = warehouse.read_or_empty(tables.RAW_FLIGHTS)
    return raw_df.select("file_name", *tables.FLIGHT_FORMAT.fields)


def stream_stage_flights(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the staged flights, deduplicated across all micro-batches."""
    warehouse = _replay_into_warehouse(
        Extract(spark, extract_dir), loads.start_flight_staging, tables.RAW_FLIGHTS
    )
    return warehouse.read_or_empty(tables.STAGED_FLIGHTS).select(
        *tables.FLIGHT_VALUE_COLUMNS
    )


def stream_weather_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the weather history, built incrementally as readings arrive."""
    warehouse = _replay_into_warehouse(
        Extract(spark, extract_dir), loads.start_weather_history, tables.RAW_WEATHER
    )
    return weather.format_history_for_export(
        warehouse.read_or_empty(tables.WEATHER_HISTORY)
    )


def stream_current_weather(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the latest weather reading for each station."""
    warehouse = _replay_into_warehouse(
        Extract(spark, extract_dir), monitors.start_current_weather, tables.RAW_WEATHER
    )
    return monitors.current_weather(warehouse)


def stream_hourly_departures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return running counts of departures, cancellations and delays per airport and hour."""
    extract = Extract(spark, extract_dir)
    warehouse = _replay_into_warehouse(
        extract, monitors.start_hourly_departures, tables.RAW_FLIGHTS
    )
    return warehouse.read_or_empty(monitors.HOURLY_DEPARTURES)


def stream_cancellation_waves(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each airport's cancellations, incrementally sessionized into waves."""
    extract = Extract(spark, extract_dir)
    warehouse = _replay_into_warehouse(
        extract, monitors.start_cancellation_waves, tables.RAW_FLIGHTS
    )
    return warehouse.read_or_empty(monitors.CANCELLATION_WAVES)


def stream_weather_disruptions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return airport hours with both bad weather and cancellations, matched across two streams."""
    extract = Extract(spark, extract_dir)
    start_query = partial(
        monitors.start_weather_disruptions, dictionary=extract.dictionary()
    )
    warehouse = _replay_into_warehouse(
        extract, start_query, tables.RAW_FLIGHTS, tables.RAW_WEATHER
    )
    return warehouse.read_or_empty(monitors.WEATHER_DISRUPTIONS)


def _replay_into_warehouse(
    extract: Extract, start_query: Callable[..., StreamingQuery], *input_tables: Table
) -> Warehouse:
    """Replay raw tables through a streaming query into a new warehouse and return the warehouse."""
    warehouse = extract.new_warehouse()
    split_tasks = (
        partial(FileDeliverySimulator.of_raw_rows, extract.raw(t), extract.scratch)
        for t in input_tables
    )
    sources = run_concurrently(extract.spark, *split_tasks)
    stream_dfs = [
        read_raw_stream(extract.spark, table, source.watched.uri)
        for table, source in zip(input_tables, sources)
    ]
    replay(partial(start_query, warehouse, *stream_dfs), sources)
    return warehouse
