"""Load jobs and data quality checks that run on an extract. Each returns its output or findings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timezone
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from airstrata import tables
from airstrata.extract import ARCHIVE_FORMATS, RAW_TABLES, Extract
from airstrata.functions.timestamps import format_timestamp_micros, to_utc_wall_clock
from airstrata.functions.values import any_of
from airstrata.operators import constraints
from airstrata.operators.projection import create_string_df, union_all
from airstrata.plans import (
    airports,
    audits,
    build,
    corrections,
    enrichment,
    facts,
    flights,
    next_month,
    raw,
    station_files,
    weather,
    weather_changes,
)
from airstrata.plans.quarantine import quarantine_name, quarantine_table, refresh_table
from airstrata.session import run_concurrently
from airstrata.settings import HOME_STATIONS, REPORTING_PERIOD
from airstrata.sources.lines import mark_headers
from airstrata.sources.scratch import is_local
from airstrata.warehouse import LOAD_TIME, Load, Table, Warehouse

# Raw layer


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the layers, write the raw airports, rerun layer creation, and summarize the layers."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    warehouse.create_layers()
    warehouse.replace(tables.RAW_AIRPORTS, extract.raw(tables.RAW_AIRPORTS))
    warehouse.create_layers()
    return build.summarize_layers(warehouse)


def load_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records from the valid monthly flight files for January to June 2024."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    raw.load_flights(
        warehouse, extract.unpack("flight_lines"), year=2024, months=range(1, 7)
    )
    return warehouse.read(tables.RAW_FLIGHTS).select(*tables.FLIGHT_FORMAT.fields)


def load_raw_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records from airport files with no malformed lines."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    raw.load_airports(warehouse, extract.unpack("airport_lines"))
    return warehouse.read(tables.RAW_AIRPORTS).select(*tables.AIRPORT_FORMAT.fields)


def load_raw_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records, with their station, from weather folders with no malformed lines."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    raw.load_weather(warehouse, extract.unpack("weather_lines"))
    return warehouse.read(tables.RAW_WEATHER).select(
        "station", *tables.WEATHER_FORMAT.fields
    )


def load_listed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load one listed file per served station and return every file's status and row count."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    location = extract.unpack("weather_lines")
    station_files.load_listed_weather(
        warehouse, location, _select_station_files(extract)
    )
    row_counts_df = warehouse.read(tables.RAW_WEATHER).groupBy("file_name").count()
    return (
        warehouse.read(raw.report_table(tables.RAW_WEATHER))
        .join(row_counts_df, "file_name", "left")
        .select(
            "file_name", "station", "status", zeroifnull("count").alias("stored_rows")
        )
    )


def flight_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each expected monthly flight file as loaded, rejected or missing."""
    extract = Extract(spark, folder)
    months = REPORTING_PERIOD.months()
    is_monthly_file = any_of(
        col("file_name").endswith(suffix) for suffix in raw.get_month_suffixes(months)
    )
    lines_df = mark_headers(extract.archive("flight_lines").filter(is_monthly_file))
    report_df = raw.build_flight_file_report(
        tables.FLIGHT_FORMAT.parse(lines_df), months
    )
    return raw.write_file_report(extract.new_warehouse(), tables.RAW_FLIGHTS, report_df)


def weather_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each station file as loaded, or as rejected if its folder has a malformed line."""
    extract = Extract(spark, folder)
    records_df = tables.WEATHER_FORMAT.parse(
        mark_headers(extract.archive("weather_lines"))
    )
    report_df = raw.build_file_report(records_df, by_folder=True)
    return raw.write_file_report(extract.new_warehouse(), tables.RAW_WEATHER, report_df)


# Staged and modelled layers


def stage_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the flights from all origins."""
    warehouse = Extract(spark, folder).new_warehouse(tables.RAW_FLIGHTS)
    flights.refresh_staged_flights(warehouse)
    return warehouse.read(tables.STAGED_FLIGHTS).select(*tables.FLIGHT_VALUE_COLUMNS)


def rejected_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejection reason and identifying fields of flights quarantined during staging."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    rejected_df = flights.validate_flights(extract.raw(tables.RAW_FLIGHTS)).rejected
    quarantine = quarantine_table(tables.STAGED_FLIGHTS, rejected_df)
    warehouse.replace(quarantine, rejected_df)
    id_columns = [
        "flight_dt",
        "carrier_code",
        "carrier_flight_num",
        "origin_code",
        "dest_code",
    ]
    return warehouse.read(quarantine).select(
        "reason", *id_columns, *tables.FLIGHT_CLOCK_COLUMNS, LOAD_TIME
    )


def stage_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the airports."""
    warehouse = Extract(spark, folder).new_warehouse(tables.RAW_AIRPORTS)
    airports.refresh_staged_airports(warehouse)
    return warehouse.read(tables.STAGED_AIRPORTS)


def stage_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and return the weather readings from all stations."""
    warehouse = Extract(spark, folder).new_warehouse(tables.RAW_WEATHER)
    weather.refresh_staged_weather(warehouse)
    return warehouse.read(tables.STAGED_WEATHER)


def airport_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the airport dictionary, the lookup table used by the fact tables."""
    warehouse = Extract(spark, folder).new_warehouse(tables.RAW_AIRPORTS)
    _publish_dictionary(warehouse)
    return warehouse.read(tables.AIRPORT_DICTIONARY)


def weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 weather history: each station's readings and their effective periods."""
    return weather.format_history_for_export(
        _build_warehouse_with_history(spark, folder).read(tables.WEATHER_HISTORY)
    )


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged readings rejected from the weather history, with the reason for each."""
    return _build_warehouse_with_history(spark, folder).read(
        quarantine_name(tables.WEATHER_HISTORY)
    )


def completed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of completed departures from the home airports."""
    warehouse = _prepare_warehouse_for_facts(Extract(spark, folder))
    facts.refresh_completed_flights(warehouse)
    return _read_fact_values(warehouse, tables.COMPLETED_FLIGHTS)


def completed_flights_legacy_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the completed fact table with minutes 1 to 9 stored as 0, for migration comparisons."""
    warehouse = _prepare_warehouse_for_facts(Extract(spark, folder))
    facts.refresh_completed_flights(warehouse, legacy_minutes=True)
    return _read_fact_values(warehouse, tables.COMPLETED_FLIGHTS)


def cancelled_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of cancelled departures from the home airports."""
    warehouse = _prepare_warehouse_for_facts(Extract(spark, folder))
    facts.refresh_cancelled_flights(warehouse)
    return _read_fact_values(warehouse, tables.CANCELLED_FLIGHTS)


def rejected_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged flights from the home airports that either fact table quarantined."""
    warehouse = _prepare_warehouse_for_facts(Extract(spark, folder))
    refresh_jobs = (facts.refresh_completed_flights, facts.refresh_cancelled_flights)
    run_concurrently(spark, *(partial(refresh, warehouse) for refresh in refresh_jobs))
    columns = [
        "reason",
        "cancelled_flag",
        "carrier_code",
        *flights.NATURAL_KEY,
        "candidates",
    ]
    return union_all(
        warehouse.read(quarantine_name(table)).select(*columns)
        for table in (tables.COMPLETED_FLIGHTS, tables.CANCELLED_FLIGHTS)
    )


# End-to-end pipelines


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build all ten tables from the source files and summarize their contents."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    build.build_warehouse(warehouse, unpack_sources(extract))
    return build.summarize_tables(warehouse)


def flight_files_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build both fact tables from the flight and airport files and return their union."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    build.build_warehouse(warehouse, unpack_sources(extract, ["flight", "airport"]))
    return _union_facts(
        *map(warehouse.read, (tables.COMPLETED_FLIGHTS, tables.CANCELLED_FLIGHTS))
    )


def append_flight_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build through May, append June's flight files, and return the changed fact rows."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    settings = unpack_sources(extract, ["flight", "airport"])
    *earlier_months, last_month = REPORTING_PERIOD.months()
    build.build_warehouse(warehouse, replace(settings, flight_months=earlier_months))
    location = settings.flight_location
    change_dfs = next_month.append_flight_month(
        warehouse, location, last_month, extract.scratch
    )
    return _union_facts(*change_dfs, "change_type")


def weather_files_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weather history from the station files."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    build.build_warehouse(warehouse, unpack_sources(extract, ["weather"]))
    return weather.format_history_for_export(warehouse.read(tables.WEATHER_HISTORY))


# Checks and audits


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ids that violate the airport dictionary's primary key constraint."""
    return constraints.primary_key_violations(
        Extract(spark, folder).dictionary(), ["id"]
    )


def check_unique_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Find the natural keys, at any origin, that would violate a fact table's unique constraint."""
    return audits.find_conflicting_flight_keys(Extract(spark, folder).staged_flights())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find the staged readings that cannot be versioned because ``local_time`` is null."""
    return constraints.null_violations(
        Extract(spark, folder).staged_weather(), ["local_time"]
    )


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the raw text values that exceed the maximum length of their warehouse columns."""
    extract = Extract(spark, folder)
    checks = {
        tables.RAW_FLIGHTS: audits.overlong_flight_text,
        tables.RAW_WEATHER: audits.overlong_weather_text,
    }
    return union_all(
        _with_table_name(RAW_TABLES[table], check(extract.raw(table)))
        for table, check in checks.items()
    )


def check_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find all malformed lines and field type mismatches in the source files."""
    extract = Extract(spark, folder)

    def read_data_lines(archive: str) -> DataFrame:
        return (
            mark_headers(extract.archive(archive))
            .filter(~col("is_header"))
            .drop("is_header")
        )

    return union_all(
        _with_table_name(archive, file_format.faults(read_data_lines(archive)))
        for archive, file_format in ARCHIVE_FORMATS.items()
    )


def reconcile_flight_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each origin's flights across the raw, staged and fact layers."""
    extract = Extract(spark, folder)
    return audits.reconcile_flight_layers(
        extract.raw(tables.RAW_FLIGHTS),
        extract.staged_flights(),
        extract.completed_flights(),
        extract.cancelled_flights(),
    )


def audit_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which airport codes in flights are unknown, ambiguous or missing weather data."""
    extract = Extract(spark, folder)
    return audits.audit_airport_codes(
        extract.staged_flights(), extract.dictionary(), extract.raw(tables.RAW_WEATHER)
    )


def audit_weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Check the integrity of each station's stored weather history."""
    history_df = _build_warehouse_with_history(spark, folder).read(
        tables.WEATHER_HISTORY
    )
    return audits.audit_weather_history(history_df)


def legacy_minute_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact timestamps that differ under the legacy handling of minutes 1 to 9."""
    return audits.legacy_minute_differences(Extract(spark, folder).staged_flights())


# Enrichment


def lookup_origin_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich flights from all origins with their origin airport's dictionary entry."""
    extract = Extract(spark, folder)
    return enrichment.with_origin_airport(
        extract.staged_flights(), extract.dictionary()
    )


def localize_departures(
    spark: SparkSession, folder: str, time_zone: str = "America/Denver"
) -> DataFrame:
    """Return scheduled departures as time strings, wall-clock timestamps and instants."""
    return enrichment.localized_departures(
        Extract(spark, folder).staged_flights(), time_zone
    )


def repeatable_flight_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a deterministic surrogate key for each natural flight key."""
    return enrichment.build_flight_keys(Extract(spark, folder).staged_flights())


# Incremental loads, replayed from the load times of the raw rows


def upsert_latest_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert raw flights one load month at a time and return the latest record for each flight."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    partition_options = {"partitioned_by_month_of": LOAD_TIME, "read_date": None}
    loads_table = replace(
        tables.RAW_FLIGHTS, name="ods.flight_loads", **partition_options
    )
    warehouse.replace(loads_table, extract.raw(tables.RAW_FLIGHTS))
    for month in warehouse.months(loads_table):
        batch_df = warehouse.read(loads_table, [month])
        corrections.merge_flight_reports(
            warehouse, batch_df, Load(f"flights loaded in {month}")
        )
    return warehouse.read_or_empty(corrections.LATEST_FLIGHTS)


def flight_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, late, corrected and resent flights in each load."""
    return corrections.summarize_load_changes(
        Extract(spark, folder).raw(tables.RAW_FLIGHTS)
    )


def reload_flight_month(
    spark: SparkSession,
    folder: str,
    staged_on: date = date(2024, 5, 1),
    month: date = date(2024, 3, 1),
) -> DataFrame:
    """Stage flights as of ``staged_on``, then restage ``month`` from all raw rows."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    warehouse.replace(tables.RAW_FLIGHTS, extract.raw(tables.RAW_FLIGHTS))
    snapshot_df = warehouse.read(tables.RAW_FLIGHTS).filter(_loaded_before(staged_on))
    refresh_table(warehouse, tables.STAGED_FLIGHTS, flights.stage_flights(snapshot_df))
    flights.reload_month(warehouse, month.year, month.month)
    return warehouse.read(tables.STAGED_FLIGHTS).select(*tables.FLIGHT_VALUE_COLUMNS)


def merge_late_weather(
    spark: SparkSession, folder: str, built_on: date = date(2024, 6, 1)
) -> DataFrame:
    """Build the history as of ``built_on``, merge later loads, and return the changed versions."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    readings_df = extract.raw(tables.RAW_WEATHER)
    is_before_cutoff = _loaded_before(built_on)
    refresh_table(
        warehouse,
        tables.STAGED_WEATHER,
        weather.stage_weather(readings_df.filter(is_before_cutoff)),
    )
    weather.refresh_history(warehouse)
    changes_df = weather_changes.merge_readings(
        warehouse,
        readings_df.filter(~is_before_cutoff),
        Load("late readings"),
        extract.scratch,
    )
    change_type = when(isnull("old_effective_to_dttm"), "inserted").otherwise(
        "shortened"
    )
    return _format_version_changes(changes_df, change_type)


def retract_weather_loads(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 5, 1),
    end: date = date(2024, 6, 1),
) -> DataFrame:
    """Retract the weather loaded from ``start`` until ``end`` and return the changed versions."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    warehouse.replace(tables.RAW_WEATHER, extract.raw(tables.RAW_WEATHER))
    weather.refresh_staged_weather(warehouse)
    weather.refresh_history(warehouse)
    changes_df = weather_changes.retract_loads(
        warehouse, _midnight(start), _midnight(end), extract.scratch
    )
    change_type = when(isnull("effective_to_dttm"), "removed").otherwise("extended")
    return _format_version_changes(changes_df, change_type)


def merge_airport_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Merge two airport snapshots (the raw table, then the files) and return the versions."""
    extract = Extract(spark, folder)
    warehouse = extract.new_warehouse()
    airports.merge_airport_edition(warehouse, extract.raw(tables.RAW_AIRPORTS))
    raw.load_airports(warehouse, extract.unpack("airport_lines"))
    airports.merge_airport_edition(warehouse, warehouse.read(tables.RAW_AIRPORTS))
    return warehouse.read(airports.AIRPORT_VERSIONS)


def unpack_sources(
    extract: Extract, source_types: Sequence[str] = ("flight", "airport", "weather")
) -> build.BuildSettings:
    """Unpack the extract's archives into files and return build settings that point to them."""
    locations = run_concurrently(
        extract.spark,
        *(
            partial(extract.unpack, f"{source_type}_lines")
            for source_type in source_types
        ),
    )
    return build.BuildSettings(
        **{
            f"{source_type}_location": location
            for source_type, location in zip(source_types, locations)
        }
    )


def _publish_dictionary(warehouse: Warehouse) -> None:
    airports.refresh_staged_airports(warehouse)
    airports.refresh_dictionary(warehouse)


def _prepare_warehouse_for_facts(extract: Extract) -> Warehouse:
    warehouse = extract.new_warehouse(tables.RAW_FLIGHTS, tables.RAW_AIRPORTS)
    run_concurrently(
        extract.spark,
        partial(flights.refresh_staged_flights, warehouse),
        partial(_publish_dictionary, warehouse),
    )
    return warehouse


def _read_fact_values(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).select(*facts.get_fact_value_columns(table))


def _build_warehouse_with_history(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Extract(spark, folder).new_warehouse(tables.RAW_WEATHER)
    weather.refresh_staged_weather(warehouse)
    weather.refresh_history(warehouse)
    return warehouse


def _embedded_database_url(extract: Extract) -> str:
    """Return the JDBC URL of a new Derby database: on disk if scratch is local, else in memory."""
    if not is_local(extract.spark):
        raise ValueError("executors cannot reach an embedded database; pass a JDBC url")
    extract.spark._jvm.System.setProperty(
        "derby.stream.error.field", "java.lang.System.err"
    )
    scratch_uri = urlparse(extract.scratch.uri)
    storage = "directory" if scratch_uri.scheme == "file" else "memory"
    return f"jdbc:derby:{storage}:{scratch_uri.path}/database;create=true"


def _with_table_name(table_name: str, violations_df: DataFrame) -> DataFrame:
    return violations_df.select(lit(table_name).alias("table_name"), "*")


def _select_station_files(extract: Extract) -> dict[str, str]:
    """Map each home or served station to its first file. Four-letter codes bound the collect."""
    airports_df = extract.raw(tables.RAW_AIRPORTS)
    file_name = col("file_name")
    is_served = (col("scheduled_service") == "yes") & col("icao_code").rlike(
        r"\A[A-Z]{4}\z"
    )
    stations_df = create_string_df(extract.spark, zip(HOME_STATIONS), "station")
    stations_df = stations_df.union(
        airports_df.filter(is_served).select("icao_code")
    ).distinct()
    station_code = regexp_extract(file_name, r"/([A-Z]{4})\.csv\z", 1).alias("station")
    first_files_df = (
        extract.archive("weather_lines")
        .groupBy(station_code)
        .agg(F.min(file_name).alias("first"))
    )
    file_path = coalesce("first", format_string("weather/%s.csv", "station"))
    return dict(
        stations_df.join(first_files_df, "station", "left")
        .select("station", file_path)
        .collect()
    )


def _union_facts(
    completed_df: DataFrame, cancelled_df: DataFrame, *leading_columns: str
) -> DataFrame:
    departure_utc = to_utc_wall_clock(col("scheduled_dep_tm"))
    completed_df = completed_df.withColumns(
        {"fact": lit("completed"), "scheduled_dep_tm": departure_utc}
    )
    outcome_columns = [
        "dep_delay_min",
        "arr_delay_min",
        "weather_delay_min",
        "cancellation_reason",
    ]
    return union_all(
        [completed_df, cancelled_df.withColumn("fact", lit("cancelled"))]
    ).select(
        *leading_columns,
        "fact",
        *tables.FACT_KEY,
        "dest_airport_dk",
        "carrier_code",
        *outcome_columns,
    )


def _format_version_changes(changes_df: DataFrame, change_type: Column) -> DataFrame:
    return weather.format_history_for_export(changes_df).select(
        "airport_rk",
        "effective_from_dttm",
        change_type.alias("change_type"),
        format_timestamp_micros(col("old_effective_to_dttm")).alias(
            "old_effective_to_dttm"
        ),
        "effective_to_dttm",
        "is_current_flg",
        "air_temperature",
        "horiz_vision",
    )


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)


def _loaded_before(day: date) -> Column:
    return col(LOAD_TIME) < _midnight(day)
