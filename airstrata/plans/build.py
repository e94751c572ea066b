"""Build all warehouse layers from source files and resume interrupted builds.

A build writes its settings to ``<root>/builds`` before it starts, and each table it publishes
records the build number in the same commit. A build can therefore resume from stored state alone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from airstrata import tables
from airstrata.operators.projection import union_all
from airstrata.plans import airports, facts, flights, raw, weather
from airstrata.plans.station_files import load_listed_weather
from airstrata.session import run_concurrently
from airstrata.settings import HOME_AIRPORTS, REPORTING_PERIOD, Period
from airstrata.sources.folders import Journal
from airstrata.warehouse import LOAD_TIME, Load, Table, Warehouse

log = logging.getLogger(__name__)

# Tables within a phase are independent and are built concurrently.
# Each table maps to its upstream dependencies.
BUILD_PHASES: Sequence[dict[Table, Sequence[Table]]] = (
    {tables.RAW_FLIGHTS: (), tables.RAW_AIRPORTS: (), tables.RAW_WEATHER: ()},
    {
        tables.STAGED_FLIGHTS: [tables.RAW_FLIGHTS],
        tables.STAGED_AIRPORTS: [tables.RAW_AIRPORTS],
        tables.STAGED_WEATHER: [tables.RAW_WEATHER],
    },
    {tables.AIRPORT_DICTIONARY: [tables.STAGED_AIRPORTS]},
    {
        tables.WEATHER_HISTORY: [tables.STAGED_WEATHER],
        tables.COMPLETED_FLIGHTS: [tables.STAGED_FLIGHTS, tables.AIRPORT_DICTIONARY],
        tables.CANCELLED_FLIGHTS: [tables.STAGED_FLIGHTS, tables.AIRPORT_DICTIONARY],
    },
)
ALL_TABLES = tuple(table for phase in BUILD_PHASES for table in phase)


@dataclass(frozen=True)
class BuildSettings:
    """Build configuration. Sources without a location are skipped, leaving their tables unchanged.

    Attributes:
        period: The range of flight dates to stage.
        origins: The airports whose departures are included in the fact tables.
        time_zone: The time zone used to interpret the clock times of completed flights.
        legacy_minutes: See ``clock_to_timestamp``.
        strict: Fail a table on any skipped file or rejected row instead of quarantining it.
        run_time: The load timestamp for all rows written by the build.
        flight_months: The months of flight files to load. Defaults to the months in ``period``.
        station_files: Each station's file under ``weather_location``. Defaults to all files there.
        multiline: Allow line breaks in quoted fields.
    """

    flight_location: str | None = None
    airport_location: str | None = None
    weather_location: str | None = None
    period: Period = REPORTING_PERIOD
    origins: Sequence[str] = HOME_AIRPORTS
    time_zone: str = "UTC"
    legacy_minutes: bool = False
    strict: bool = False
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    flight_months: Sequence[str] | None = None
    station_files: dict[str, str] | None = None
    multiline: bool = False

    def to_record(self) -> dict[str, Any]:
        period = [self.period.first.isoformat(), self.period.last.isoformat()]
        return asdict(self) | {"period": period, "run_time": self.run_time.isoformat()}

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> BuildSettings:
        period = Period(*map(date.fromisoformat, record["period"]))
        run_time = datetime.fromisoformat(record["run_time"])
        return cls(**record | {"period": period, "run_time": run_time})


class BuildFailedError(RuntimeError):
    """Raised when tables fail to build. Those tables and their dependents are left unchanged."""

    def __init__(
        self, errors: dict[Table, Exception], skipped: Sequence[Table]
    ) -> None:
        failures = "; ".join(
            f"{table} failed: {error}" for table, error in errors.items()
        )
        super().__init__(
            f"{failures}; not started: {', '.join(map(str, skipped)) or 'none'}"
        )
        self.errors = errors
        self.stopped = skipped


def build_warehouse(warehouse: Warehouse, settings: BuildSettings) -> list[Table]:
    """Load the configured sources, rebuild downstream tables and return the tables written."""
    warehouse.create_layers()
    journal = _journal(warehouse)
    build_number = journal.length() + 1
    journal.add(
        build_number, {"number": build_number, "settings": settings.to_record()}
    )
    return resume_build(warehouse)


def get_latest_build(warehouse: Warehouse) -> tuple[int, BuildSettings]:
    """Return the number and settings of the most recently started build."""
    record = _journal(warehouse).latest()
    if record is None:
        raise LookupError(f"no build was ever started in {warehouse.root.uri}")
    return record["number"], BuildSettings.from_record(record["settings"])


def resume_build(warehouse: Warehouse) -> list[Table]:
    """Build and return the tables that the latest build has not yet published."""
    build_number, settings = get_latest_build(warehouse)
    load = Load("build", build_number, settings.run_time)
    loaders = _get_loaders(settings)
    jobs = loaders | _get_refresh_jobs(settings)
    pending = [
        t
        for t in _get_affected_tables(warehouse, loaders)
        if not warehouse.has_applied(t, load)
    ]
    errors: dict[Table, Exception] = {}
    skipped: list[Table] = []

    def try_build_table(table: Table) -> None:
        try:
            jobs[table](warehouse, load=load)
        except Exception as error:
            log.exception("%s failed", table)
            errors[table] = error

    for phase in BUILD_PHASES:
        failed_or_skipped = {*errors, *skipped}
        skipped += [
            table
            for table in pending
            if failed_or_skipped.intersection(phase.get(table, ()))
        ]
        ready = [table for table in pending if table in phase and table not in skipped]
        run_concurrently(
            warehouse.spark, *(partial(try_build_table, table) for table in ready)
        )
    if errors:
        raise BuildFailedError(errors, skipped) from next(iter(errors.values()))
    return pending


def summarize_tables(
    warehouse: Warehouse, target_tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count rows per table, plus distinct keys and load times for tables with a primary key."""

    def summarize_table(table: Table) -> DataFrame:
        key_count = load_time_count = lit(None).cast("bigint")
        if table.primary_key:
            key_count = count_distinct(*table.primary_key)
            load_time_count = count_distinct(LOAD_TIME)
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            key_count.alias("distinct_keys"),
            load_time_count.alias("load_times"),
        )

    return union_all(map(summarize_table, target_tables))


def summarize_layers(warehouse: Warehouse) -> DataFrame:
    """Return table and row counts for each existing layer."""

    def summarize_layer(layer: str) -> DataFrame:
        table_names = warehouse.table_names(layer)
        dfs = [warehouse.read(name).select(lit(1).alias("id")) for name in table_names]
        return union_all([warehouse.spark.range(0), *dfs]).agg(
            lit(layer).alias("layer"),
            lit(len(table_names)).cast("bigint").alias("table_count"),
            count("*").alias("row_count"),
        )

    return union_all(map(summarize_layer, warehouse.layers()))


def _journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.root.uri}/builds")


def _get_affected_tables(
    warehouse: Warehouse, loaded_tables: Collection[Table]
) -> list[Table]:
    """Return the loaded tables and all downstream tables whose other inputs exist."""
    affected = list(loaded_tables)
    for phase in BUILD_PHASES:
        for table, inputs in phase.items():
            unaffected_inputs = [source for source in inputs if source not in affected]
            if len(unaffected_inputs) == len(inputs):
                continue
            if missing := [
                source.name
                for source in unaffected_inputs
                if not warehouse.exists(source)
            ]:
                log.warning(
                    "%s cannot be built until %s exists", table, ", ".join(missing)
                )
            else:
                affected.append(table)
    return affected


def _get_loaders(settings: BuildSettings) -> dict[Table, Callable[..., None]]:
    months = settings.flight_months or settings.period.months()
    load_flights = partial(raw.load_flight_months, months=months)
    load_weather = raw.load_weather
    if settings.station_files is not None:
        load_weather = partial(
            load_listed_weather, file_by_station=settings.station_files
        )
    sources = {
        tables.RAW_FLIGHTS: (load_flights, settings.flight_location),
        tables.RAW_AIRPORTS: (raw.load_airports, settings.airport_location),
        tables.RAW_WEATHER: (load_weather, settings.weather_location),
    }
    return {
        table: partial(
            loader, location=path, strict=settings.strict, multiline=settings.multiline
        )
        for table, (loader, path) in sources.items()
        if path is not None
    }


def _get_refresh_jobs(settings: BuildSettings) -> dict[Table, Callable[..., None]]:
    strict = settings.strict
    fact_options = {
        "origins": settings.origins,
        "legacy_minutes": settings.legacy_minutes,
        "strict": strict,
    }
    return {
        tables.STAGED_FLIGHTS: partial(
            flights.refresh_staged_flights, period=settings.period, strict=strict
        ),
        tables.STAGED_AIRPORTS: airports.refresh_staged_airports,
        tables.STAGED_WEATHER: partial(weather.refresh_staged_weather, strict=strict),
        tables.AIRPORT_DICTIONARY: airports.refresh_dictionary,
        tables.WEATHER_HISTORY: partial(weather.refresh_history, strict=strict),
        tables.COMPLETED_FLIGHTS: partial(
            facts.refresh_completed_flights,
            time_zone=settings.time_zone,
            **fact_options,
        ),
        tables.CANCELLED_FLIGHTS: partial(
            facts.refresh_cancelled_flights, **fact_options
        ),
    }
