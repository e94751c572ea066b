"""Compute marts from stored warehouse tables and publish them to the ``dm`` layer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from airstrata.marts import (
    departures,
    network,
    performance,
    rotations,
    stations,
    summaries,
)
from airstrata.session import run_concurrently
from airstrata.settings import HOME_AIRPORTS, REPORTING_PERIOD, Period
from airstrata.sources.scratch import leaving_no_scratch
from airstrata.tables import (
    AIRPORT_DICTIONARY,
    CANCELLED_FLIGHTS,
    COMPLETED_FLIGHTS,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    RAW_WEATHER,
    STAGED_FLIGHTS,
    STAGED_WEATHER,
    WEATHER_HISTORY,
)
from airstrata.warehouse import Table, Warehouse


class Mart(NamedTuple):
    """A mart's compute function and the input tables passed to it."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[Table | str]


def get_mart_definitions(
    period: Period = REPORTING_PERIOD, origins: Sequence[str] = HOME_AIRPORTS
) -> dict[str, Mart]:
    """Return all mart definitions, keyed by name."""

    def build_departure_weather(
        staged: DataFrame, dictionary: DataFrame, history: DataFrame
    ) -> DataFrame:
        with_stations = departures.join_departures_to_stations(staged, dictionary)
        return departures.departure_weather(with_stations, history)

    def build_aircraft_rotations(raw_flights: DataFrame) -> DataFrame:
        return rotations.build_rotations(rotations.get_flown_legs(raw_flights, period))

    staged = [STAGED_FLIGHTS]
    history = [WEATHER_HISTORY]
    with_weather = ["dm.departure_weather"]
    legs = ["dm.aircraft_rotations"]
    fact_tables = [COMPLETED_FLIGHTS, CANCELLED_FLIGHTS]
    return {
        "departure_weather": Mart(
            build_departure_weather, [*staged, AIRPORT_DICTIONARY, *history]
        ),
        "delay_by_weather": Mart(departures.delay_by_weather, with_weather),
        "cancellations_by_weather": Mart(
            departures.cancellations_by_weather, with_weather
        ),
        "weather_delay_correlation": Mart(
            departures.weather_delay_correlation, with_weather
        ),
        "weather_before_departure": Mart(
            departures.weather_before_departure, with_weather + history
        ),
        "low_visibility_spells": Mart(
            departures.low_visibility_spells, with_weather + history
        ),
        "compact_weather_history": Mart(stations.compact_history, history),
        "hourly_weather_snapshots": Mart(
            partial(stations.hourly_snapshots, period=period), history
        ),
        "daily_weather_summary": Mart(
            partial(stations.daily_summary, period=period), history
        ),
        "weather_reporting_gaps": Mart(stations.reporting_gaps, [STAGED_WEATHER]),
        "nearest_weather_station": Mart(
            stations.nearest_stations, [RAW_AIRPORTS, RAW_WEATHER]
        ),
        "airport_daily_performance": Mart(
            performance.airport_daily_performance, staged
        ),
        "carrier_monthly_ranking": Mart(performance.carrier_monthly_ranking, staged),
        "delay_cause_rollup": Mart(performance.delay_cause_rollup, [COMPLETED_FLIGHTS]),
        "cancellation_reason_summary": Mart(
            performance.cancellation_reason_summary, fact_tables
        ),
        "route_delay_percentiles": Mart(performance.route_delay_percentiles, staged),
        "worst_departure_delays": Mart(performance.worst_departure_delays, staged),
        "peak_departure_hours": Mart(performance.peak_departure_hours, staged),
        "taxi_out_times": Mart(performance.taxi_out_times, staged),
        "aircraft_rotations": Mart(build_aircraft_rotations, [RAW_FLIGHTS]),
        "knock_on_delay_chains": Mart(rotations.knock_on_chains, legs),
        "earliest_arrivals": Mart(
            partial(network.earliest_arrivals, starts=origins), legs
        ),
        "route_reachability": Mart(
            partial(network.route_reachability, starts=origins), staged
        ),
        "airport_network_rank": Mart(network.network_rank, staged),
        "airport_identity_groups": Mart(network.identity_groups, [RAW_AIRPORTS]),
        "approx_delay_quantiles": Mart(summaries.delay_quantiles, staged),
        "aircraft_sketches": Mart(summaries.aircraft_sketches, [RAW_FLIGHTS]),
        "approx_distinct_aircraft": Mart(
            summaries.distinct_aircraft, ["dm.aircraft_sketches"]
        ),
        "approx_busiest_routes": Mart(summaries.busiest_routes, [RAW_FLIGHTS]),
        "profile_raw_flights": Mart(summaries.profile_loads, [RAW_FLIGHTS]),
    }


def store_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite ``dm.<name>`` and return the stored table."""
    table = Table(f"dm.{name}", dict(df.dtypes))
    warehouse.replace(table, df)
    return warehouse.read(table)


def refresh_marts(
    warehouse: Warehouse,
    marts: Mapping[str, Mart],
    names: Collection[str] | None = None,
) -> list[str]:
    """Refresh the named marts (default: all), dependencies first. Return the refreshed names."""
    if unknown := set(names or ()) - marts.keys():
        raise ValueError(f"there is no mart {', '.join(sorted(unknown))}")
    targets = list(marts if names is None else names)
    inputs = {str(table) for name in targets for table in marts[name].inputs}
    dependencies = [name for name in marts if f"dm.{name}" in inputs]
    refreshed = refresh_marts(warehouse, marts, dependencies) if dependencies else []

    def refresh(name: str) -> str:
        mart = marts[name]
        with leaving_no_scratch(warehouse.spark):
            store_mart(warehouse, name, mart.compute(*map(warehouse.read, mart.inputs)))
        return name

    tasks = (
        partial(refresh, name)
        for name in dict.fromkeys(targets)
        if name not in refreshed
    )
    return refreshed + run_concurrently(warehouse.spark, *tasks)
