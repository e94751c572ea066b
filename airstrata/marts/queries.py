"""Mart queries computed directly from an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstrata.extract import Extract
from airstrata.marts import (
    departures,
    network,
    performance,
    rotations,
    stations,
    summaries,
)
from airstrata.marts.publish import store_mart
from airstrata.plans import weather
from airstrata.session import run_concurrently
from airstrata.tables import RAW_AIRPORTS, RAW_FLIGHTS, RAW_WEATHER

# Flights and weather


def departure_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each flight to its origin's weather as of scheduled departure and store the mart."""
    extract = Extract(spark, folder)
    return store_mart(
        extract.new_warehouse(), "departure_weather", flights_with_weather(extract)
    )


def delay_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays and cancellations by airport, visibility and wind conditions."""
    return departures.delay_by_weather(flights_with_weather(Extract(spark, folder)))


def cancellations_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cancellations by reported weather phenomenon."""
    return departures.cancellations_by_weather(
        flights_with_weather(Extract(spark, folder))
    )


def weather_delay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each weather measure and departure delay."""
    return departures.weather_delay_correlation(
        flights_with_weather(Extract(spark, folder))
    )


def weather_before_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the weather in the three hours before each scheduled departure time."""
    return departures.weather_before_departure(
        *_load_departures_and_history(Extract(spark, folder))
    )


def low_visibility_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of low visibility and the departures they affected."""
    return departures.low_visibility_spells(
        *_load_departures_and_history(Extract(spark, folder))
    )


# Stations


def compact_weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather history with consecutive unchanged versions merged."""
    return weather.format_history_for_export(
        stations.compact_history(Extract(spark, folder).history())
    )


def hourly_weather_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's weather as of every full hour."""
    return stations.hourly_snapshots(Extract(spark, folder).history())


def daily_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a time-weighted daily weather summary for each station."""
    return stations.daily_summary(Extract(spark, folder).history())


def weather_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find station outages, during which a stale reading stays effective in the history."""
    return stations.reporting_gaps(Extract(spark, folder).staged_weather())


def nearest_weather_station(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest reporting station within 100 km of each airfield."""
    extract = Extract(spark, folder)
    return stations.nearest_stations(
        extract.raw(RAW_AIRPORTS), extract.raw(RAW_WEATHER)
    )


# On-time performance


def airport_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily traffic, cancellations and delays per airport and store the mart."""
    extract = Extract(spark, folder)
    daily_metrics = performance.airport_daily_performance(extract.staged_flights())
    return store_mart(
        extract.new_warehouse(), "airport_daily_performance", daily_metrics
    )


def carrier_monthly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank carriers by on-time arrivals for each month."""
    return performance.carrier_monthly_ranking(Extract(spark, folder).staged_flights())


def delay_cause_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up delay minutes in the completed flights fact table by cause, with subtotals."""
    return performance.delay_cause_rollup(Extract(spark, folder).completed_flights())


def cancellation_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize monthly cancellation rates and reasons from both flight fact tables."""
    extract = Extract(spark, folder)
    return performance.cancellation_reason_summary(
        extract.completed_flights(), extract.cancelled_flights()
    )


def route_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact arrival delay percentiles for each route."""
    return performance.route_delay_percentiles(Extract(spark, folder).staged_flights())


def worst_departure_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten longest departure delays per airport and month."""
    return performance.worst_departure_delays(Extract(spark, folder).staged_flights())


def peak_departure_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and day."""
    return performance.peak_departure_hours(Extract(spark, folder).staged_flights())


def taxi_out_times(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve departure and take-off times to their actual dates and compute taxi-out minutes."""
    return performance.taxi_out_times(Extract(spark, folder).staged_flights())


# Aircraft and route network


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence each aircraft's legs and compute the ground time between them."""
    return rotations.build_rotations(_load_flown_legs(spark, folder))


def knock_on_delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace how a departure delay propagates through an aircraft's subsequent legs."""
    return rotations.knock_on_chains(aircraft_rotations(spark, folder))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest arrival at each airport from each home airport, per day."""
    return network.earliest_arrivals(_load_flown_legs(spark, folder))


def route_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum legs and miles from each home airport to every reachable airport."""
    return network.route_reachability(Extract(spark, folder).staged_flights())


def airport_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's centrality in the network of flown routes."""
    return network.network_rank(Extract(spark, folder).staged_flights())


def airport_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group airport records by shared codes."""
    return network.identity_groups(Extract(spark, folder).raw(RAW_AIRPORTS))


# Approximate aggregates


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate departure delay quantiles per airport and month."""
    return summaries.delay_quantiles(Extract(spark, folder).staged_flights())


def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct aircraft per airport."""
    extract = Extract(spark, folder)
    sketches = summaries.aircraft_sketches(extract.raw(RAW_FLIGHTS))
    stored_sketches = store_mart(extract.new_warehouse(), "aircraft_sketches", sketches)
    return summaries.distinct_aircraft(stored_sketches)


def approx_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent routes in the raw flights, with estimated counts."""
    return summaries.busiest_routes(Extract(spark, folder).raw(RAW_FLIGHTS))


def profile_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null and approximate distinct counts for each raw flight column by load month."""
    return summaries.profile_loads(Extract(spark, folder).raw(RAW_FLIGHTS))


def flights_with_weather(extract: Extract) -> DataFrame:
    """Compute the rows of ``dm.departure_weather`` without storing the mart."""
    return departures.departure_weather(*_load_departures_and_history(extract))


def _load_departures_and_history(extract: Extract) -> list[DataFrame]:
    """Materialize departures and weather history, since temporal joins read both repeatedly."""
    station_departures = departures.join_departures_to_stations(
        extract.staged_flights(), extract.dictionary()
    )
    materialize = extract.scratch.materialize

    def materialize_history() -> DataFrame:
        history = weather.build_weather_history(
            materialize(extract.staged_weather())
        ).accepted
        return materialize(history.select(*departures.HISTORY_COLUMNS))

    return run_concurrently(
        extract.spark, lambda: materialize(station_departures), materialize_history
    )


def _load_flown_legs(spark: SparkSession, folder: str) -> DataFrame:
    return rotations.get_flown_legs(Extract(spark, folder).raw(RAW_FLIGHTS))
