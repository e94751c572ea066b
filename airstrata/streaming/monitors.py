"""Structured Streaming jobs that maintain the live data marts in the ``dm`` layer.

Each micro-batch is aggregated and then merged into the target table. Events are deduplicated first
wherever duplicates would inflate a count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from airstrata import tables
from airstrata.functions.keys import content_uuid, nulls_last_sort_key
from airstrata.functions.timestamps import HOUR, floor_time, shift, wall_clock_literal
from airstrata.marts import measures
from airstrata.marts.departures import LOW_VISIBILITY_KM
from airstrata.operators.joins import lookup_join
from airstrata.operators.projection import union_all
from airstrata.operators.timeline import Timeline, count_active_days_between
from airstrata.plans import flights, weather
from airstrata.plans.airports import map_airports_to_stations
from airstrata.session import run_concurrently
from airstrata.settings import REPORTING_PERIOD, Period
from airstrata.sources.scratch import Scratch
from airstrata.streaming import sink
from airstrata.warehouse import Load, Table, Warehouse

ORIGIN_COLUMN = "origin_airport_dk"
STORM_METRES_PER_SECOND = 12
WAVE_GAP_MINUTES = 120

CURRENT_READINGS = Table("dm.current_readings", tables.STAGED_WEATHER.columns)
HOURLY_DEPARTURES = Table(
    "dm.hourly_departures",
    {
        ORIGIN_COLUMN: "string",
        "hour_start": "timestamp_ntz",
        "flights": "bigint",
        "cancelled": "bigint",
        "delayed": "bigint",
        "delay_minutes": "bigint",
    },
    partitioned_by_month_of="hour_start",
)
CANCELLATION_WAVES = Table(
    "dm.cancellation_waves",
    {
        ORIGIN_COLUMN: "string",
        "wave_start": "timestamp_ntz",
        "wave_end": "timestamp_ntz",
        "cancelled": "bigint",
        "weather_cancelled": "bigint",
    },
    partitioned_by_month_of="wave_start",
)
_BAD_WEATHER_COLUMNS = {
    "bad_readings": "bigint",
    "min_visibility": "decimal(4,1)",
    "max_wind_speed": "int",
}
CANCELLED_HOURS = Table(
    "dm.cancelled_hours",
    {
        ORIGIN_COLUMN: "string",
        "hour_start": "timestamp_ntz",
        "station": "string",
        "cancelled": "bigint",
    },
    partitioned_by_month_of="hour_start",
)
BAD_WEATHER_HOURS = Table(
    "dm.bad_weather_hours",
    {"station": "string", "hour_start": "timestamp_ntz", **_BAD_WEATHER_COLUMNS},
    partitioned_by_month_of="hour_start",
)
WEATHER_DISRUPTIONS = Table(
    "dm.weather_disruptions",
    {**CANCELLED_HOURS.columns, **_BAD_WEATHER_COLUMNS},
    partitioned_by_month_of="hour_start",
)


def start_current_weather(
    warehouse: Warehouse, raw_weather: DataFrame, **trigger: Any
) -> StreamingQuery:
    """Upsert the latest reading per station by event time; see ``current_weather``."""

    def get_latest_readings(df: DataFrame) -> DataFrame:
        value_columns = ["local_time", *tables.WEATHER_MEASURES]
        latest_reading = max_by(
            struct(*value_columns), nulls_last_sort_key(*value_columns)
        )
        return (
            df.groupBy("station")
            .agg(latest_reading.alias("newest"))
            .select("station", "newest.*")
        )

    def upsert_readings(batch_df: DataFrame, load: Load, _: Scratch) -> None:
        warehouse.upsert(CURRENT_READINGS, batch_df, get_latest_readings, load)

    readings_df = weather.validate_staged_readings(
        weather.validate_raw_weather(raw_weather).accepted
    ).accepted
    return sink.start(
        warehouse, CURRENT_READINGS, readings_df, upsert_readings, **trigger
    )


def current_weather(warehouse: Warehouse) -> DataFrame:
    """Return the latest reading per station, with measures cast to the history table's types."""
    return warehouse.read_or_empty(CURRENT_READINGS).select(
        col("station").alias("airport_rk"),
        col("local_time").alias("effective_from_dttm"),
        *weather.cast_history_measures(),
    )


def start_hourly_departures(
    warehouse: Warehouse,
    raw_flights: DataFrame,
    period: Period = REPORTING_PERIOD,
    **trigger: Any,
) -> StreamingQuery:
    """Maintain counts per airport and scheduled hour. Late rows update their event-time hour."""

    def upsert_counts(departures_df: DataFrame, load: Load, _: Scratch) -> None:
        counts_df = departures_df.groupBy(ORIGIN_COLUMN, _hour_start()).agg(
            measures.flights(),
            measures.cancelled_count(),
            measures.delayed(),
            measures.total_delay_minutes(),
        )
        merge_counts = partial(_sum_counts, keys=[ORIGIN_COLUMN, "hour_start"])
        warehouse.upsert(HOURLY_DEPARTURES, counts_df, merge_counts, load)

    events_df = _departure_events(raw_flights, period)
    apply_batch = sink.with_deduplication(warehouse, HOURLY_DEPARTURES, upsert_counts)
    return sink.start(warehouse, HOURLY_DEPARTURES, events_df, apply_batch, **trigger)


def start_cancellation_waves(
    warehouse: Warehouse,
    raw_flights: DataFrame,
    period: Period = REPORTING_PERIOD,
    **trigger: Any,
) -> StreamingQuery:
    """Sessionize each airport's cancellations into waves. A late event can merge two waves."""
    events_df = _departure_events(raw_flights, period).filter("cancelled_flag")
    apply_batch = sink.with_deduplication(
        warehouse, CANCELLATION_WAVES, partial(_upsert_waves, warehouse)
    )
    return sink.start(warehouse, CANCELLATION_WAVES, events_df, apply_batch, **trigger)


def _upsert_waves(
    warehouse: Warehouse, cancelled: DataFrame, load: Load, scratch: Scratch
) -> None:
    """Merge new cancellations with waves near their dates, overwriting only the affected months."""
    table = CANCELLATION_WAVES
    event_time = col("time")
    min_time, max_time = cancelled.agg(
        F.min(event_time).cast("string"), F.max(event_time).cast("string")
    ).first()
    if min_time is None:
        return
    # Literal bounds enable predicate pushdown, so the scan can skip files by min/max statistics.
    in_range_df = warehouse.read_or_empty(table).filter(
        (
            col("wave_end")
            >= shift(wall_clock_literal(min_time), -WAVE_GAP_MINUTES, "MINUTE")
        )
        & (
            col("wave_start")
            <= shift(wall_clock_literal(max_time), WAVE_GAP_MINUTES, "MINUTE")
        )
    )
    overlapping_day_count = count_active_days_between(
        shift(col("wave_start"), -WAVE_GAP_MINUTES, "MINUTE"),
        shift(col("wave_end"), WAVE_GAP_MINUTES, "MINUTE"),
    )
    affected_days_df = Timeline([ORIGIN_COLUMN], "time").touched_days(cancelled)
    candidates_df = lookup_join(
        in_range_df, affected_days_df, [ORIGIN_COLUMN], "inner"
    ).filter(overlapping_day_count > 0)
    candidates_df = scratch.materialize(candidates_df.drop("days"))
    new_waves_df = cancelled.groupBy(
        ORIGIN_COLUMN, event_time.alias("wave_start"), event_time.alias("wave_end")
    ).agg(measures.cancelled_count(), measures.weather_cancelled_count())
    waves_df = candidates_df.unionByName(new_waves_df)
    # Merge within each day first, so the per-airport window sees at most twelve waves per day.
    merged_df = _merge_overlapping_waves(
        _merge_overlapping_waves(waves_df, col("wave_start").cast("date")), lit(None)
    )
    months = table.months_of(waves_df)
    existing_df = warehouse.read_or_empty(table, months)
    unchanged_df = existing_df.join(
        candidates_df, [ORIGIN_COLUMN, "wave_start"], "left_anti"
    )
    warehouse.replace_months(table, unchanged_df.unionByName(merged_df), months, load)


def _merge_overlapping_waves(waves_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge waves that overlap or are at most ``WAVE_GAP_MINUTES`` apart, per airport and group."""
    window = Window.partitionBy(ORIGIN_COLUMN, "group").orderBy(
        "wave_start", "wave_end"
    )
    previous_max_end = F.max("wave_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("wave_start") <= shift(
        previous_max_end, WAVE_GAP_MINUTES, "MINUTE"
    )
    return (
        waves_df.withColumn("group", group_key)
        .withColumn("opens_wave", ~is_within_gap.eqNullSafe(True))
        .withColumn("wave_no", count_if("opens_wave").over(window))
        .groupBy(ORIGIN_COLUMN, "group", "wave_no")
        .agg(
            F.min("wave_start").alias("wave_start"),
            F.max("wave_end").alias("wave_end"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("weather_cancelled").alias("weather_cancelled"),
        )
        .drop("group", "wave_no")
    )


def start_weather_disruptions(
    warehouse: Warehouse,
    raw_flights: DataFrame,
    raw_weather: DataFrame,
    dictionary: DataFrame,
    period: Period = REPORTING_PERIOD,
    **trigger: Any,
) -> StreamingQuery:
    """Track the hours in which an airport has both cancellations and bad weather.

    Either input can arrive arbitrarily late, so a stream-stream join would need unbounded state and
    row-level matching. Instead, each input is aggregated into an hourly table, and those are joined.
    """
    stations_df = map_airports_to_stations(dictionary)

    def upsert_cancellations(batch_df: DataFrame, load: Load) -> None:
        hourly_groups = batch_df.filter("cancelled_flag").groupBy(
            ORIGIN_COLUMN, _hour_start()
        )
        counts_df = lookup_join(
            hourly_groups.agg(measures.cancelled_count()),
            stations_df,
            [ORIGIN_COLUMN],
            "inner",
        )
        merge_counts = partial(
            _sum_counts, keys=[ORIGIN_COLUMN, "hour_start", "station"]
        )
        warehouse.upsert(CANCELLED_HOURS, counts_df, merge_counts, load)

    def upsert_bad_weather(batch_df: DataFrame, load: Load) -> None:
        readings_df = batch_df.dropna(subset=["station"]).select(
            "station", _hour_start(), lit(1), "horiz_vision", "wind_speed"
        )
        warehouse.upsert(
            BAD_WEATHER_HOURS,
            BAD_WEATHER_HOURS.by_position(readings_df),
            _aggregate_bad_weather,
            load,
        )

    def update_disruptions(batch_df: DataFrame, load: Load, _: Scratch) -> None:
        months, *_ = run_concurrently(
            warehouse.spark,
            lambda: WEATHER_DISRUPTIONS.months_of(batch_df.select(_hour_start())),
            lambda: upsert_cancellations(batch_df, load),
            lambda: upsert_bad_weather(batch_df, load),
        )
        hourly_dfs = (
            warehouse.read(table, months)
            for table in (CANCELLED_HOURS, BAD_WEATHER_HOURS)
        )
        disruptions_df = lookup_join(*hourly_dfs, ["station", "hour_start"], "inner")
        warehouse.replace_months(WEATHER_DISRUPTIONS, disruptions_df, months, load)

    cancelled_df = _departure_events(raw_flights, period).filter("cancelled_flag")
    events_df = union_all([cancelled_df, _bad_weather_events(raw_weather)])
    apply_batch = sink.with_deduplication(
        warehouse, WEATHER_DISRUPTIONS, update_disruptions
    )
    return sink.start(warehouse, WEATHER_DISRUPTIONS, events_df, apply_batch, **trigger)


def _departure_events(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return valid flights that have an origin, with scheduled departure as the event ``time``."""
    valid_df = flights.validate_flights(raw_df, period).accepted
    return (
        flights.round_fractional_columns(flights.with_flight_id(valid_df))
        .select(
            col("flight_id").alias("event_id"),
            flights.scheduled_departure().alias("time"),
            ORIGIN_COLUMN,
            "cancelled_flag",
            "cancellation_code",
            "dep_delay_min",
        )
        .dropna(subset=[ORIGIN_COLUMN, "time"])
    )


def _bad_weather_events(raw_df: DataFrame) -> DataFrame:
    """Return valid fog or storm readings that have a non-null event ``time``."""
    is_foggy = col("horiz_vision") < LOW_VISIBILITY_KM
    is_stormy = col("wind_speed") >= STORM_METRES_PER_SECOND
    readings_df = weather.validate_raw_weather(raw_df).accepted.dropna(
        subset=["local_time"]
    )
    return readings_df.filter(is_foggy | is_stormy).select(
        content_uuid(*map(col, weather.READING_COLUMNS)).alias("event_id"),
        col("local_time").alias("time"),
        "station",
        "horiz_vision",
        "wind_speed",
    )


def _aggregate_bad_weather(hours: DataFrame) -> DataFrame:
    return hours.groupBy("station", "hour_start").agg(
        F.sum("bad_readings").alias("bad_readings"),
        F.min("min_visibility").alias("min_visibility"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )


def _hour_start() -> Column:
    return floor_time(col("time"), HOUR).alias("hour_start")


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    measure_columns = [name for name in counts.columns if name not in keys]
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )
