"""Weather station marts: resampled time series, daily summaries, outages and coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from airstrata import tables
from airstrata.functions.timestamps import (
    HOUR,
    ceil_time,
    seconds_between,
    shift,
    wall_clock_literal,
)
from airstrata.operators.history import next_version_start
from airstrata.operators.joins import lookup_join
from airstrata.operators.ranking import exact_percentiles
from airstrata.operators.spatial import with_nearest_site
from airstrata.operators.timeline import Timeline
from airstrata.plans.weather import READINGS_TIMELINE, filter_effective_versions
from airstrata.settings import REPORTING_PERIOD, Period
from airstrata.sources.scratch import materialize

START = "effective_from_dttm"
END = "effective_to_dttm"


def compact_history(history: DataFrame) -> DataFrame:
    """Merge consecutive history versions that have identical measure values."""
    versions = filter_effective_versions(history).select(
        "airport_rk",
        START,
        END,
        "is_current_flg",
        struct(*tables.HISTORY_MEASURES).alias("values"),
    )
    runs = Timeline(["airport_rk"], START).merge_runs(
        versions, lambda earlier, later: earlier["values"] == later["values"]
    )
    return runs.select(
        "airport_rk",
        f"first.{START}",
        f"last.{END}",
        "last.is_current_flg",
        col("length").alias("merged_versions"),
        "first.values.*",
    )


def hourly_snapshots(
    history: DataFrame, period: Period = REPORTING_PERIOD, max_age_hours: int = 6
) -> DataFrame:
    """Snapshot the history on the hour, skipping readings older than ``max_age_hours``.

    Each version is exploded into the few hours it covers, which avoids a join or shuffle.
    """
    period_start, period_end = _period_bounds(period)
    first_snapshot = ceil_time(greatest(START, period_start), HOUR)
    cutoff = least(
        END, shift(col(START), max_age_hours, "HOUR"), shift(period_end, -1, "HOUR")
    )
    hour_offsets = sequence(lit(0), floor(seconds_between(col("first"), cutoff) / HOUR))
    snapshot_time = shift(col("first"), col("step"), "HOUR")
    return (
        history.withColumn("first", first_snapshot)
        .filter(col("first") <= cutoff)
        .withColumn("step", explode(hour_offsets))
        .select(
            "airport_rk",
            snapshot_time.alias("snapshot_time"),
            seconds_between(col(START), snapshot_time).alias("age_seconds"),
            "air_temperature",
            "humidity",
            "wind_speed",
            "description_rain",
            "horiz_vision",
        )
    )


def daily_summary(history: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Summarize weather per station and day, weighting readings by effective duration that day."""
    period_start, period_end = _period_bounds(period)
    since = col("since")
    until = col("until")
    temperature = col("air_temperature")
    epoch_days = sequence(
        *(unix_date(ts.cast("date")) for ts in (since, shift(until, -1, "SECOND")))
    )
    day_start = col("weather_date").cast("timestamp_ntz")
    overlap_seconds = seconds_between(
        greatest(since, day_start), least(until, shift(day_start, 1, "DAY"))
    )

    def sum_non_null_seconds(value: Column) -> Column:
        return F.sum(when(value.isNotNull(), col("held")).otherwise(0))

    return (
        history.withColumn("since", greatest(START, period_start))
        .withColumn("until", least(next_version_start(col(END)), period_end))
        .filter(since < until)
        .withColumn("day_number", explode(epoch_days))
        .withColumn("weather_date", date_from_unix_date("day_number"))
        .withColumn("held", overlap_seconds)
        .groupBy("airport_rk", "weather_date")
        .agg(
            F.sum("held").alias("covered_seconds"),
            sum_non_null_seconds(col("description_rain")).alias("phenomenon_seconds"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            try_divide(
                F.sum(temperature * col("held")), sum_non_null_seconds(temperature)
            ).alias("mean_temperature"),
        )
    )


def reporting_gaps(staged: DataFrame, tolerance: int = 3) -> DataFrame:
    """Find gaps longer than ``tolerance`` times the station's median reporting interval."""
    reading_times = staged.select("station", "local_time").dropna().distinct()
    start = col("local_time")
    end = col("next.local_time")
    intervals = materialize(
        READINGS_TIMELINE.with_neighbours(reading_times, ["local_time"])
        .filter(end.isNotNull())
        .select(
            "station",
            start.alias("gap_start"),
            end.alias("gap_end"),
            seconds_between(start, end).alias("gap_seconds"),
        )
    )
    median_intervals = exact_percentiles(
        intervals, ["station"], "gap_seconds", {"usual_seconds": 50}
    )
    return lookup_join(
        intervals, median_intervals.drop("size"), ["station"], "inner"
    ).filter(col("gap_seconds") > tolerance * col("usual_seconds"))


def nearest_stations(
    raw_airports: DataFrame, readings: DataFrame, reach_km: float = 100
) -> DataFrame:
    """Find each airfield's nearest reporting station within ``reach_km``, as a weather proxy."""
    column_mapping = {
        "latitude_deg": "latitude",
        "longitude_deg": "longitude",
        "icao_code": "site",
    }
    geolocated_airports = raw_airports.withColumnsRenamed(column_mapping).filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    reporting_stations = readings.select(col("station").alias("site")).distinct()
    station_sites = lookup_join(
        geolocated_airports, reporting_stations, ["site"], "left_semi"
    )
    airfields = (
        geolocated_airports.select("ident", "latitude", "longitude").dropna().distinct()
    )
    return with_nearest_site(airfields, station_sites, reach_km).toDF(
        "ident", "latitude_deg", "longitude_deg", "station", "distance_km"
    )


def _period_bounds(period: Period) -> tuple[Column, Column]:
    """Return the period's inclusive start and exclusive end as midnight timestamps."""
    end_date = period.last + timedelta(days=1)
    return wall_clock_literal(period.first.isoformat()), wall_clock_literal(
        end_date.isoformat()
    )
