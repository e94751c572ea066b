"""Departures enriched with the weather at their origin airport."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    split,
    sqrt,
    transform,
    translate,
    trim,
    try_divide,
    var_pop,
    when,
)

from airstrata.functions.timestamps import HOUR, MINUTE, ceil_time
from airstrata.marts import measures
from airstrata.operators.history import is_open, next_version_start
from airstrata.operators.joins import lookup_join
from airstrata.operators.projection import union_all
from airstrata.operators.timeline import Timeline
from airstrata.plans.airports import map_airports_to_stations
from airstrata.plans.flights import scheduled_departure
from airstrata.plans.weather import filter_effective_versions
from airstrata.sources.scratch import materialize

LOW_VISIBILITY_KM = 2
GOOD_VISIBILITY_KM = 8
STRONG_WIND_METRES_PER_SECOND = 10
NO_PHENOMENON = "no rain"

DEPARTURE_WEATHER_COLUMNS = (
    "air_temperature",
    "humidity",
    "wind_speed",
    "description_rain",
    "horiz_vision",
)
HISTORY_COLUMNS = (
    "airport_rk",
    "effective_from_dttm",
    "effective_to_dttm",
    *DEPARTURE_WEATHER_COLUMNS,
)
NUMERIC_WEATHER_COLUMNS = ("air_temperature", "humidity", "wind_speed", "horiz_vision")
STATION_DEPARTURE_TIMELINE = Timeline(["station"], "scheduled_dep")


def join_departures_to_stations(staged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return every staged flight with its ``scheduled_dep`` and origin weather ``station``."""
    return lookup_join(
        staged, map_airports_to_stations(dictionary), ["origin_airport_dk"]
    ).select(
        "carrier_code",
        "carrier_flight_num",
        "flight_date",
        scheduled_departure().alias("scheduled_dep"),
        "origin_airport_dk",
        "dest_airport_dk",
        "distance_miles",
        "cancelled_flag",
        "cancellation_code",
        "dep_delay_min",
        "arr_delay_min",
        "station",
    )


def departure_weather(departures: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join departures to their station's weather, with no limit on the reading's age."""
    readings = filter_effective_versions(history).select(
        col("airport_rk").alias("station"),
        col("effective_from_dttm").alias("scheduled_dep"),
        "effective_from_dttm",
        *DEPARTURE_WEATHER_COLUMNS,
    )
    return STATION_DEPARTURE_TIMELINE.as_of_join(departures, readings)


def delay_by_weather(with_weather: DataFrame) -> DataFrame:
    """Aggregate delays and cancellations by airport, visibility band and wind band."""
    visibility = col("horiz_vision")
    wind_speed = col("wind_speed")
    visibility_band = (
        when(visibility.isNull(), "unknown")
        .when(visibility < LOW_VISIBILITY_KM, "low")
        .when(visibility < GOOD_VISIBILITY_KM, "reduced")
        .otherwise("good")
    )
    wind_band = (
        when(wind_speed.isNull(), "unknown")
        .when(wind_speed < STRONG_WIND_METRES_PER_SECOND, "light")
        .otherwise("strong")
    )
    bands = [visibility_band.alias("visibility_band"), wind_band.alias("wind_band")]
    return (
        with_weather.dropna(subset=["origin_airport_dk"])
        .groupBy("origin_airport_dk", *bands)
        .agg(
            measures.flights(),
            measures.cancelled_count(),
            measures.delayed(),
            measures.mean_dep_delay(),
        )
    )


def parse_phenomena(description: Column) -> Column:
    """Parse a semicolon-separated list into distinct phenomena, lowercasing ASCII letters."""
    lowercased = translate(description, string.ascii_uppercase, string.ascii_lowercase)
    tokens = transform(split(lowercased, ";"), lambda token: trim(token))
    phenomena = array_distinct(array_remove(tokens, ""))
    return when(description.rlike("[^; ]"), phenomena).otherwise(
        array(lit(NO_PHENOMENON))
    )


def cancellations_by_weather(with_weather: DataFrame) -> DataFrame:
    """Compute the cancellation rate and weather cancellation count per station and phenomenon."""
    count_cols = ["flights", "cancelled", "weather_cancelled"]
    return (
        with_weather.dropna(subset=["effective_from_dttm"])
        .groupBy("station", "description_rain")
        .agg(
            measures.flights(),
            measures.cancelled_count(),
            measures.weather_cancelled_count(),
        )
        .withColumn("phenomenon", explode(parse_phenomena(col("description_rain"))))
        .groupBy("station", "phenomenon")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("cancellation_rate", col("cancelled") / col("flights"))
    )


def weather_delay_correlation(with_weather: DataFrame) -> DataFrame:
    """Compute departure delay correlation and regression slope per station and weather measure."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = covar_pop("value", "delay")
    correlation = try_divide(covariance, sqrt(var_pop("value") * var_pop("delay")))
    slope = try_divide(covariance, var_pop("value"))
    return (
        with_weather.withColumn("delay", measures.flown_delay())
        .unpivot(
            ["station", "delay"], list(NUMERIC_WEATHER_COLUMNS), "measure", "value"
        )
        .dropna()
        .groupBy("station", "measure")
        .agg(
            count("*").alias("pairs"),
            when(has_variance("value") & has_variance("delay"), correlation).alias(
                "correlation"
            ),
            when(has_variance("value"), slope).alias("slope"),
        )
    )


def weather_before_departure(
    departures: DataFrame, history: DataFrame, hours: int = 3
) -> DataFrame:
    """Aggregate each station's readings over the ``hours`` up to each scheduled departure time.

    Departures fall on whole minutes, so readings can be rounded up to the minute and
    pre-aggregated. A sliding window over those minutes avoids a range join of flights to readings.
    """
    readings = filter_effective_versions(history).select(
        col("airport_rk").alias("station"),
        ceil_time(col("effective_from_dttm"), MINUTE).alias("scheduled_dep"),
        lit(True).alias("is_reading"),
        "horiz_vision",
        "wind_speed",
        "air_temperature",
    )
    per_minute = (
        union_all([readings, departures.select("station", "scheduled_dep").dropna()])
        .groupBy("station", "scheduled_dep")
        .agg(
            count_if(col("is_reading").isNull()).alias("flights"),
            count("is_reading").alias("readings"),
            F.min("horiz_vision").alias("min_visibility"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.sum("air_temperature").alias("degrees"),
            count("air_temperature").alias("temperatures"),
        )
    )
    window_aggs = {
        name: F.sum(name) for name in ("readings", "degrees", "temperatures")
    }
    window_aggs["min_visibility"] = F.min("min_visibility")
    window_aggs["max_wind_speed"] = F.max("max_wind_speed")
    return (
        STATION_DEPARTURE_TIMELINE.sliding(
            per_minute, window_aggs, before=hours * HOUR - 1
        )
        .filter(col("flights") > 0)
        .withColumn("mean_temperature", try_divide("degrees", "temperatures"))
        .drop("degrees", "temperatures")
    )


def low_visibility_spells(departures: DataFrame, history: DataFrame) -> DataFrame:
    """Find each station's contiguous low-visibility intervals and aggregate affected departures."""

    def is_contiguous(earlier: Column, later: Column) -> Column:
        return (
            next_version_start(earlier["effective_to_dttm"])
            == later["effective_from_dttm"]
        )

    low_visibility = filter_effective_versions(history).filter(
        col("horiz_vision") < LOW_VISIBILITY_KM
    )
    runs = Timeline(["airport_rk"], "effective_from_dttm").merge_runs(
        low_visibility.select("airport_rk", "effective_from_dttm", "effective_to_dttm"),
        is_contiguous,
    )
    valid_to = col("last.effective_to_dttm")
    spell_end = when(~is_open(valid_to), next_version_start(valid_to))
    spells = materialize(
        runs.select(
            col("airport_rk").alias("station"),
            col("first.effective_from_dttm").alias("spell_start"),
            spell_end.alias("spell_end"),
            col("length").alias("versions"),
        )
    )

    measure_cols = ["flights", "cancelled", "delay_minutes"]
    per_minute = materialize(
        departures.groupBy("station", "scheduled_dep").agg(
            measures.flights(),
            measures.cancelled_count(),
            measures.total_delay_minutes(),
        )
    )
    totals = (
        STATION_DEPARTURE_TIMELINE.as_of_join(
            per_minute, spells.withColumn("scheduled_dep", col("spell_start"))
        )
        .filter(col("spell_end").isNull() | (col("scheduled_dep") < col("spell_end")))
        .groupBy("station", "spell_start")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    return spells.join(totals, ["station", "spell_start"], "left").fillna(
        0, subset=measure_cols
    )
