"""Raw readings into ``stg.weather``, and from there into the type-2 history ``dds.h2_weather``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from airstrata import tables
from airstrata.functions.keys import row_hash
from airstrata.functions.parsing import (
    is_parse_failure,
    parse_day_first_timestamp,
    parse_integer,
)
from airstrata.functions.timestamps import format_timestamp_micros
from airstrata.functions.values import any_exceeds_max_length, coerce
from airstrata.operators.history import is_current, with_validity
from airstrata.operators.projection import evaluate_once
from airstrata.operators.timeline import Timeline
from airstrata.plans.quarantine import ValidationResult, refresh_table
from airstrata.warehouse import LOAD_TIME, Load, Warehouse

# Raw fields, mapped to the staging table's columns by position.
RAW_FIELDS = (
    "station",
    "local_time",
    "t",
    "p0",
    "p",
    "u",
    "dd",
    "ff",
    "ff10",
    "ww",
    "c",
    "vv",
)
READING_COLUMNS = tuple(tables.STAGED_WEATHER.columns)
READINGS_TIMELINE = Timeline(["station"], "local_time")


def validate_raw_weather(
    raw_df: DataFrame, keep: Sequence[str] = ()
) -> ValidationResult:
    """Split raw readings (batch or streaming) by whether their timestamp can be parsed.

    Accepted rows have the staging columns plus the raw columns in ``keep``. Duplicates are kept.
    """
    parsed_df = evaluate_once(
        raw_df, {"parsed_time": parse_day_first_timestamp(col("local_time"))}
    )
    has_invalid_time = col("local_time").isNotNull() & col("parsed_time").isNull()
    valid_df = parsed_df.where(~has_invalid_time).withColumn(
        "local_time", col("parsed_time")
    )
    return ValidationResult(
        valid_df.select(*RAW_FIELDS, *keep).toDF(*READING_COLUMNS, *keep),
        parsed_df.where(has_invalid_time).select(
            lit("bad_time").alias("reason"), *raw_df.columns
        ),
    )


def stage_weather(raw_df: DataFrame) -> ValidationResult:
    """Validate and deduplicate raw readings, keeping distinct readings that share a timestamp."""
    valid_df, rejected_df = validate_raw_weather(raw_df)
    return ValidationResult(valid_df.distinct(), rejected_df)


def validate_staged_readings(staged_df: DataFrame) -> ValidationResult:
    """Split staged readings by whether they satisfy the history table's constraints."""
    gust = col("wind_speed_10_m")
    rejection_reason = (
        when(col("local_time").isNull(), "no_time")
        .when(any_exceeds_max_length(tables.WEATHER_HISTORY.max_lengths), "too_long")
        .when(is_parse_failure(gust, parse_integer(gust)), "bad_gust")
    )
    return ValidationResult(
        staged_df.where(rejection_reason.isNull()),
        staged_df.where(rejection_reason.isNotNull()).select(
            rejection_reason.alias("reason"), "*"
        ),
    )


def cast_history_measures() -> list[Column]:
    """Return the ten staged measures cast to the history table's data types."""
    cast_exprs = {
        name: coerce(col(name), staged_type, tables.HISTORY_MEASURES[name])
        for name, staged_type in tables.WEATHER_MEASURES.items()
    }
    cast_exprs["wind_speed_10_m"] = parse_integer(col("wind_speed_10_m"))
    return [expr.alias(name) for name, expr in cast_exprs.items()]


def to_versions(readings_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert distinct, validated readings to versions, each valid until the station's next one.

    The hash key covers the reading and both bounds of its validity interval. It excludes the load
    time so that keys are stable across runs.
    """
    valid_to = col("effective_to_dttm")
    intervals_df = with_validity(
        readings_df,
        READINGS_TIMELINE,
        list(tables.WEATHER_MEASURES),
        "effective_to_dttm",
    )
    return intervals_df.select(
        row_hash(*map(col, READING_COLUMNS), valid_to).alias("hash_key"),
        col("station").alias("airport_rk"),
        *cast_history_measures(),
        col("local_time").alias("effective_from_dttm"),
        valid_to,
        is_current(valid_to).alias("is_current_flg"),
        lit(False).alias("is_deleted_flg"),
        *(
            col(measure).alias(alias)
            for measure, alias in tables.REPORTED_MEASURE_COLUMNS.items()
        ),
        *keep,
    )


def build_weather_history(staged_df: DataFrame) -> ValidationResult:
    """Build the history from staged readings. Materialize the input, as it is scanned twice."""
    valid_df, rejected_df = validate_staged_readings(staged_df)
    return ValidationResult(to_versions(valid_df), rejected_df)


def filter_effective_versions(history_df: DataFrame) -> DataFrame:
    """Return versions with a non-empty validity interval: one per station and start time."""
    return history_df.where(col("effective_to_dttm") >= col("effective_from_dttm"))


def format_history_for_export(history_df: DataFrame) -> DataFrame:
    """Drop internal columns and format ``effective_to_dttm`` as a string.

    The open-end sentinel is outside the timestamp range of pandas and some databases.
    """
    return history_df.drop(
        LOAD_TIME, *tables.REPORTED_MEASURE_COLUMNS.values()
    ).withColumn("effective_to_dttm", format_timestamp_micros(col("effective_to_dttm")))


def refresh_staged_weather(
    warehouse: Warehouse, strict: bool = False, load: Load | None = None
) -> None:
    """Fully refresh ``stg.weather`` and its quarantine table from ``ods.weather``."""
    result = stage_weather(warehouse.read(tables.RAW_WEATHER))
    refresh_table(warehouse, tables.STAGED_WEATHER, result, strict, load)


def refresh_history(
    warehouse: Warehouse, strict: bool = False, load: Load | None = None
) -> None:
    """Replace ``dds.h2_weather`` and its quarantine from ``stg.weather``."""
    result = build_weather_history(warehouse.read(tables.STAGED_WEATHER))
    refresh_table(warehouse, tables.WEATHER_HISTORY, result, strict, load)
