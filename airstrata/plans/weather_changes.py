"""Incrementally merge readings into the weather history and retract earlier loads.

Both operations produce the same history as a full refresh. Only versions around the days with
inserted or deleted readings for a station are recomputed, and only month partitions with a changed
version are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    every,
    explode,
    isnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from airstrata import tables
from airstrata.functions.keys import row_hash
from airstrata.functions.timestamps import shift, wall_clock_literal
from airstrata.operators.history import OPEN_END_DATE, is_open, next_version_start
from airstrata.operators.joins import lookup_join, null_safe_filter_join
from airstrata.operators.projection import union_all
from airstrata.operators.timeline import count_active_days_between
from airstrata.plans import weather
from airstrata.plans.quarantine import (
    append_to_quarantine,
    append_missing_to_quarantine,
    quarantine_name,
    quarantine_table,
)
from airstrata.plans.weather import READING_COLUMNS
from airstrata.session import run_concurrently
from airstrata.sources.scratch import Scratch
from airstrata.tables import RAW_WEATHER, STAGED_WEATHER, WEATHER_HISTORY
from airstrata.warehouse import LOAD_TIME, Load, Warehouse

OLD_END_COLUMN = "old_effective_to_dttm"
OLD_VERSION_COLUMNS = ("old_hash_key", OLD_END_COLUMN)
READING_KEY = ("station", "local_time")


def merge_readings(
    warehouse: Warehouse, raw: DataFrame, load: Load, scratch: Scratch
) -> DataFrame:
    """Merge new and late raw readings into ``dds.h2_weather``, in one commit.

    Returns the changed versions, readable for as long as ``scratch`` is. A shortened one has its
    former key and end in ``old_hash_key`` and ``old_effective_to_dttm``.
    """
    staged_df, staging_rejects_df = weather.stage_weather(raw)
    readings_df, history_rejects_df = weather.validate_staged_readings(
        scratch.materialize(staged_df)
    )

    def compute_changes() -> DataFrame:
        affected_df, boundaries_df = get_affected_versions_and_boundaries(
            warehouse, readings_df, scratch
        )
        merged_df = _merge_by_reading(affected_df, readings_df)
        return scratch.materialize(_find_changed_versions(merged_df, boundaries_df))

    changes_df, *_ = run_concurrently(
        warehouse.spark,
        compute_changes,
        lambda: append_to_quarantine(
            warehouse, STAGED_WEATHER, staging_rejects_df, load
        ),
        lambda: append_missing_to_quarantine(
            warehouse, WEATHER_HISTORY, history_rejects_df
        ),
    )
    _replace_versions(
        warehouse, outdated=changes_df, current=changes_df, load=load, scratch=scratch
    )
    return changes_df


def retract_loads(
    warehouse: Warehouse, start: datetime, end: datetime, scratch: Scratch
) -> DataFrame:
    """Delete rows with a load time in ``[start, end)`` from all weather tables.

    A reading is kept if ``ods.weather`` also has it from a load outside that range. Returns the
    changed versions like ``merge_readings``, plus the deleted versions with a null end time. The
    raw table is committed last, so a retry after an interruption finds the same readings to delete.
    """
    raw_df = warehouse.read(RAW_WEATHER)
    is_retracted = (col(LOAD_TIME) >= start) & (col(LOAD_TIME) < end)
    grouped_readings = weather.validate_raw_weather(
        raw_df, keep=[LOAD_TIME]
    ).accepted.groupBy(*READING_COLUMNS)
    retracted_df = grouped_readings.agg(every(is_retracted).alias("is_gone")).filter(
        "is_gone"
    )
    retracted_df = scratch.materialize(retracted_df)

    def exclude_retracted(readings_df: DataFrame) -> DataFrame:
        return null_safe_filter_join(
            readings_df, retracted_df, READING_COLUMNS, "left_anti"
        )

    valid_retracted_df = weather.validate_staged_readings(retracted_df).accepted
    affected_df, boundaries_df = get_affected_versions_and_boundaries(
        warehouse, valid_retracted_df, scratch
    )
    flagged_df = scratch.materialize(
        _merge_by_reading(affected_df, valid_retracted_df).dropna(
            subset=[OLD_END_COLUMN]
        )
    )
    extended_df = scratch.materialize(
        _find_changed_versions(flagged_df.filter(isnull("is_gone")), boundaries_df)
    )
    deleted_df = flagged_df.filter("is_gone").select(
        col("station").alias("airport_rk"),
        col("local_time").alias("effective_from_dttm"),
        lit(False).alias("is_current_flg"),
        *weather.cast_history_measures(),
        _old_hash_key(map(col, READING_COLUMNS)),
        OLD_END_COLUMN,
    )
    changes_df = union_all([extended_df, deleted_df])
    _replace_versions(
        warehouse,
        outdated=changes_df,
        current=extended_df,
        load=Load(),
        scratch=scratch,
    )

    history_rejects_df = exclude_retracted(
        warehouse.read(quarantine_name(WEATHER_HISTORY))
    )
    staging_rejects_df = warehouse.read(quarantine_name(STAGED_WEATHER)).filter(
        ~is_retracted
    )
    staged_months = STAGED_WEATHER.months_of(retracted_df)
    staged_df = exclude_retracted(warehouse.read(STAGED_WEATHER, staged_months))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            quarantine_table(WEATHER_HISTORY, history_rejects_df), history_rejects_df
        ),
        lambda: warehouse.replace(
            quarantine_table(STAGED_WEATHER, staging_rejects_df), staging_rejects_df
        ),
        lambda: warehouse.replace_months(STAGED_WEATHER, staged_df, staged_months),
    )
    load_months = RAW_WEATHER.months_of(raw_df.filter(is_retracted))
    retained_df = warehouse.read(RAW_WEATHER, load_months).filter(~is_retracted)
    warehouse.replace_months(RAW_WEATHER, retained_df, load_months)
    return changes_df


def get_affected_versions_and_boundaries(
    warehouse: Warehouse, readings_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the stored versions that overlap the readings' days, and the surrounding boundaries.

    Versions are returned as readings with ``OLD_END_COLUMN``. A boundary is the start time of an
    unaffected version. A day's predecessor, the version in effect just before it begins, nearly
    always starts in the same or the previous month. Other months are scanned only for stations
    that are new or have a longer gap in their readings.
    """
    start = col("local_time")
    old_end = col(OLD_END_COLUMN)
    upper_bound = when(is_open(old_end), wall_clock_literal("9999-12-31")).otherwise(
        next_version_start(old_end)
    )
    affected_days_df = scratch.materialize(
        weather.READINGS_TIMELINE.touched_days(readings_df)
    )

    def read_versions(stations_df: DataFrame, months: set[str]) -> DataFrame:
        stored_df = _versions_to_readings(
            warehouse.read_or_empty(WEATHER_HISTORY, months)
        )
        return lookup_join(
            stored_df, stations_df.select("station", "days"), ["station"], "inner"
        )

    def filter_overlapping(versions_df: DataFrame) -> DataFrame:
        carryover_day_count = count_active_days_between(
            shift(start, 1, "DAY"), upper_bound
        )
        overlapping_df = versions_df.filter(
            count_active_days_between(start, upper_bound) > 0
        ).withColumn("led_into", carryover_day_count)
        return scratch.materialize(overlapping_df.drop("days"))

    lookup_days = explode(
        concat("days", transform("days", lambda day: add_months(day, -1)))
    )
    candidate_months = set(
        WEATHER_HISTORY.months_of(
            affected_days_df.select(lookup_days.alias("effective_from_dttm"))
        )
    )
    fallback_months = set(warehouse.months(WEATHER_HISTORY)) - candidate_months
    affected_df = filter_overlapping(read_versions(affected_days_df, candidate_months))
    carryover_counts_df = affected_df.groupBy("station").agg(
        F.sum("led_into").alias("entered")
    )
    is_missing_predecessor = zeroifnull("entered") < size("days")
    fallback_stations_df = scratch.materialize(
        affected_days_df.join(carryover_counts_df, "station", "left").filter(
            is_missing_predecessor
        )
    )
    start_time_dfs = []
    if not fallback_stations_df.isEmpty():
        affected_df = affected_df.unionByName(
            filter_overlapping(read_versions(fallback_stations_df, fallback_months))
        )
        start_time_dfs.append(
            read_versions(fallback_stations_df, candidate_months | fallback_months)
            .groupBy("station")
            .agg(F.min(start))
        )
    has_successor = next_version_start(old_end) != wall_clock_literal(OPEN_END_DATE)
    start_time_dfs.append(
        affected_df.filter(has_successor).select("station", next_version_start(old_end))
    )
    boundaries_df = union_all(df.toDF(*READING_KEY) for df in start_time_dfs)
    return affected_df.drop("led_into"), scratch.materialize(
        boundaries_df.subtract(affected_df.select(*READING_KEY))
    )


def _version_reading_columns() -> list[Column]:
    return [
        col("airport_rk"),
        col("effective_from_dttm"),
        *(
            col(tables.REPORTED_MEASURE_COLUMNS.get(name, name)).cast(staged_type)
            for name, staged_type in tables.WEATHER_MEASURES.items()
        ),
    ]


def _versions_to_readings(versions_df: DataFrame) -> DataFrame:
    """Convert history versions back to readings with their stored end time.

    The hash key is omitted because it is larger than all other values and can be derived from them.
    """
    return versions_df.select(*_version_reading_columns(), "effective_to_dttm").toDF(
        *READING_COLUMNS, OLD_END_COLUMN
    )


def _old_hash_key(reading_columns: Iterable[Column]) -> Column:
    old_end = col(OLD_END_COLUMN)
    return when(old_end.isNotNull(), row_hash(*reading_columns, old_end)).alias(
        "old_hash_key"
    )


def _merge_by_reading(*dfs: DataFrame) -> DataFrame:
    """Union the inputs into one row per reading, taking the maximum of each extra column."""
    combined_df = union_all(dfs)
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined_df.columns
        if name not in READING_COLUMNS
    )
    return combined_df.groupBy(*READING_COLUMNS).agg(*agg_exprs)


def _find_changed_versions(
    readings_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Rebuild versions within the boundaries and return those that are new or whose end changed."""
    bounded_df = union_all(
        [readings_df, boundaries_df.withColumn("is_fence", lit(True))]
    )
    versions_df = weather.to_versions(bounded_df, keep=[OLD_END_COLUMN, "is_fence"])
    is_unchanged = col("effective_to_dttm").eqNullSafe(col(OLD_END_COLUMN))
    changed_df = versions_df.filter(isnull("is_fence") & ~is_unchanged)
    version_columns = changed_df.drop(OLD_END_COLUMN, "is_fence").columns
    return changed_df.select(
        *version_columns, _old_hash_key(_version_reading_columns()), OLD_END_COLUMN
    )


def _replace_versions(
    warehouse: Warehouse,
    outdated: DataFrame,
    current: DataFrame,
    load: Load,
    scratch: Scratch,
) -> None:
    """Replace ``outdated`` versions with ``current`` ones by rewriting their month partitions.

    The months in ``outdated`` must include every month in ``current``.
    """
    months = WEATHER_HISTORY.months_of(outdated)
    old_keys_df = outdated.select(col("old_hash_key").alias("hash_key")).dropna()
    # Materialize so Spark can broadcast the keys if they are small and avoid shuffling the history.
    old_keys_df = scratch.materialize(old_keys_df)
    unchanged_df = warehouse.read_or_empty(WEATHER_HISTORY, months).join(
        old_keys_df, "hash_key", "left_anti"
    )
    changed_df = WEATHER_HISTORY.conform(current.drop(*OLD_VERSION_COLUMNS), load.time)
    warehouse.replace_months(
        WEATHER_HISTORY, unchanged_df.unionByName(changed_df), months, load
    )
