"""Instrument fault detection using a baseline for each station and measure.

Baselines are estimated from the readings themselves, using statistics that are robust to outliers:
the typical range, the 90th percentile step size, and how long values tend to stay constant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from airstrata.functions.timestamps import HOUR, seconds_between
from airstrata.operators.joins import lookup_join
from airstrata.operators.ranking import exact_percentiles
from airstrata.operators.timeline import Timeline
from airstrata.sources.scratch import Scratch

# Monitored measures, each with a step size that is normal even at the least variable station.
TYPICAL_STEP_SIZES = {
    "air_temperature": 2.0,
    "pressure_ground": 2.0,
    "pressure_sea": 2.0,
    "humidity": 12.0,
    "wind_speed": 3.0,
    "horiz_vision": 8.0,
}
SPIKE_THRESHOLD_STEPS = 5
MAX_SPIKE_LENGTH = 3
STRETCH_READINGS = 10_000

MIN_STUCK_RUN_LENGTH = 4
STUCK_PROBABILITY_THRESHOLD = 0.01
# Minimum stuck duration, depending on whether the value usually changes between readings.
FAST_CHANGING_STUCK_SECONDS = 4 * HOUR
SLOW_CHANGING_STUCK_SECONDS = 24 * HOUR
# A station is frozen only if the joint probability of all its instruments repeating is below this.
FROZEN_PROBABILITY_THRESHOLD = 0.001

OBSERVATION_KEY = ("station", "local_time")
INSTRUMENT_KEY = ("station", "measure")
READING_COLUMNS = (*INSTRUMENT_KEY, "local_time", "value")
INSTRUMENT_TIMELINE = Timeline(INSTRUMENT_KEY, "local_time")
STATION_TIMELINE = Timeline(["station"], "local_time")


def faulty_readings(staged: DataFrame) -> DataFrame:
    """Return one row per station, time, measure and value flagged as ``spike`` or ``stuck``.

    A spike lies several large steps from the rolling median, or equally far outside the
    instrument's baseline range. The median is robust to up to ``MAX_SPIKE_LENGTH`` consecutive
    spikes. A stuck value repeats the previous one, either in an improbably long run lasting hours
    or while the whole station is frozen. ``severity`` is normalized so that 1 is the threshold.
    """
    scratch = Scratch(staged.sparkSession, "faults")
    measure_columns = [col(name).cast("double") for name in TYPICAL_STEP_SIZES]
    readings = staged.select(*OBSERVATION_KEY, *measure_columns).dropna(
        subset=list(OBSERVATION_KEY)
    )
    readings = scratch.materialize(readings)
    series = _build_series(readings, scratch)
    faults = _detect_spikes(readings, series, scratch).unionByName(
        _detect_stuck_readings(series, scratch)
    )
    return faults.select(
        "station", "local_time", "measure", "value", "fault", "severity"
    )


def _build_series(readings: DataFrame, scratch: Scratch) -> DataFrame:
    """Build each instrument's time series of ``low``, ``high``, ``previous`` and ``rolling_median``.

    Only the few rows near day boundaries are shuffled by instrument, for windows that span days.
    """
    daily_series = scratch.materialize(_build_daily_series(readings))
    boundary_rows = daily_series.filter("is_near_end").drop(
        "previous", "rolling_median"
    )
    recomputed = _with_rolling_median(
        INSTRUMENT_TIMELINE.with_neighbours(
            boundary_rows, ["low", "high", "local_time"]
        )
    )
    columns = [
        *INSTRUMENT_KEY,
        "local_time",
        "low",
        "high",
        "previous",
        "rolling_median",
    ]
    recomputed = scratch.materialize(recomputed.filter("is_at_end").select(columns))
    return daily_series.filter("NOT is_at_end").select(columns).unionByName(recomputed)


def _build_daily_series(readings: DataFrame) -> DataFrame:
    """Build the series per station and day, sorting all measures together before unpivoting.

    ``is_at_end`` flags rows whose median window crosses a day boundary. ``is_near_end`` flags the
    rows needed to compute those medians.
    """

    def build_instrument_struct(name: str) -> Column:
        def get_value_at(offset: int, column: str = f"low_{name}") -> Column:
            function_sql = f"{'lead' if offset > 0 else 'lag'}({column}, {abs(offset)}) IGNORE NULLS"
            window_sql = "PARTITION BY day, station ORDER BY local_time"
            return (
                expr(f"{function_sql} OVER ({window_sql})") if offset else col(column)
            )

        def crosses_day_boundary(radius: int) -> Column:
            return get_value_at(-radius).isNull() | get_value_at(radius).isNull()

        window_values = array(
            *map(get_value_at, range(-MAX_SPIKE_LENGTH, MAX_SPIKE_LENGTH + 1))
        )
        low = get_value_at(0)
        previous_high = get_value_at(-1, f"high_{name}")
        # Only repeated values need the previous timestamp; leave the rest null to save space.
        previous_time = when(low == previous_high, get_value_at(-1, f"time_{name}"))
        return struct(
            low.alias("low"),
            col(f"high_{name}").alias("high"),
            struct(
                get_value_at(-1).alias("low"),
                previous_high.alias("high"),
                previous_time.alias("local_time"),
            ).alias("previous"),
            sort_array(window_values)[MAX_SPIKE_LENGTH].alias("rolling_median"),
            crosses_day_boundary(MAX_SPIKE_LENGTH).alias("is_at_end"),
            crosses_day_boundary(2 * MAX_SPIKE_LENGTH).alias("is_near_end"),
        )

    observations = readings.groupBy(*OBSERVATION_KEY).agg(
        *(F.min(name).alias(f"low_{name}") for name in TYPICAL_STEP_SIZES),
        *(F.max(name).alias(f"high_{name}") for name in TYPICAL_STEP_SIZES),
    )
    local_time = col("local_time")
    time_columns = {
        f"time_{name}": when(isnotnull(f"low_{name}"), local_time)
        for name in TYPICAL_STEP_SIZES
    }
    return (
        observations.withColumn("day", local_time.cast("date"))
        .repartition("day", "station")
        .withColumns(time_columns)
        .select(
            *OBSERVATION_KEY,
            *(build_instrument_struct(name).alias(name) for name in TYPICAL_STEP_SIZES),
        )
        .unpivot(
            list(OBSERVATION_KEY), list(TYPICAL_STEP_SIZES), "measure", "instrument"
        )
        .select(*OBSERVATION_KEY, "measure", "instrument.*")
        .dropna(subset=["low"])
    )


def _detect_spikes(
    readings: DataFrame, series: DataFrame, scratch: Scratch
) -> DataFrame:
    steps = series.withColumn(
        "step", F.round(F.abs(col("low") - col("previous.low")), 1)
    )
    baselines = exact_percentiles(
        series, INSTRUMENT_KEY, "low", {"usual_low": 10, "usual_high": 90}
    ).join(
        exact_percentiles(
            steps.dropna(subset=["step"]), INSTRUMENT_KEY, "step", {"large_step": 90}
        ),
        list(INSTRUMENT_KEY),
    )
    typical_step = coalesce(
        *(
            when(col("measure") == name, step)
            for name, step in TYPICAL_STEP_SIZES.items()
        )
    )
    tolerance = SPIKE_THRESHOLD_STEPS * greatest("large_step", typical_step)
    spread = col("usual_high") - col("usual_low")
    lower_bound = col("usual_low") - spread
    upper_bound = col("usual_high") + spread

    def compute_severity(name: str) -> Column:
        value = col(name)
        median = col("rolling_median")
        deviation = when(
            median.between(lower_bound, upper_bound), F.abs(value - median)
        )
        return greatest(deviation, lower_bound - value, value - upper_bound) / tolerance

    with_baselines = lookup_join(
        series, scratch.materialize(baselines.drop("size")), INSTRUMENT_KEY, "inner"
    )
    max_severity = greatest(compute_severity("low"), compute_severity("high"))
    candidates = scratch.materialize(with_baselines.filter(max_severity >= 1))
    candidate_readings = (
        lookup_join(
            readings, candidates.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_semi"
        )
        .unpivot(list(OBSERVATION_KEY), list(TYPICAL_STEP_SIZES), "measure", "value")
        .dropna()
    )
    return (
        lookup_join(
            candidate_readings, candidates, [*INSTRUMENT_KEY, "local_time"], "inner"
        )
        .select(
            *READING_COLUMNS,
            lit("spike").alias("fault"),
            compute_severity("value").alias("severity"),
        )
        .filter(col("severity") >= 1)
        .distinct()
    )


def _with_rolling_median(series: DataFrame) -> DataFrame:
    """Add a rolling median computed in chunks, replicating boundary rows into adjacent chunks."""
    position = col("position")
    first_chunk, primary_chunk, last_chunk = (
        floor((position + offset) / STRETCH_READINGS)
        for offset in (-MAX_SPIKE_LENGTH, 0, MAX_SPIKE_LENGTH)
    )
    window = Window.partitionBy(*INSTRUMENT_KEY, "stretch").orderBy(position)
    window_values = collect_list("low").over(
        window.rowsBetween(-MAX_SPIKE_LENGTH, MAX_SPIKE_LENGTH)
    )
    return (
        series.withColumn("stretch", explode(sequence(first_chunk, last_chunk)))
        .withColumn(
            "rolling_median", sort_array(window_values)[floor(size(window_values) / 2)]
        )
        .filter(col("stretch") == primary_chunk)
    )


def _detect_stuck_readings(series: DataFrame, scratch: Scratch) -> DataFrame:
    measure, value = col("measure"), col("low")
    # Zero wind, 100% humidity and any visibility value can legitimately stay constant for days.
    is_exempt = (
        (measure == "horiz_vision")
        | ((measure == "wind_speed") & (value == 0))
        | ((measure == "humidity") & (value == 100))
    )
    is_repeat = (value == col("previous.high")) & (col("high") == col("previous.low"))
    series = series.withColumn("is_repeat", is_repeat.eqNullSafe(True))
    repeat_share = ((count_if("is_repeat") + 1) / (count("*") + 2)).alias(
        "repeat_share"
    )
    repeat_stats = series.groupBy(*INSTRUMENT_KEY).agg(
        count("*").alias("readings"), repeat_share
    )
    repeat_stats = scratch.materialize(repeat_stats)
    repeats = series.filter(is_repeat & ~is_exempt)
    previous_time = col("previous.local_time").alias("follows")
    repeats = repeats.select(*READING_COLUMNS[:-1], previous_time, value.alias("value"))

    def get_repeats_in_runs(timeline: Timeline, runs: DataFrame) -> DataFrame:
        run_end = col("last.local_time").alias("end")
        intervals = scratch.materialize(
            runs.select(*timeline.keys, "first.local_time", run_end, "severity")
        )
        day = col("local_time").cast("date")
        covered_day = explode(sequence(day, col("end").cast("date"))).alias("day")
        run_days = intervals.select(*timeline.keys, covered_day).distinct()
        candidates = lookup_join(
            repeats.withColumn("day", day), run_days, run_days.columns, "left_semi"
        )
        candidates = scratch.materialize(candidates.drop("day"))
        return timeline.as_of_join(candidates, intervals).filter(
            col("local_time") <= col("end")
        )

    return (
        get_repeats_in_runs(
            INSTRUMENT_TIMELINE, _detect_stuck_runs(repeats, repeat_stats, scratch)
        )
        .unionByName(
            get_repeats_in_runs(
                STATION_TIMELINE, _detect_station_freezes(series, repeat_stats)
            )
        )
        .groupBy(*READING_COLUMNS)
        .agg(lit("stuck").alias("fault"), F.max("severity").alias("severity"))
    )


def _detect_stuck_runs(
    repeats: DataFrame, repeat_stats: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find runs of repeated values too long to occur by chance anywhere in an instrument's series."""
    runs = INSTRUMENT_TIMELINE.merge_runs(
        repeats, lambda earlier, later: later["follows"] == earlier["local_time"]
    )
    runs = scratch.materialize(runs)
    run_length_stats = exact_percentiles(
        runs, INSTRUMENT_KEY, "length", {"long_run": 90}
    )
    # Values that plateau are more likely to keep repeating than their overall repeat rate implies.
    plateau_rate = when(col("size") >= 20, F.pow(0.1, 1 / col("long_run")))
    log_probability = col("length") * log(greatest("repeat_share", plateau_rate))
    min_duration = when(col("repeat_share") < 0.5, FAST_CHANGING_STUCK_SECONDS)
    duration_seconds = seconds_between(col("first.local_time"), col("last.local_time"))
    return (
        lookup_join(
            runs,
            repeat_stats.join(run_length_stats, list(INSTRUMENT_KEY)),
            INSTRUMENT_KEY,
            "inner",
        )
        .filter(col("length") + 1 >= MIN_STUCK_RUN_LENGTH)
        .filter(duration_seconds >= min_duration.otherwise(SLOW_CHANGING_STUCK_SECONDS))
        .withColumn(
            "severity",
            log_probability / log(STUCK_PROBABILITY_THRESHOLD / col("readings")),
        )
        .filter(col("severity") >= 1)
    )


def _detect_station_freezes(series: DataFrame, repeat_stats: DataFrame) -> DataFrame:
    """Find runs where all of a station's instruments repeat despite a low joint probability."""
    severity = F.sum(log("repeat_share")) / math.log(FROZEN_PROBABILITY_THRESHOLD)
    observations = (
        lookup_join(series, repeat_stats, INSTRUMENT_KEY, "inner")
        .groupBy("station", "local_time")
        .agg(
            (every("is_repeat") & (severity >= 1)).alias("frozen"),
            severity.alias("severity"),
        )
    )
    runs = STATION_TIMELINE.merge_runs(
        observations, lambda a, b: a["frozen"] & b["frozen"], totals=["severity"]
    )
    return runs.filter(col("length") + 1 >= MIN_STUCK_RUN_LENGTH)
