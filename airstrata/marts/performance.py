"""On-time performance and traffic by airport, carrier and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    lag,
    min_by,
    rank,
    struct,
    try_divide,
    unix_date,
    when,
)

from airstrata import tables
from airstrata.functions.clocks import is_valid_clock, next_clock_occurrence
from airstrata.functions.timestamps import (
    HOUR,
    minutes_between,
    month_start,
    shift,
    to_utc_wall_clock,
)
from airstrata.marts import measures
from airstrata.operators.projection import union_all
from airstrata.operators.ranking import exact_percentiles, top_n_with_ties
from airstrata.operators.timeline import Timeline
from airstrata.plans.facts import DELAY_CAUSES
from airstrata.plans.flights import scheduled_departure
from airstrata.settings import DELAY_THRESHOLD_MINUTES

ORIGIN_COLUMN = "origin_airport_dk"
ROUTE_KEY = (ORIGIN_COLUMN, "dest_airport_dk")
DELAY_PERCENTILES = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}
REASON_COLUMNS = {
    "by_carrier": tables.CANCELLATION_REASONS["A"],
    "by_weather": tables.CANCELLATION_REASONS["B"],
    "by_air_system": tables.CANCELLATION_REASONS["C"],
    "by_security": tables.CANCELLATION_REASONS["D"],
    "by_unknown": tables.UNKNOWN_REASON,
}


def airport_daily_performance(staged: DataFrame) -> DataFrame:
    """Aggregate daily traffic, cancellations and delays per airport, with a 7-day rolling mean."""
    window_7d = (
        Window.partitionBy(ORIGIN_COLUMN)
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    delay_sum, delay_count = (
        F.sum(agg(measures.flown_delay())).over(window_7d) for agg in (F.sum, count)
    )
    return (
        staged.dropna(subset=[ORIGIN_COLUMN])
        .groupBy(ORIGIN_COLUMN, "flight_date")
        .agg(
            measures.flights(),
            measures.cancelled_count(),
            measures.delayed(),
            measures.mean_dep_delay(),
            try_divide(delay_sum, delay_count).alias("mean_dep_delay_7d"),
        )
    )


def carrier_monthly_ranking(staged: DataFrame) -> DataFrame:
    """Rank carriers by monthly on-time arrival rate and include the previous month's rank."""
    is_on_time = measures.is_flown() & (col("arr_delay_min") < DELAY_THRESHOLD_MINUTES)
    rank_window = Window.partitionBy("flight_month").orderBy(desc("on_time_rate"))
    lag_window = Window.partitionBy("carrier_code").orderBy("flight_month")
    has_prev_month = lag("flight_month").over(lag_window) == add_months(
        "flight_month", -1
    )
    return (
        staged.dropna(subset=["carrier_code"])
        .groupBy(measures.flight_month(), "carrier_code")
        .agg(measures.flights(), count_if(is_on_time).alias("on_time"))
        .withColumn("on_time_rate", col("on_time") / col("flights"))
        .withColumn("carrier_rank", rank().over(rank_window))
        .withColumn(
            "previous_rank", when(has_prev_month, lag("carrier_rank").over(lag_window))
        )
    )


def delay_cause_rollup(completed: DataFrame) -> DataFrame:
    """Sum delay minutes by cause, with subtotals by origin, month and carrier."""
    rollup_cols = [ORIGIN_COLUMN, "flight_month", "carrier_code"]
    return (
        completed.withColumn("flight_month", measures.flight_month())
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("detail_level"),
            measures.flights(),
            *(F.sum(cause).alias(cause) for cause in DELAY_CAUSES),
        )
        .select("detail_level", *rollup_cols, "flights", *DELAY_CAUSES)
    )


def cancellation_reason_summary(
    completed: DataFrame, cancelled: DataFrame
) -> DataFrame:
    """Compute monthly cancellation rates per airport and carrier, with counts pivoted by reason."""
    scheduled = col("scheduled_dep_tm")
    reason = col("cancellation_reason")
    completed_utc = completed.withColumn(
        "scheduled_dep_tm", to_utc_wall_clock(scheduled)
    )
    return (
        union_all([completed_utc, cancelled])
        .filter(scheduled.isNotNull())
        .groupBy(
            ORIGIN_COLUMN,
            month_start(scheduled).alias("scheduled_month"),
            "carrier_code",
        )
        .agg(
            count_if(reason.isNull()).alias("completed"),
            count(reason).alias("cancelled"),
            *(
                count_if(reason == label).alias(name)
                for name, label in REASON_COLUMNS.items()
            ),
            (count(reason) / count("*")).alias("cancellation_rate"),
        )
    )


def route_delay_percentiles(staged: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 arrival delays for each route."""
    arrivals = staged.filter(measures.is_flown()).dropna(
        subset=[*ROUTE_KEY, "arr_delay_min"]
    )
    percentiles = exact_percentiles(
        arrivals, ROUTE_KEY, "arr_delay_min", DELAY_PERCENTILES
    )
    return percentiles.withColumnRenamed("size", "flights")


def worst_departure_delays(staged: DataFrame, ranks: int = 10) -> DataFrame:
    """Return the longest departure delays per airport and month, keeping all ties at equal rank."""
    flight_cols = [
        "carrier_code",
        "carrier_flight_num",
        "flight_date",
        "scheduled_dep_tm",
        ROUTE_KEY[1],
    ]
    delays = staged.filter(measures.flown_delay() > 0).dropna(subset=[ORIGIN_COLUMN])
    delays = delays.select(
        ORIGIN_COLUMN, measures.flight_month(), "dep_delay_min", *flight_cols
    )
    return top_n_with_ties(
        delays, [ORIGIN_COLUMN, "flight_month"], "dep_delay_min", ranks
    ).select(
        ORIGIN_COLUMN,
        "flight_month",
        col("rank").alias("delay_rank"),
        "dep_delay_min",
        *flight_cols,
    )


def peak_departure_hours(staged: DataFrame) -> DataFrame:
    """Find the busiest 60-minute scheduled departure window per airport and window start date."""
    per_minute = (
        staged.select(ORIGIN_COLUMN, scheduled_departure().alias("minute"))
        .dropna()
        .groupBy(ORIGIN_COLUMN, "minute")
        .agg(measures.flights())
    )
    windows = Timeline([ORIGIN_COLUMN], "minute").sliding(
        per_minute, {"in_span": F.sum("flights")}, after=HOUR - 1
    )
    peak_sort_key = struct(-col("in_span"), "minute")
    return windows.groupBy(
        ORIGIN_COLUMN, col("minute").cast("date").alias("departure_date")
    ).agg(
        F.sum("flights").alias("departures"),
        min_by("minute", peak_sort_key).alias("peak_start"),
        F.max("in_span").alias("peak_departures"),
    )


def taxi_out_times(staged: DataFrame) -> DataFrame:
    """Derive actual departure and take-off timestamps and the taxi-out minutes between them.

    Clock times have no date, so gate departure is the scheduled departure plus the delay, and
    take-off is the next occurrence of the wheels-off time.
    """
    departed = col("departed")
    took_off = col("took_off")
    return (
        staged.filter(measures.flown_delay().isNotNull())
        .filter(
            is_valid_clock(col("scheduled_dep_tm"))
            & is_valid_clock(col("wheels_off_tm"))
        )
        .withColumn("scheduled_dep", scheduled_departure())
        .withColumn(
            "departed", shift(col("scheduled_dep"), col("dep_delay_min"), "MINUTE")
        )
        .withColumn("took_off", next_clock_occurrence(col("wheels_off_tm"), departed))
        .select(
            "carrier_code",
            "carrier_flight_num",
            ORIGIN_COLUMN,
            "scheduled_dep",
            departed,
            took_off,
            minutes_between(departed, took_off).cast("int").alias("taxi_out_min"),
            datediff(took_off.cast("date"), "flight_date").alias("day_shift"),
        )
    )
