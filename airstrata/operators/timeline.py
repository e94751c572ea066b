"""Ordered time series operations that never process an entire series in one task.

A window partitioned only by station or aircraft would sort all of its rows in one task. Instead,
windows are partitioned by key and calendar day, and a second window over one or two rows per day
handles day boundaries. Timestamps are unique within a series, so both partition sizes are bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from airstrata.functions.timestamps import epoch_seconds, shift
from airstrata.operators.projection import union_all

DAY = "_day"
EVENTS_PER_SHARE = 100_000

Link = Callable[[Column, Column], Column]


def count_active_days_between(first: Column, last: Column) -> Column:
    """Count a series' ``touched_days`` between the dates of ``first`` and ``last``, inclusive."""
    first, last = first.cast("date"), last.cast("date")
    return (
        when(first > last, 0)
        .when(first == last, array_contains("days", first).cast("int"))
        .otherwise(size(F.filter("days", lambda day: day.between(first, last))))
    )


@dataclass(frozen=True)
class Timeline:
    """Time series identified by ``keys`` and ordered by the wall-clock column ``time``.

    Each series must have non-null keys and unique, non-null timestamps, so aggregate first.
    """

    keys: Sequence[str]
    time: str

    def days(self, rows: DataFrame) -> DataFrame:
        """Return one row per series and ``DAY``. Duplicate timestamps are allowed.

        ``next_day_start`` is the series' earliest timestamp on any later day.
        """
        next_day_start = lead(F.min(self.time)).over(self._across_days())
        return self._by_day(rows).agg(next_day_start.alias("next_day_start"))

    def touched_days(self, rows: DataFrame) -> DataFrame:
        """Collect each series' distinct dates into ``days``. Duplicate timestamps are allowed."""
        return (
            self._with_day(rows).groupBy(*self.keys).agg(collect_set(DAY).alias("days"))
        )

    def with_neighbours(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a 1-based ``position`` and the lag and lead values of ``columns``.

        The values are in the ``previous`` and ``next`` structs, which are null at series boundaries.
        """
        values = struct(*columns)
        across_days = self._across_days()
        within_day = self._within_day()
        day_boundaries = self._by_day(rows).agg(
            lag(max_by(values, self.time)).over(across_days).alias("_last_before"),
            lead(min_by(values, self.time)).over(across_days).alias("_first_after"),
            (F.sum(count("*")).over(across_days) - count("*")).alias("_rows_before"),
        )
        return (
            self._with_day(rows)
            .join(day_boundaries, self._day_keys(), "left")
            .select(
                *rows.columns,
                (row_number().over(within_day) + col("_rows_before")).alias("position"),
                coalesce(lag(values).over(within_day), "_last_before").alias(
                    "previous"
                ),
                coalesce(lead(values).over(within_day), "_first_after").alias("next"),
            )
        )

    def as_of_join(self, events: DataFrame, states: DataFrame) -> DataFrame:
        """Add to every event the other columns of the latest state at or before its time.

        Only ``states`` has to be a series. Events may repeat, and those with a null key or time,
        or without an earlier state, get nulls. No event is lost or multiplied.

        Events are shuffled once, to be sorted among their day's states, behind the state with which
        the day opens. The events of a crowded day are dealt into shares that each get those states.
        """
        time_keys = [*self.keys, self.time]
        day_keys = self._day_keys()
        state = struct(*(name for name in states.columns if name not in time_keys))
        states = states.dropna(subset=time_keys).select(
            *time_keys, state.alias("_state")
        )
        required_buckets = ceil(count("*") / EVENTS_PER_SHARE)
        event_days = self._by_day(events).agg(required_buckets.alias("_shares"))
        day_end_states = self._by_day(states).agg(
            max_by("_state", self.time).alias("_state")
        )
        prior_days = Window.partitionBy(*self.keys).orderBy(DAY, isnull("_shares"))
        prior_days = prior_days.rowsBetween(Window.unboundedPreceding, 0)
        day_start_states = (
            union_all([event_days, day_end_states])
            .withColumn("_state", F.last("_state", True).over(prior_days))
            .dropna(subset=["_shares", "_state"])
        )

        # Small enough to broadcast: at most one skewed day per EVENTS_PER_SHARE events.
        skewed_days = event_days.filter("_shares > 1").select(
            struct(*day_keys).alias("_crowded"), "_shares"
        )

        def with_bucket_count(rows: DataFrame) -> DataFrame:
            same_day = struct(*day_keys) == col("_crowded")
            return self._with_day(rows).join(broadcast(skewed_days), same_day, "left")

        num_buckets = coalesce("_shares", lit(1))
        salt = when(
            num_buckets > 1, pmod(xxhash64(*events.columns), num_buckets)
        ).otherwise(0)
        all_salts = explode(sequence(lit(0), num_buckets - 1))
        salted = union_all(
            [
                with_bucket_count(events).withColumn("_share", salt),
                union_all([with_bucket_count(states), day_start_states]).withColumn(
                    "_share", all_salts
                ),
            ]
        )
        is_event = col("_state").isNull()
        # A high-cardinality leading column speeds up the sort. Start-of-day states have null times.
        fill_window = Window.partitionBy(
            xxhash64(*day_keys, "_share"), *day_keys, "_share"
        )
        fill_window = fill_window.orderBy(self.time, is_event).rowsBetween(
            Window.unboundedPreceding, 0
        )
        forward_filled = salted.withColumn(
            "_latest", F.last("_state", True).over(fill_window)
        )
        return forward_filled.filter(is_event).select(*events.columns, "_latest.*")

    def sliding(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, Column],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add rolling aggregates from ``before`` seconds preceding to ``after`` seconds following.

        Rows near midnight are replicated to adjacent days whose window frames include them.
        """
        time = col(self.time)
        first_day, last_day = (
            shift(time, offset, "SECOND").cast("date") for offset in (-after, before)
        )
        window = Window.partitionBy(*self._day_keys()).orderBy("_second")
        window = window.rangeBetween(-before, after)
        return (
            rows.withColumn(DAY, explode(sequence(first_day, last_day)))
            .withColumn("_second", epoch_seconds(time))
            .withColumns({name: expr.over(window) for name, expr in aggregates.items()})
            .filter(col(DAY) == time.cast("date"))
            .drop(DAY, "_second")
        )

    def merge_runs(
        self, rows: DataFrame, can_merge: Link, totals: Sequence[str] = ()
    ) -> DataFrame:
        """Merge consecutive rows into runs while ``can_merge(previous, current)`` is true.

        Returns one row per run with the keys, ``first`` and ``last`` structs of its boundary rows'
        non-key columns, its ``length`` in rows, and the sum of each column in ``totals``.
        ``can_merge`` receives two such structs.
        """
        row = struct(*(name for name in rows.columns if name not in self.keys))
        single_row_runs = self._with_day(rows).select(
            *self._day_keys(),
            self.time,
            row.alias("last"),
            lit(1).alias("length"),
            *totals,
        )
        daily_runs = self._merge_neighbours(
            single_row_runs, self._day_keys(), "last", can_merge, totals
        )

        def can_merge_across_days(previous: Column, current: Column) -> Column:
            days = [record[self.time].cast("date") for record in (previous, current)]
            return (days[0] < days[1]) & can_merge(previous, current)

        # Only a day's first and last runs can span days, so the rest skip the second shuffle.
        boundary_runs = daily_runs.filter("_at_edge")
        merged_runs = self._merge_neighbours(
            boundary_runs, self.keys, "first", can_merge_across_days, totals
        )
        runs = daily_runs.filter("NOT _at_edge").unionByName(merged_runs)
        return runs.select(*self.keys, "first", "last", "length", *totals)

    def _merge_neighbours(
        self,
        runs: DataFrame,
        partition_keys: Sequence[str],
        first: str,
        can_merge: Link,
        totals: Sequence[str],
    ) -> DataFrame:
        """Merge adjacent runs using their boundary rows, so only ``totals`` need a second sort."""
        window = Window.partitionBy(*partition_keys).orderBy(self.time)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        is_run_start = col("_opens")
        is_run_end = col("_closes")
        flagged = (
            runs.withColumn("_earlier", lag("last").over(window))
            .withColumn(
                "_opens", ~can_merge(col("_earlier"), col(first)).eqNullSafe(True)
            )
            .withColumn("_opens", is_run_start | isnull("_earlier"))
            .withColumns(
                {
                    "_next_opens": lead(is_run_start).over(window),
                    "_run": count_if(is_run_start).over(cumulative_window),
                    "_rows": F.sum("length").over(cumulative_window),
                }
            )
            .withColumn("_closes", coalesce("_next_opens", lit(True)))
        )
        run_window = Window.partitionBy(*partition_keys, "_run").orderBy(self.time)
        with_totals = flagged.withColumns(
            {name: F.sum(name).over(run_window) for name in totals}
        )

        def get_run_start_value(value: Column) -> Column:
            return when(is_run_start, value).otherwise(lag(value).over(window))

        boundary_rows = with_totals.filter(is_run_start | is_run_end).select(
            *self.keys,
            self.time,
            get_run_start_value(col(first)).alias("first"),
            "last",
            (col("_rows") - get_run_start_value(col("_rows") - col("length"))).alias(
                "length"
            ),
            *totals,
            ((col("_run") == 1) | isnull("_next_opens")).alias("_at_edge"),
            is_run_end,
        )
        return boundary_rows.filter(is_run_end).drop("_closes")

    def _day_keys(self) -> list[str]:
        return [*self.keys, DAY]

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(DAY, col(self.time).cast("date"))

    def _by_day(self, rows: DataFrame) -> GroupedData:
        return self._with_day(rows).groupBy(*self._day_keys())

    def _within_day(self) -> WindowSpec:
        return Window.partitionBy(*self._day_keys()).orderBy(self.time)

    def _across_days(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(DAY)
