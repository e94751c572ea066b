"""Single-pass, fixed-size sketches for queries where a small, known error is acceptable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from airstrata import tables
from airstrata.functions.parsing import parse_month_first_date
from airstrata.functions.timestamps import month_label, month_start, to_utc_wall_clock
from airstrata.marts import measures
from airstrata.marts.performance import DELAY_PERCENTILES
from airstrata.operators.projection import evaluate_once
from airstrata.warehouse import LOAD_TIME

# 2**15 registers give distinct counts a standard error of 0.6 percent.
SKETCH_BITS = 15


def delay_quantiles(staged: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate departure delay quantiles per airport and month, to within ``rank_error`` in rank."""
    probabilities = [percent / 100 for percent in DELAY_PERCENTILES.values()]
    estimates = percentile_approx("dep_delay_min", probabilities, round(1 / rank_error))
    return (
        staged.filter(measures.is_flown())
        .dropna(subset=["origin_airport_dk", "dep_delay_min"])
        .groupBy("origin_airport_dk", measures.flight_month())
        .agg(
            measures.flights(),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def aircraft_sketches(raw: DataFrame) -> DataFrame:
    """Compute the raw row count and a HyperLogLog sketch of tail numbers per airport and month."""
    valid_flights = raw.filter(col("origin_code").isNotNull() & (col("tail_num") != ""))
    return (
        evaluate_once(
            valid_flights,
            {"period": month_label(parse_month_first_date(col("flight_dt")))},
        )
        .filter(col("period").isNotNull())
        .groupBy("origin_code", "period")
        .agg(
            count("*").alias("raw_rows"),
            hll_sketch_agg("tail_num", SKETCH_BITS).alias("aircraft_sketch"),
        )
    )


def distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport from sketches, by month and overall (``all``)."""
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("origin_code", "period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            hll_sketch_estimate(hll_union_agg("aircraft_sketch")).alias("aircraft"),
        )
    )


def busiest_routes(raw: DataFrame, share: float = 0.001, shards: int = 64) -> DataFrame:
    """Return routes that account for roughly ``share`` or more of raw flights, with estimated counts.

    Includes every route at or above ``share`` and none below ``0.8 * share``. The count error is
    under ``0.1 * share`` of all rows. Frequent-item sketches use fixed memory regardless of route
    cardinality. They are merged in two stages so no task has to merge a sketch from every other task.
    """
    route_key = to_json(struct("origin_code", "dest_code"))
    # A sketch tracking m items has a maximum count error of 3.5 / m of all rows.
    max_items_tracked = round(50 / share)
    top_k = round(1.25 / share)
    shard_sketch = call_function(
        "approx_top_k_accumulate", col("route"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_routes = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        raw.dropna(subset=["origin_code", "dest_code"])
        .select(
            route_key.alias("route"), (spark_partition_id() % shards).alias("shard")
        )
        .groupBy("shard")
        .agg(shard_sketch.alias("sketch"), count("*").alias("all_rows"))
        # Group by a constant: unlike a global aggregate, this emits no sketch for empty input.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("all_rows").alias("all_rows"))
        .select("all_rows", inline(top_routes))
        .filter(col("count") >= 0.9 * share * col("all_rows"))
        .select(
            from_json("item", "origin_code string, dest_code string").alias("route"),
            "count",
        )
        .select("route.*", col("count").alias("estimated_rows"))
    )


def profile_loads(raw: DataFrame) -> DataFrame:
    """Profile null and approximate distinct counts for each raw flight column by load month."""

    def profile_column(name: str) -> Column:
        # Hash first so one sketch type can handle both numeric values and empty strings.
        hashed_value = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashed_value, SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )

    return (
        raw.groupBy(month_start(to_utc_wall_clock(col(LOAD_TIME))).alias("load_month"))
        .agg(array(*map(profile_column, tables.FLIGHT_FORMAT.fields)).alias("profiles"))
        .select("load_month", inline("profiles"))
    )
