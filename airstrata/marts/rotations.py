"""Aircraft rotations: each aircraft's sequence of flown legs and delay propagation across them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from airstrata.functions.clocks import is_valid_clock, next_clock_occurrence
from airstrata.functions.parsing import parse_integer
from airstrata.functions.timestamps import minutes_between, shift
from airstrata.marts import measures
from airstrata.operators.projection import evaluate_once
from airstrata.operators.timeline import Timeline
from airstrata.plans.flights import (
    round_fractional_columns,
    scheduled_departure,
    validate_flights,
)
from airstrata.settings import DELAY_THRESHOLD_MINUTES, REPORTING_PERIOD, Period
from airstrata.warehouse import LOAD_TIME

AIRCRAFT_TIMELINE = Timeline(["tail_num"], "scheduled_dep")
LEG_COLUMNS = (
    "origin_airport_dk",
    "dest_airport_dk",
    "dep_delay_min",
    "departed",
    "arrived",
)


def get_flown_legs(
    raw_flights: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the latest flown record per aircraft and scheduled departure, with actual times.

    Reads raw flights because staging drops the tail number and the scheduled arrival time.
    """
    extra_columns = ["tail_num", "scheduled_arr_tm", LOAD_TIME]
    flown_flights = (
        round_fractional_columns(
            validate_flights(raw_flights, period, extra_columns).accepted
        )
        .filter(measures.is_flown() & (col("tail_num") != ""))
        .dropna(
            subset=[
                "origin_airport_dk",
                "dest_airport_dk",
                "dep_delay_min",
                "arr_delay_min",
            ]
        )
    )
    scheduled_dep = col("scheduled_dep")
    arrival_clock = col("arrival_clock")
    scheduled_arr = next_clock_occurrence(arrival_clock, scheduled_dep)
    load_time_desc = -unix_micros(LOAD_TIME)
    return (
        evaluate_once(
            flown_flights, {"arrival_clock": parse_integer(col("scheduled_arr_tm"))}
        )
        .filter(is_valid_clock(col("scheduled_dep_tm")) & is_valid_clock(arrival_clock))
        .withColumn("scheduled_dep", scheduled_departure())
        .withColumn("departed", shift(scheduled_dep, col("dep_delay_min"), "MINUTE"))
        .withColumn("arrived", shift(scheduled_arr, col("arr_delay_min"), "MINUTE"))
        .groupBy("tail_num", "scheduled_dep")
        .agg(F.min(struct(load_time_desc, *LEG_COLUMNS)).alias("leg"))
        .select("tail_num", "scheduled_dep", *(f"leg.{name}" for name in LEG_COLUMNS))
    )


def build_rotations(legs: DataFrame) -> DataFrame:
    """Number each aircraft's legs, adding ground minutes if the previous leg ended at the origin."""
    is_same_airport = col("previous.dest_airport_dk") == col("origin_airport_dk")
    ground_minutes = minutes_between(col("previous.arrived"), col("departed"))
    return AIRCRAFT_TIMELINE.with_neighbours(
        legs, ["dest_airport_dk", "arrived"]
    ).select(
        "tail_num",
        "scheduled_dep",
        col("position").alias("leg_no"),
        *LEG_COLUMNS,
        when(is_same_airport, ground_minutes).alias("ground_min"),
    )


def knock_on_chains(
    numbered_legs: DataFrame, max_ground_minutes: int = 120
) -> DataFrame:
    """Find chains of consecutive delayed legs with turnarounds of at most ``max_ground_minutes``."""

    def continues_chain(earlier: Column, later: Column) -> Column:
        is_consecutive = later["leg_no"] == earlier["leg_no"] + 1
        return is_consecutive & (later["ground_min"] <= max_ground_minutes)

    delayed_legs = numbered_legs.filter(col("dep_delay_min") >= DELAY_THRESHOLD_MINUTES)
    return (
        AIRCRAFT_TIMELINE.merge_runs(
            delayed_legs.drop("departed", "arrived"), continues_chain, ["dep_delay_min"]
        )
        .filter(col("length") > 1)
        .select(
            "tail_num",
            col("first.scheduled_dep").alias("first_scheduled_dep"),
            col("first.origin_airport_dk").alias("first_origin"),
            col("first.dep_delay_min").alias("first_delay_min"),
            col("last.dest_airport_dk").alias("last_dest"),
            col("length").alias("legs"),
            (col("dep_delay_min") - col("first.dep_delay_min")).alias("knock_on_min"),
        )
    )
