"""Test the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from airstrata import tables
from airstrata.extract import Extract
from airstrata.functions.timestamps import shift, wall_clock_literal
from airstrata.marts import queries as marts
from airstrata.operators import timeline
from airstrata.operators.history import with_validity
from airstrata.operators.joins import lookup_join
from airstrata.operators.timeline import Timeline, count_active_days_between
from airstrata.plans import facts, flights
from airstrata.plans import queries as plans
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import Table
from tests.samples import make_raw_flights, session_settings

LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
    "spark.sql.shuffle.partitions": "32",
}
NUM_ROWS = 90_000


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.check_field_types,
        plans.check_unique_flights,
        plans.reconcile_flight_layers,
        plans.audit_airport_codes,
        plans.lookup_origin_airport,
        plans.flight_load_changes,
        marts.cancellations_by_weather,
        marts.weather_before_departure,
        marts.compact_weather_history,
        marts.daily_weather_summary,
        marts.nearest_weather_station,
        marts.worst_departure_delays,
        marts.peak_departure_hours,
        marts.knock_on_delay_chains,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, odd_extract, query
):
    plan = get_physical_plan(query(spark, odd_extract))
    assert not re.findall(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_staging_shuffles_once_and_parses_each_date_once(spark, odd_extract):
    plan = get_physical_plan(Extract(spark, odd_extract).staged_flights())
    assert plan.count("Exchange") == 1
    assert plan.count("regexp_replace(flight_dt") == 1
    assert "origin_city_name" not in plan


def test_fact_origin_filter_is_pushed_down_to_raw_flights_scan(spark, odd_extract):
    extract = Extract(spark, odd_extract)
    fact = facts.completed_flights(
        extract.staged_flights(), extract.dictionary(), ["JAC", "LAR"]
    )
    assert "In(origin_code, [JAC,LAR])" in get_physical_plan(fact.accepted)


def test_reading_one_month_prunes_other_partitions(spark, odd_extract, warehouse):
    warehouse.replace(
        tables.STAGED_FLIGHTS, Extract(spark, odd_extract).staged_flights()
    )
    files = warehouse.read(tables.STAGED_FLIGHTS, ["2024-03"]).inputFiles()
    assert files and all("=2024-03/" in path for path in files)


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    skewed_df = make_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    with session_settings(spark, LARGE_SCALE_CONFIG):
        assert max_partition_share(skewed_df.join(counts_df, "key", "left")) > 0.33
        assert max_partition_share(lookup_join(skewed_df, counts_df, ["key"])) < 0.1


@pytest.mark.parametrize("seconds_apart", [0, 150], ids=["one moment", "half a year"])
def test_skewed_station_history_is_distributed_across_partitions(spark, seconds_apart):
    time = shift(wall_clock_literal("2024-01-01"), col("id") * seconds_apart, "SECOND")
    readings_df = make_skewed_df(spark).withColumn("time", time)
    with session_settings(spark, LARGE_SCALE_CONFIG):
        assert (
            max_partition_share(
                with_validity(readings_df, Timeline(["key"], "time"), ["id"], "to")
            )
            < 0.1
        )


def test_as_of_join_sorts_events_once_and_avoids_sort_merge_join(spark):
    time = shift(wall_clock_literal("2024-01-01"), col("id"), "MINUTE")
    states_df = make_skewed_df(spark).withColumn("time", time)
    events_df = states_df.withColumnRenamed("id", "event")
    with session_settings(spark, LARGE_SCALE_CONFIG):
        plan = get_physical_plan(
            Timeline(["key"], "time").as_of_join(events_df, states_df)
        )
    assert "SortMergeJoin" not in plan and plan.count("Window [") == 2


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("hour, latest", [(25, 20), (30, 30), (None, None)])
def test_as_of_join_distributes_skewed_timestamp_across_partitions(
    spark, monkeypatch, hot_key, hour, latest
):
    monkeypatch.setattr(timeline, "EVENTS_PER_SHARE", 500)
    start = wall_clock_literal("2024-01-01")
    states_df = spark.range(0, 50, 10).withColumns(
        {"key": lit(0), "time": shift(start, col("id"), "HOUR")}
    )
    events_df = spark.range(NUM_ROWS).select(
        col("id").alias("event"),
        lit(hot_key).cast("int").alias("key"),
        shift(start, hour, "HOUR").alias("time"),
    )
    with session_settings(spark, LARGE_SCALE_CONFIG):
        joined_df = Timeline(["key"], "time").as_of_join(events_df, states_df)
        assert max_partition_share(joined_df) < 0.1
        actual = joined_df.toArrow()
    assert sorted(actual["event"].to_pylist()) == list(range(NUM_ROWS))
    assert actual["id"].unique().to_pylist() == [None if hot_key is None else latest]


def test_departure_join_prunes_unused_history_columns(spark, odd_extract):
    _, history_df = marts._load_departures_and_history(Extract(spark, odd_extract))
    stored_columns = spark.read.parquet(*history_df.inputFiles()).columns
    assert "horiz_vision" in stored_columns and not {"hash_key", "pressure_sea"} & set(
        stored_columns
    )


def test_as_of_join_scans_each_raw_table_once(spark, odd_extract, monkeypatch):
    executed_plans = []
    materialize = Scratch.materialize

    def get_final_plan(df):
        df.collect()
        return get_physical_plan(df).split("== Initial Plan ==")[0]

    def spy_materialize(scratch, df):
        executed_plans.append(get_final_plan(df))
        return materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", spy_materialize)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        executed_plans.append(
            get_final_plan(marts.delay_by_weather(spark, odd_extract))
        )
    scans = re.findall(r"FileScan .*/(ods_\w+)\.parquet", "\n".join(executed_plans))
    assert sorted(scans) == ["ods_airports", "ods_flights", "ods_weather"]


def test_append_audit_does_not_shuffle_existing_keys(spark):
    table = Table("stg.numbers", {"id": "bigint"}, primary_key=["id"])
    plan = get_physical_plan(
        table.violations(spark.range(5), stored=spark.range(10**12))
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 1000000000000", plan
    )


def test_flights_in_new_partition_skip_join_to_existing_ids(spark, warehouse):
    table = tables.STAGED_FLIGHTS
    warehouse.replace(
        table, flights.stage_flights(make_raw_flights(spark, {})).accepted
    )
    incoming_df = make_raw_flights(
        spark, {}, {"dest_code": "SLC"}, {"flight_dt": "2/5/2024"}
    )
    staged_df = Scratch(spark).materialize(flights.stage_flights(incoming_df).accepted)
    new_df = warehouse.lacking(table, staged_df, "flight_id")
    assert re.search(r"Union\n.*Filter.*\n.*FileScan", get_physical_plan(new_df))
    actual = sorted(
        (row.flight_date.month, row.dest_airport_dk) for row in new_df.collect()
    )
    assert actual == [(1, "SLC"), (2, "DEN")]


def test_primary_key_audit_tolerates_hash_collisions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda name: col(name) % 2)
    table = Table("stg.numbers", {"id": "bigint"}, primary_key=["id"])
    assert table.violations(spark.range(5), by_hash=True).count() == 2
    warehouse.replace(table, spark.range(5))
    assert warehouse.read(table).count() == 5


def test_merge_runs_sorts_once_per_shuffle_without_aggregation(spark):
    time = shift(wall_clock_literal("2024-01-01"), col("id"), "HOUR").alias("time")
    df = spark.range(200).select((col("id") % 2).alias("key"), time, "id")
    runs_df = Timeline(["key"], "time").merge_runs(
        df, lambda _, current: current["id"] % 50 > 1
    )
    plan = get_physical_plan(runs_df)
    assert "Aggregate" not in plan and plan.count("Sort [") == plan.count("Exchange")
    actual = sorted(runs_df.select("first.id", "last.id", "length").collect())
    assert actual == [(start, start + 48, 25) for start in range(200) if start % 50 < 2]


def test_count_active_days_skips_search_for_empty_range(spark):
    # Searching this null array would return null, so a count of 0 proves the search was skipped.
    days = lit(None).cast("array<date>")
    start = shift(wall_clock_literal("2024-01-01"), col("id"), "HOUR")
    active_day_count = count_active_days_between(shift(start, 1, "DAY"), start)
    assert (
        spark.range(3).withColumn("days", days).select(active_day_count).collect()
        == [(0,)] * 3
    )


def test_large_raw_flights_input_split_is_sorted_by_multiple_tasks(spark, warehouse):
    flight_date = format_string("3/%d/2024", col("id") % 31 + 1).alias("flight_dt")
    with session_settings(spark, LARGE_SCALE_CONFIG):
        warehouse.replace(
            tables.RAW_FLIGHTS, spark.range(3100, numPartitions=1).select(flight_date)
        )
    rows_per_file_df = (
        warehouse.read(tables.RAW_FLIGHTS).groupBy("_metadata.file_path").count()
    )
    assert rows_per_file_df.agg(F.sum("count"), F.max("count") < 1000).first() == (
        3100,
        True,
    )
