"""Streaming tests, including mid-batch failure recovery and handoff from batch jobs."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from airstrata import tables
from airstrata.plans import flights
from airstrata.sources.scratch import Scratch
from airstrata.streaming import loads, monitors, sink
from airstrata.streaming.replay import NUM_DELIVERIES, FileDeliverySimulator
from airstrata.warehouse import Warehouse
from tests.samples import (
    FLIGHT_LINES,
    local_datetime,
    collect_multiset,
    make_raw_flights,
    collect_rows,
    write_file,
)


class CrashAfterCommit(Warehouse):
    """Warehouse that fails after committing a batch, before Spark checkpoints it as complete."""

    def replace_months(self, *args, **kwargs):
        super().replace_months(*args, **kwargs)
        raise OSError("connection lost")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands raw flights and runs a stream over all available data."""
    landing_path = str(tmp_path / "landing")

    def land_and_run(start_query, warehouse, *overrides):
        make_raw_flights(spark, *overrides).write.parquet(landing_path, mode="append")
        stream_df = sink.read_raw_stream(spark, tables.RAW_FLIGHTS, landing_path)
        start_query(warehouse, stream_df, availableNow=True).awaitTermination()

    return land_and_run


def test_batch_replayed_after_crash_is_counted_once(spark, warehouse, deliver):
    start_query = monitors.start_hourly_departures
    with pytest.raises(StreamingQueryException, match="connection lost"):
        deliver(start_query, CrashAfterCommit(spark, warehouse.root.uri), {})
    deliver(
        start_query,
        warehouse,
        {"tail_num": "a repeat but for this"},
        {"dep_delay_min": 20.0},
    )
    assert collect_rows(warehouse.read(monitors.HOURLY_DEPARTURES)) == [
        ("JAC", local_datetime("01-05 07:00"), 2, 0, 1, 20)
    ]


def test_restart_without_checkpoint_does_not_skip_or_duplicate_rows(
    spark, warehouse, deliver, tmp_path
):
    deliver(monitors.start_hourly_departures, warehouse, {})
    restored_path = shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("streams"),
    )
    restored_warehouse = Warehouse(spark, str(restored_path))
    deliver(monitors.start_hourly_departures, restored_warehouse, {"dest_code": "SLC"})
    assert collect_rows(
        restored_warehouse.read(monitors.HOURLY_DEPARTURES), "flights"
    ) == [(2,)]


def test_late_arriving_cancellation_merges_two_waves(warehouse, deliver):
    def ingest_and_get_waves(*dep_times: str):
        cancellations = (
            {"cancelled_flg": 1.0, "scheduled_dep_tm": hhmm} for hhmm in dep_times
        )
        deliver(monitors.start_cancellation_waves, warehouse, *cancellations)
        waves_df = warehouse.read(monitors.CANCELLATION_WAVES)
        return sorted(collect_rows(waves_df, "wave_start", "wave_end", "cancelled"))

    assert len(ingest_and_get_waves("0600", "0800", "1200", "1401")) == 3
    assert ingest_and_get_waves("0601", "1000") == [
        (local_datetime("01-05 06:00"), local_datetime("01-05 12:00"), 5),
        (local_datetime("01-05 14:01"), local_datetime("01-05 14:01"), 1),
    ]


def test_waves_merge_across_months_without_rewriting_other_partitions(
    warehouse, deliver
):
    def ingest_cancellations(*departures: str):
        cancellations = (
            {"cancelled_flg": 1.0, "flight_dt": f"{day}/2024", "scheduled_dep_tm": hhmm}
            for day, hhmm in map(str.split, departures)
        )
        deliver(monitors.start_cancellation_waves, warehouse, *cancellations)

    table = monitors.CANCELLATION_WAVES
    ingest_cancellations("1/31 2200", "2/1 0200", "3/15 1200")
    march_files = warehouse.read(table, ["2024-03"]).inputFiles()
    ingest_cancellations("2/1 0000", "4/1 1200")
    assert sorted(collect_rows(warehouse.read(table), "wave_start", "cancelled")) == [
        (local_datetime("01-31 22:00"), 3),
        (local_datetime("03-15 12:00"), 1),
        (local_datetime("04-01 12:00"), 1),
    ]
    assert warehouse.read(table, ["2024-03"]).inputFiles() == march_files


def test_staging_stream_appends_new_rows_to_batch_built_table(
    spark, warehouse, deliver
):
    warehouse.replace(
        tables.STAGED_FLIGHTS,
        flights.stage_flights(make_raw_flights(spark, {})).accepted,
    )
    incoming_flights = [
        {"scheduled_dep_tm": "730"},
        {"dest_code": "SLC"},
        {"flight_dt": "?"},
    ]
    deliver(loads.start_flight_staging, warehouse, *incoming_flights)
    assert collect_multiset(
        warehouse.read(tables.STAGED_FLIGHTS), "dest_airport_dk"
    ) == {
        ("DEN",): 1,
        ("SLC",): 1,
    }
    assert collect_rows(warehouse.read("stg.flights_rejected"), "reason") == [
        ("bad_date",)
    ]


def test_malformed_file_is_recorded_without_stopping_stream(warehouse, tmp_path):
    for name, lines in {
        "x-2024-01.csv": ["a line that is cut off"],
        "x-2024-02.csv": FLIGHT_LINES,
    }.items():
        write_file(tmp_path / "in" / name, lines)
        months = ["2024-01", "2024-02"]
        loads.start_flight_files(
            warehouse, str(tmp_path / "in"), months, availableNow=True
        ).awaitTermination()
    assert collect_multiset(warehouse.read(tables.RAW_FLIGHTS), "file_name") == {
        ("x-2024-02.csv",): 8
    }
    assert sorted(
        collect_rows(warehouse.read("ods.flights_files"), "status", "first_bad_line")
    ) == [
        ("loaded", None),
        ("rejected", 2),
    ]


def test_simulator_delivers_each_row_once_without_partitioned_writes(
    spark, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, path: original_parquet(writer, path)
    )
    raw_df = make_raw_flights(
        spark, *({"carrier_flight_num": str(i % 80)} for i in range(90))
    )
    simulator = FileDeliverySimulator.of_raw_rows(raw_df, Scratch(spark))
    snapshots = []
    for i in range(NUM_DELIVERIES):
        simulator.land(i)
        snapshots.append(
            collect_multiset(
                spark.read.parquet(simulator.watched.uri, recursiveFileLookup=True)
            )
        )
    assert snapshots[0] and snapshots[0] < snapshots[1] < snapshots[
        2
    ] == collect_multiset(raw_df)
