from __future__ import annotations

import random
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from airstrata import tables
from airstrata.extract import Extract
from airstrata.plans import (
    airports,
    build,
    corrections,
    flights,
    queries,
    weather,
    weather_changes,
)
from airstrata.plans.next_month import append_flight_month
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import Load, Warehouse
from tests.samples import (
    FLIGHT_LINES,
    local_datetime,
    collect_multiset,
    make_df,
    corrupt_input_files,
    make_raw_flights,
    make_raw_readings,
    collect_rows,
    utc_datetime,
    write_file,
    write_sources,
)


def snapshot_tables(warehouse: Warehouse) -> dict[str, Counter]:
    """Return the rows of every table, excluding columns that change between runs."""
    names = [
        name for layer in warehouse.layers() for name in warehouse.table_names(layer)
    ]
    volatile_columns = ("flight_id", "cancellation_id", "processed_dttm")
    return {
        name: Counter(warehouse.read(name).drop(*volatile_columns).collect())
        for name in names
    }


def interrupt_before_publish(warehouse: Warehouse, table_name: str) -> Warehouse:
    def raise_interrupt(table, _):
        if table.name == table_name:
            raise KeyboardInterrupt

    return Warehouse(warehouse.spark, warehouse.root.uri, raise_interrupt)


def build_weather(warehouse: Warehouse, readings) -> Warehouse:
    warehouse.replace(tables.RAW_WEATHER, make_raw_readings(warehouse.spark, *readings))
    weather.refresh_staged_weather(warehouse)
    weather.refresh_history(warehouse)
    return warehouse


def make_sparse_readings(seed: int, count: int) -> list[dict]:
    """Generate sparse readings for many stations, including ties, duplicates and invalid rows."""
    rng = random.Random(seed)
    days = [
        "31.01.2024",
        "01.02.2024",
        "02.02.2024",
        "15.04.2024",
        "30.09.2024",
        "01.01.6001",
    ]
    times = [f"{day} {time}" for day in days for time in ("00:00", "23:59:59")] + [
        None,
        "?",
    ]
    return [
        {
            "station": f"S{rng.randrange(40)}",
            "local_time": rng.choice(times),
            "u": rng.choice([None, 50]),
            "processed_dttm": utc_datetime(
                rng.choice(["04-30 23:59", "05-01 00:00", "05-20 00:00"])
            ),
        }
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_keeps_latest_report_regardless_of_load_order(spark, warehouse, order):
    loads = [
        [{"dep_delay_min": 1.0, "processed_dttm": utc_datetime("02-05 00:00")}],
        [
            {"dep_delay_min": minutes, "processed_dttm": utc_datetime("03-05 00:00")}
            for minutes in (None, 9.0)
        ],
    ]
    for index in order:
        corrections.merge_flight_reports(
            warehouse, make_raw_flights(spark, *loads[index]), Load()
        )
    stored_df = warehouse.read(corrections.LATEST_FLIGHTS)
    assert collect_rows(stored_df, "dep_delay_min", "first_loaded", "last_loaded") == [
        (9, utc_datetime("02-05 00:00"), utc_datetime("03-05 00:00"))
    ]


def test_replayed_batch_is_not_quarantined_twice(spark, warehouse):
    batch_df = make_raw_flights(spark, {"origin_code": None}, {"flight_dt": "?"})
    for _ in range(2):
        corrections.merge_flight_reports(warehouse, batch_df, Load("february"))
    reasons = collect_multiset(warehouse.read("dds.latest_flights_rejected"), "reason")
    assert reasons == {("incomplete",): 1, ("bad_date",): 1}


def test_reload_month_is_idempotent_and_preserves_other_partitions(spark, warehouse):
    march = {"flight_dt": "3/1/2024"}
    invalid_rows = [
        {"flight_dt": "?"},
        {"carrier_code": "TOOLONG"},
        march | {"carrier_code": "TOOLONG"},
    ]
    warehouse.replace(
        tables.RAW_FLIGHTS, make_raw_flights(spark, {}, march, *invalid_rows)
    )
    flights.refresh_staged_flights(warehouse)
    january_files = warehouse.read(tables.STAGED_FLIGHTS, ["2024-01"]).inputFiles()
    late_row = {"dest_code": "SLC"}
    warehouse.append(
        tables.RAW_FLIGHTS, make_raw_flights(spark, late_row, march | late_row)
    )
    corrupt_input_files(warehouse.read(tables.RAW_FLIGHTS, ["2024-01"]))
    for _ in range(2):
        flights.reload_month(warehouse, 2024, 3)
    assert collect_multiset(
        warehouse.read(tables.STAGED_FLIGHTS), "dest_airport_dk"
    ) == {
        ("DEN",): 2,
        ("SLC",): 1,
    }
    assert (
        warehouse.read(tables.STAGED_FLIGHTS, ["2024-01"]).inputFiles() == january_files
    )
    assert warehouse.read("stg.flights_rejected").count() == 3


def test_late_reading_updates_effective_to_in_earlier_partition(spark, warehouse):
    def merge(*days: str):
        readings = (
            {"local_time": f"{day}.2024 00:00", "p": Decimal("765.0")} for day in days
        )
        changes_df = weather_changes.merge_readings(
            warehouse, make_raw_readings(spark, *readings), Load(), Scratch(spark)
        )
        return set(
            collect_rows(
                changes_df,
                "effective_from_dttm",
                "old_effective_to_dttm",
                "effective_to_dttm",
            )
        )

    merge("01.01", "01.06")
    june_files = warehouse.read(tables.WEATHER_HISTORY, ["2024-06"]).inputFiles()
    assert merge("01.03", "01.06") == {
        (
            local_datetime("01-01 00:00"),
            local_datetime("05-31 23:59:59.999"),
            local_datetime("02-29 23:59:59.999"),
        ),
        (local_datetime("03-01 00:00"), None, local_datetime("05-31 23:59:59.999")),
    }
    assert merge("01.03") == set()
    assert warehouse.read(tables.WEATHER_HISTORY).count() == 3
    assert (
        warehouse.read(tables.WEATHER_HISTORY, ["2024-06"]).inputFiles() == june_files
    )


def test_incremental_merge_matches_full_refresh(spark, warehouse):
    batches = [make_sparse_readings(seed, 90) for seed in range(3)]
    for batch in batches:
        raw_df = make_raw_readings(spark, *batch)
        weather_changes.merge_readings(warehouse, raw_df, Load(), Scratch(spark))
    staged_df = weather.stage_weather(
        make_raw_readings(spark, *sum(batches, []))
    ).accepted
    stored_df = warehouse.read(tables.WEATHER_HISTORY).drop("processed_dttm")
    assert collect_multiset(stored_df) == collect_multiset(
        weather.build_weather_history(staged_df).accepted
    )


def test_late_reading_affects_only_its_day_and_reads_only_nearby_partitions(
    spark, warehouse
):
    times = (local_datetime("01-01 03:00") + timedelta(hours=6 * n) for n in range(700))
    build_weather(
        warehouse, ({"local_time": f"{time:%d.%m.%Y %H:%M}"} for time in times)
    )
    corrupt_input_files(
        warehouse.read(tables.WEATHER_HISTORY, ["2024-01", "2024-04", "2024-06"])
    )
    late_df = weather.stage_weather(
        make_raw_readings(spark, {"local_time": "01.03.2024 12:00"})
    ).accepted
    affected_df, boundaries_df = weather_changes.get_affected_versions_and_boundaries(
        warehouse, late_df, Scratch(spark)
    )
    starts = sorted(start for (start,) in collect_rows(affected_df, "local_time"))
    assert (len(starts), starts[0], starts[-1]) == (
        5,
        local_datetime("02-29 21:00"),
        local_datetime("03-01 21:00"),
    )
    assert collect_rows(boundaries_df) == [("KJAC", local_datetime("03-02 03:00"))]


def test_retraction_retried_after_interrupts_matches_build_without_retracted_loads(
    spark, tmp_path
):
    readings = make_sparse_readings(0, 400)
    start = utc_datetime("05-01 00:00")
    end = utc_datetime("05-20 00:00")
    warehouse = build_weather(Warehouse(spark, str(tmp_path / "all")), readings)
    for table_name in ("stg.weather", "ods.weather", "nothing"):
        with suppress(KeyboardInterrupt):
            writer = interrupt_before_publish(warehouse, table_name)
            weather_changes.retract_loads(writer, start, end, Scratch(spark))
    remaining = [reading for reading in readings if reading["processed_dttm"] != start]
    expected = build_weather(Warehouse(spark, str(tmp_path / "remaining")), remaining)
    assert snapshot_tables(warehouse) == snapshot_tables(expected)


def test_append_month_matches_full_build_after_interrupts_and_replay(
    spark, warehouse, tmp_path
):
    settings = write_sources(tmp_path / "in")
    unscheduled_line = FLIGHT_LINES[0].replace("0730", "")
    midnight_line = FLIGHT_LINES[4].replace("0615", "2400")
    write_file(
        tmp_path / "in/flights/ontime-2024-05.csv", [unscheduled_line, midnight_line]
    )
    write_file(tmp_path / "in/flights/silent-2024-05.csv", [])
    june_lines = [
        FLIGHT_LINES[0],
        FLIGHT_LINES[2].replace("ZZ", "YY"),
        FLIGHT_LINES[3].replace(",103,", ",999,"),
        unscheduled_line.replace("1/5/2024", "6/5/2024"),
        midnight_line.replace("2/29", "3/1").replace("2400", "0000"),
        *[FLIGHT_LINES[0].replace("1/5/2024", "?")] * 2,
    ]
    write_file(tmp_path / "in/flights/ontime-2024-06.csv", june_lines)
    build.build_warehouse(
        warehouse, replace(settings, flight_months=settings.period.months()[:5])
    )
    unchanged_df = warehouse.read(tables.COMPLETED_FLIGHTS).filter(
        "carrier_flight_num != '102'"
    )

    for table_name in ("stg.flights", "dds.completed_flights", "nothing", "nothing"):
        with suppress(KeyboardInterrupt):
            writer, location = (
                interrupt_before_publish(warehouse, table_name),
                settings.flight_location,
            )
            changes = append_flight_month(writer, location, "2024-06", Scratch(spark))
    expected = Warehouse(spark, str(tmp_path / "at once"))
    build.build_warehouse(expected, settings)
    assert snapshot_tables(warehouse) == snapshot_tables(expected) and all(
        df.isEmpty() for df in changes
    )
    assert collect_multiset(unchanged_df) < collect_multiset(
        warehouse.read(tables.COMPLETED_FLIGHTS)
    )


def test_rejected_rows_from_each_step_are_quarantined(
    spark, odd_extract, warehouse, monkeypatch
):
    monkeypatch.setattr(Extract, "new_warehouse", lambda _: warehouse)
    queries.merge_late_weather(spark, odd_extract)
    queries.reload_flight_month(spark, odd_extract)
    extract = Extract(spark, odd_extract)
    staged_df, malformed_df = weather.stage_weather(extract.raw(tables.RAW_WEATHER))
    loaded_filter = "processed_dttm < '2024-05-01 0:0:0Z' OR flight_date IS NULL OR month(flight_date) = 3"
    expected = {
        "stg.weather": malformed_df,
        "dds.h2_weather": weather.validate_staged_readings(staged_df).rejected,
        "stg.flights": flights.stage_flights(
            extract.raw(tables.RAW_FLIGHTS)
        ).rejected.filter(loaded_filter),
    }
    for table_name, rejected_df in expected.items():
        quarantined_df = warehouse.read(f"{table_name}_rejected")
        assert (
            quarantined_df.count() == rejected_df.count() > 0
            and rejected_df.exceptAll(quarantined_df).collect() == []
        )


def test_airport_history_tracks_updates_deletes_and_reinserts(spark, warehouse):
    for names in (
        {"A": "old", "B": "same"},
        {"A": "new"},
        {"A": "new"},
        {"A": "new", "B": "same"},
    ):
        snapshot = [{"ident": ident, "name": name} for ident, name in names.items()]
        airports.merge_airport_edition(
            warehouse, make_df(spark, tables.RAW_AIRPORTS.schema, snapshot)
        )
    columns = ["ident", "version_no", "name", "is_current_flg", "is_deleted_flg"]
    assert sorted(
        collect_rows(warehouse.read(airports.AIRPORT_VERSIONS), *columns)
    ) == [
        ("A", 1, "old", False, False),
        ("A", 2, "new", True, False),
        ("B", 1, "same", False, False),
        ("B", 2, "same", False, True),
        ("B", 3, "same", True, False),
    ]


def test_retraction_reports_old_hash_keys_without_selecting_them_in_affected_versions(
    spark, warehouse
):
    retracted_reading = {
        "local_time": "05.01.2024 07:00",
        "processed_dttm": utc_datetime("05-02 00:00"),
    }
    build_weather(warehouse, [{"p": Decimal("765.1"), "ff10": " 7"}, retracted_reading])
    old_keys = collect_multiset(warehouse.read(tables.WEATHER_HISTORY), "hash_key")
    staged_df = warehouse.read(tables.STAGED_WEATHER)
    scratch = Scratch(spark)
    affected_df, _ = weather_changes.get_affected_versions_and_boundaries(
        warehouse, staged_df, scratch
    )
    assert affected_df.columns == [*weather.READING_COLUMNS, "old_effective_to_dttm"]
    may_range = utc_datetime("05-01 00:00"), utc_datetime("06-01 00:00")
    assert (
        collect_multiset(
            weather_changes.retract_loads(warehouse, *may_range, scratch),
            "old_hash_key",
        )
        == old_keys
    )


def test_correction_is_deduplicated_only_against_matching_flight(
    spark, warehouse, monkeypatch
):
    reports = ({"carrier_flight_num": str(number)} for number in range(100, 120))
    corrections.merge_flight_reports(
        warehouse, make_raw_flights(spark, *reports), Load()
    )
    input_counts = []
    latest_per_flight = corrections.latest_per_flight

    def spy_latest_per_flight(reports_df):
        input_counts.append(reports_df.count())
        return latest_per_flight(reports_df)

    monkeypatch.setattr(corrections, "latest_per_flight", spy_latest_per_flight)
    correction = {"dep_delay_min": 5.0, "processed_dttm": utc_datetime("08-05 00:00")}
    corrections.merge_flight_reports(
        warehouse, make_raw_flights(spark, correction), Load()
    )
    stored_df = warehouse.read(corrections.LATEST_FLIGHTS)
    assert input_counts == [2] and collect_multiset(stored_df, "dep_delay_min") == {
        (None,): 19,
        (5,): 1,
    }
