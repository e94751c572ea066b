"""Tests for loading raw files from disk. The corrupt lines are synthetic."""

from __future__ import annotations

import gzip
from itertools import count

import pytest

from airstrata import tables
from airstrata.plans import raw
from airstrata.plans.station_files import append_weather, load_listed_weather
from airstrata.warehouse import Warehouse
from tests.samples import (
    AIRPORT_LINES,
    FLIGHT_LINES,
    WEATHER_LINES,
    collect_multiset,
    count_jobs,
    collect_rows,
    write_file,
)


def test_missing_and_malformed_flight_files_are_skipped_and_logged(
    warehouse, tmp_path, caplog
):
    write_file(tmp_path / "in/x-2023-01.csv", FLIGHT_LINES[:2])
    write_file(
        tmp_path / "in/x-2023-02.csv",
        [FLIGHT_LINES[0], FLIGHT_LINES[0].replace("406", "abc")],
    )
    write_file(tmp_path / "in/x-2023-03.csv", [])
    write_file(tmp_path / "in/x-2023-05.csv", FLIGHT_LINES)
    raw.load_flights(warehouse, str(tmp_path / "in"), year=2023, months=[1, 2, 3, 4])

    assert collect_multiset(warehouse.read(tables.RAW_FLIGHTS), "file_name") == {
        ("x-2023-01.csv",): 2
    }
    assert sorted(collect_rows(warehouse.read("ods.flights_files"))) == [
        ("x-2023-01.csv", "loaded", 2, 0, None, 2),
        ("x-2023-02.csv", "rejected", 2, 1, 3, 0),
        ("x-2023-03.csv", "loaded", 0, 0, None, 0),
        ("x-2023-04.csv", "missing", 0, 0, None, 0),
    ]
    assert "x-2023-02.csv is rejected at line 3" in caplog.text
    assert "x-2023-04.csv is missing" in caplog.text

    with pytest.raises(raw.LoadFailedError):
        raw.load_flights(warehouse, str(tmp_path / "in"), year=2023, months=[2, 4])
    with pytest.raises(raw.LoadFailedError):
        raw.load_flight_months(
            warehouse, str(tmp_path / "in"), ["2023-04", "2023-05"], strict=True
        )
    assert warehouse.read(tables.RAW_FLIGHTS).count() == 2


def test_initial_flight_load_fails_without_matching_files(warehouse, tmp_path):
    write_file(tmp_path / "in/notes.txt", [])
    with pytest.raises(raw.LoadFailedError):
        raw.load_flights(warehouse, str(tmp_path / "in"), year=2024, months=[1])
    assert not warehouse.exists(tables.RAW_FLIGHTS)


def test_malformed_airport_file_leaves_table_unchanged(warehouse, tmp_path):
    write_file(tmp_path / "good.csv", AIRPORT_LINES)
    write_file(tmp_path / "bad.csv", [*AIRPORT_LINES, AIRPORT_LINES[0] + ","])
    raw.load_airports(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(raw.LoadFailedError):
        raw.load_airports(warehouse, str(tmp_path / "bad.csv"))
    assert collect_multiset(warehouse.read(tables.RAW_AIRPORTS), "file_name") == {
        ("good.csv",): 5
    }


def test_malformed_station_file_fails_only_its_folder(warehouse, tmp_path, caplog):
    write_file(tmp_path / "in/a/KJAC.csv", WEATHER_LINES["KJAC"])
    write_file(
        tmp_path / "in/a/KLAR.csv", [WEATHER_LINES["KLAR"][0].replace("1.4", "1,5")]
    )
    write_file(tmp_path / "in/b/KLAR.csv", WEATHER_LINES["KLAR"])
    raw.load_weather(warehouse, str(tmp_path / "in"))
    assert collect_rows(warehouse.read(tables.RAW_WEATHER), "station", "ff10") == [
        ("KLAR", None)
    ]
    assert "a/KLAR.csv is rejected at line 2" in caplog.text


def test_retry_appends_only_uncommitted_files(spark, warehouse, tmp_path):
    def interrupt_load(table, _):
        if table is tables.RAW_WEATHER and warehouse.exists(table):
            raise KeyboardInterrupt

    location = str(tmp_path / "in")
    for station, lines in WEATHER_LINES.items():
        write_file(tmp_path / "in" / f"{station}.csv", lines)
    with pytest.raises(KeyboardInterrupt):
        append_weather(
            Warehouse(spark, warehouse.root.uri, interrupt_load), location, ["KJAC"]
        )
    assert collect_multiset(warehouse.read(tables.RAW_WEATHER), "station") == {
        ("KJAC",): 3
    }
    assert [append_weather(warehouse, location) for _ in range(2)] == [1, 0]
    assert collect_multiset(warehouse.read(tables.RAW_WEATHER), "station") == {
        ("KJAC",): 3,
        ("KLAR",): 1,
    }


@pytest.mark.parametrize("commits", range(4))
def test_interrupted_load_keeps_only_committed_files(
    spark, warehouse, tmp_path, commits
):
    def interrupt_load(table, _, attempt_counter=count()):
        if table is tables.RAW_WEATHER and next(attempt_counter) == commits:
            raise KeyboardInterrupt

    for station in "ABCD":
        write_file(tmp_path / "in" / f"{station}.csv", WEATHER_LINES["KJAC"])
    with pytest.raises(KeyboardInterrupt):
        append_weather(
            Warehouse(spark, warehouse.root.uri, interrupt_load), str(tmp_path / "in")
        )
    station_counts = collect_multiset(
        warehouse.read_or_empty(tables.RAW_WEATHER), "station"
    )
    assert list(station_counts.values()) == [3] * commits
    assert append_weather(warehouse, str(tmp_path / "in")) == 4 - commits
    assert collect_multiset(warehouse.read(tables.RAW_WEATHER), "station") == {
        (s,): 3 for s in "ABCD"
    }
    assert collect_multiset(warehouse.read("ods.weather_files"), "status") == {
        ("loaded",): 4
    }
    for superseded in warehouse.superseded_locations(tables.RAW_WEATHER):
        assert not any(
            active.startswith(superseded)
            for active in warehouse.locations(tables.RAW_WEATHER)
        )


@pytest.mark.parametrize("first_load", [append_weather, raw.load_weather])
def test_retry_does_not_reread_committed_files(warehouse, tmp_path, first_load):
    path = tmp_path / "in" / "KLAR.gz"
    write_file(path, WEATHER_LINES["KLAR"])
    path.write_bytes(gzip.compress(path.read_bytes()))
    first_load(warehouse, str(path.parent))
    path.write_bytes(b"reading this as gzip would fail")
    assert append_weather(warehouse, str(path.parent)) == 0
    assert warehouse.read(tables.RAW_WEATHER).count() == 1


def test_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_load_jobs(num_files):
        for i in range(num_files):
            write_file(tmp_path / f"in{num_files}" / f"{i}.csv", WEATHER_LINES["KLAR"])
        warehouse = Warehouse(spark, str(tmp_path / f"warehouse{num_files}"))
        return count_jobs(
            spark, lambda: append_weather(warehouse, str(tmp_path / f"in{num_files}"))
        )

    assert count_load_jobs(25) == count_load_jobs(10)


def test_loads_only_listed_files_under_mapped_station_codes(
    warehouse, tmp_path, caplog
):
    write_file(tmp_path / "in/latest.txt", WEATHER_LINES["KJAC"])
    write_file(tmp_path / "in/KJAC.csv.bak", WEATHER_LINES["KJAC"])
    write_file(tmp_path / "in/KLAR.csv", ["cut off"])
    manifest = {"KJAC": "latest.txt", "KLAR": "KLAR.csv", "KRIW": "KRIW.csv"}
    load_listed_weather(warehouse, str(tmp_path / "in"), manifest)
    assert sorted(
        collect_rows(warehouse.read("ods.weather_files"), "file_name", "status")
    ) == [
        ("KJAC.csv.bak", "unlisted"),
        ("KLAR.csv", "rejected"),
        ("KRIW.csv", "missing"),
        ("latest.txt", "loaded"),
    ]
    assert {
        record.message for record in caplog.records if record.levelname == "ERROR"
    } == {
        "ods.weather: KLAR.csv of station KLAR is rejected at line 2",
        "ods.weather: KRIW.csv of station KRIW is missing",
    }
    with pytest.raises(raw.LoadFailedError):
        load_listed_weather(
            warehouse, str(tmp_path / "in"), manifest | {"X": "latest.txt"}, True
        )
    assert collect_multiset(warehouse.read(tables.RAW_WEATHER), "station") == {
        ("KJAC",): 3
    }
    load_listed_weather(
        warehouse, str(tmp_path / "in"), {"KGCC": "latest.txt"}, strict=True
    )
    assert collect_multiset(warehouse.read(tables.RAW_WEATHER), "station") == {
        ("KGCC",): 3
    }


def test_file_error_logging_is_not_truncated(warehouse, tmp_path, caplog):
    write_file(tmp_path / "in/good-2024-01.csv", FLIGHT_LINES)
    for feed in range(120):
        write_file(tmp_path / f"in/{feed}-2024-01.csv", ["cut off"])
    raw.load_flights(warehouse, str(tmp_path / "in"), year=2024, months=[1, 2])
    for feed in range(120):
        assert f" {feed}-2024-01.csv is rejected at line 2" in caplog.text
        assert f" {feed}-2024-02.csv is missing" in caplog.text


def test_hidden_files_ignored_by_spark_are_reported(warehouse, tmp_path, caplog):
    hidden_files = ["_late-2024-01.csv", "deep/er/.late-2024-01.csv"]
    for name in [
        *hidden_files,
        "_old/x-2024-01.csv",
        "x-2024-01.csv",
        "_SUCCESS",
        "_x-2023-01.csv",
    ]:
        write_file(tmp_path / "in" / name, FLIGHT_LINES)
    with pytest.raises(raw.LoadFailedError):
        raw.load_flight_months(
            warehouse, str(tmp_path / "in"), ["2024-01"], strict=True
        )
    reported_df = warehouse.read("ods.flights_files").filter("status = 'hidden'")
    assert {name for (name,) in collect_rows(reported_df, "file_name")} == {
        *hidden_files,
        "_old/",
    }
    assert "_late-2024-01.csv is skipped" in caplog.text


@pytest.mark.parametrize("multiline", [False, True])
def test_special_characters_are_preserved_in_all_formats(
    warehouse, tmp_path, multiline
):
    texts = ["a\uffffb", "plain", "\ufeffa", "a\0b", "\uffff"]
    fields = [*texts, *(f'"{text}"' for text in texts), *['"two\nlines"'] * multiline]
    sources = {
        "flights/x-2024-01.csv": (
            FLIGHT_LINES[0],
            "N1",
            tables.RAW_FLIGHTS,
            "tail_num",
        ),
        "airports/x.csv": (
            AIRPORT_LINES[2],
            "Laramie Field",
            tables.RAW_AIRPORTS,
            "name",
        ),
        "weather/x.csv": (WEATHER_LINES["KLAR"][0], '"Calm"', tables.RAW_WEATHER, "dd"),
    }
    for name, (line, placeholder, _, _) in sources.items():
        write_file(
            tmp_path / name, [line.replace(placeholder, field) for field in fields]
        )
    raw.load_flights(
        warehouse, str(tmp_path / "flights"), 2024, [1], multiline=multiline
    )
    raw.load_airports(warehouse, str(tmp_path / "airports"), multiline=multiline)
    raw.load_weather(warehouse, str(tmp_path / "weather"), multiline=multiline)
    for _, _, table, column in sources.values():
        stored_values = [
            text for (text,) in collect_rows(warehouse.read(table), column)
        ]
        assert sorted(stored_values) == sorted(field.strip('"') for field in fields)
