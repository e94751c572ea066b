"""End-to-end tests that build every layer from sample files and check hand-computed results."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import urlparse

import pytest

from airstrata import cli, tables
from airstrata.marts.publish import get_mart_definitions, refresh_marts
from airstrata.models.publish import model_marts
from airstrata.plans import build
from airstrata.settings import Period
from airstrata.sources.folders import Folder
from airstrata.sources.scratch import get_checkpoint_dir
from airstrata.warehouse import Warehouse
from tests.samples import (
    WEATHER_LINES,
    local_datetime,
    collect_multiset,
    collect_rows,
    utc_datetime,
    write_file,
    write_sources,
)

RUN_TIME = utc_datetime("08-01 12:00")
OPEN_END = datetime(5998, 12, 31, 23, 59, 59, 999000)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("build")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    build.build_warehouse(warehouse, write_sources(base_dir, run_time=RUN_TIME))
    return warehouse


@pytest.fixture
def copy(spark, built, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(shutil.copytree(urlparse(built.root.uri).path, tmp_path / "copy"))
    )


def test_table_row_counts(built):
    assert dict(
        collect_rows(build.summarize_tables(built), "table_name", "row_count")
    ) == {
        "ods.flights": 8,
        "ods.airports_data": 5,
        "ods.weather": 4,
        "stg.flights": 6,
        "stg.airports_data": 4,
        "stg.weather": 3,
        "dds_dict.dict_airports": 4,
        "dds.h2_weather": 3,
        "dds.completed_flights": 3,
        "dds.cancelled_flights": 2,
    }


def test_completed_flights(built):
    completed_df = built.read(tables.COMPLETED_FLIGHTS).orderBy("carrier_flight_num")
    assert collect_rows(completed_df, *tables.FLIGHT_CLOCK_COLUMNS) == [
        (
            utc_datetime("01-05 07:30"),
            utc_datetime("01-05 07:45"),
            utc_datetime("01-05 07:55"),
            utc_datetime("01-05 09:10"),
        ),
        (
            utc_datetime("01-01 09:05"),
            utc_datetime("01-01 09:07"),
            utc_datetime("01-01 09:15"),
            utc_datetime("01-01 10:01"),
        ),
        (
            utc_datetime("06-30 23:50"),
            utc_datetime("07-01 00:00"),
            utc_datetime("06-30 00:12"),
            utc_datetime("06-30 01:15"),
        ),
    ]
    delay_columns = [
        "dep_delay_min",
        "arr_delay_min",
        "weather_delay_min",
        "late_aircraft_min",
    ]
    assert collect_rows(
        completed_df, "carrier_flight_num", *delay_columns, "processed_dttm"
    ) == [
        ("101", 15, 20, 15, 0, RUN_TIME),
        ("102", 2, 4, 0, 0, RUN_TIME),
        ("103", 10, 10, 0, 0, RUN_TIME),
    ]
    assert completed_df.join(built.read(tables.STAGED_FLIGHTS), "flight_id").isEmpty()


def test_cancelled_flights(built):
    columns = [
        "carrier_flight_num",
        "scheduled_dep_tm",
        "cancellation_code",
        "cancellation_reason",
    ]
    assert set(collect_rows(built.read(tables.CANCELLED_FLIGHTS), *columns)) == {
        ("104", local_datetime("02-29 06:15"), "B", "Weather"),
        ("105", local_datetime("03-02 12:00"), None, "Unknown"),
    }


def test_airports(built):
    dictionary_rows = collect_rows(
        built.read(tables.AIRPORT_DICTIONARY), "name", "iata_code"
    )
    assert {('Jackson "Test", Field', "JAC"), ("Ranch Pad", None)} < set(
        dictionary_rows
    )
    raw_rows = collect_rows(
        built.read(tables.RAW_AIRPORTS), "longitude_deg", "continent"
    )
    assert (Decimal("-110.737701"), "NA") in raw_rows


def test_weather_history(built):
    history_df = built.read(tables.WEATHER_HISTORY).orderBy(
        "airport_rk", "effective_from_dttm"
    )
    assert collect_rows(
        history_df,
        "airport_rk",
        "effective_from_dttm",
        "effective_to_dttm",
        "is_current_flg",
    ) == [
        (
            "KJAC",
            local_datetime("01-05 06:00"),
            local_datetime("01-05 06:59:59.999"),
            False,
        ),
        ("KJAC", local_datetime("01-05 07:00"), OPEN_END, True),
        ("KLAR", local_datetime("01-05 06:30"), OPEN_END, True),
    ]
    assert collect_rows(
        history_df,
        "air_temperature",
        "horiz_vision",
        "wind_speed_10_m",
        "description_rain",
    ) == [
        (-3, 3, None, "Snow; mist"),
        (1, 16, 12, None),
        (1, 0, None, None),
    ]


def test_resuming_completed_build_is_noop(built):
    assert build.resume_build(built) == []


def test_table_failure_preserves_data_and_skips_only_downstream_tables(copy, tmp_path):
    settings = write_sources(tmp_path, origins=["DEN"])
    write_file(tmp_path / "airports.csv", ["a line that is cut off"])
    write_file(tmp_path / "weather" / "KRIW.csv", WEATHER_LINES["KLAR"])
    with pytest.raises(build.BuildFailedError) as exc_info:
        build.build_warehouse(copy, settings)
    downstream_tables = [
        tables.STAGED_AIRPORTS,
        tables.AIRPORT_DICTIONARY,
        tables.COMPLETED_FLIGHTS,
        tables.CANCELLED_FLIGHTS,
    ]
    assert list(exc_info.value.errors) == [tables.RAW_AIRPORTS]
    assert exc_info.value.stopped == downstream_tables
    assert copy.read(tables.COMPLETED_FLIGHTS).count() == 3
    assert copy.read(tables.WEATHER_HISTORY).count() == 4

    write_sources(tmp_path)
    assert build.resume_build(copy) == [tables.RAW_AIRPORTS, *downstream_tables]
    assert collect_rows(copy.read(tables.COMPLETED_FLIGHTS), "carrier_flight_num") == [
        ("107",)
    ]
    assert copy.read(tables.STAGED_FLIGHTS).count() == 6


def test_header_only_files_produce_empty_tables_with_declared_schemas(
    warehouse, tmp_path
):
    settings = write_sources(tmp_path / "in")
    for path in tmp_path.glob("in/**/*.csv"):
        write_file(path, [])
    build.build_warehouse(warehouse, settings)
    for table in build.ALL_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
    assert set(collect_rows(build.summarize_tables(warehouse), "row_count")) == {(0,)}


def test_period_spans_years_and_rejects_reversed_dates():
    assert Period(date(2023, 11, 30), date(2024, 1, 1)).months() == [
        "2023-11",
        "2023-12",
        "2024-01",
    ]
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_marts_refresh_in_dependency_order(copy):
    refreshed = refresh_marts(copy, get_mart_definitions(), ["delay_by_weather"])
    assert refreshed == ["departure_weather", "delay_by_weather"]
    mart_rows = collect_rows(copy.read("dm.delay_by_weather"))
    # Flight 101 was delayed and flight 105 was cancelled; both join to KJAC's latest reading.
    assert ("JAC", "good", "light", 2, 1, 1, 15.0) in mart_rows
    with pytest.raises(ValueError, match="no mart"):
        refresh_marts(copy, get_mart_definitions(), ["delay_by_horoscope"])


def test_all_marts_build_from_stored_tables(copy):
    definitions = get_mart_definitions() | model_marts(score_from=date(2024, 6, 1))
    checkpoint_dir = Folder(copy.spark, get_checkpoint_dir(copy.spark))
    checkpoints_before = checkpoint_dir.names()
    refresh_marts(copy, definitions)
    assert checkpoint_dir.names() == checkpoints_before
    assert copy.table_names("dm") == sorted(f"dm.{name}" for name in definitions)


def test_cli_builds_and_queries_warehouse(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    root = str(tmp_path / "warehouse")
    cli.main(["build", root, "--airports", write_sources(tmp_path).airport_location])
    cli.main(
        ["sql", root, "SELECT name FROM dds_dict.dict_airports WHERE iata_code = 'LAR'"]
    )
    assert "Laramie Field" in capsys.readouterr().out


def test_cli_appends_and_retracts_data(warehouse, tmp_path, monkeypatch):
    def run_cli(command, *args):
        cli.main([command, warehouse.root.uri, *map(str, args)])

    monkeypatch.setattr(cli, "create_session", lambda: warehouse.spark)
    sources = write_sources(tmp_path / "in")
    (tmp_path / "stations.txt").write_text("KLAR=KLAR.csv\n")
    run_cli(
        "build",
        *("--airports", sources.airport_location),
        *("--flights", sources.flight_location, "--flight-months", "2024-01"),
        *(
            "--weather",
            sources.weather_location,
            "--station-files",
            tmp_path / "stations.txt",
        ),
    )
    run_cli("append-month", sources.flight_location, "2024-02")
    run_cli("append-weather", sources.weather_location)
    assert warehouse.read(tables.CANCELLED_FLIGHTS).count() == 2
    assert collect_multiset(warehouse.read(tables.RAW_WEATHER), "station") == {
        ("KJAC",): 3,
        ("KLAR",): 1,
    }
    run_cli("retract-weather", "2000-01-01", "3000-01-01")
    assert warehouse.read(tables.WEATHER_HISTORY).isEmpty()
