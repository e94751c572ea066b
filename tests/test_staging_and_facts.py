"""Edge-case tests for the staging and fact table rules. Invalid values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from airstrata import tables
from airstrata.plans import audits, facts, flights, weather
from airstrata.plans.quarantine import RowsRejectedError
from airstrata.settings import Period
from tests.samples import (
    local_datetime,
    collect_multiset,
    make_df,
    make_raw_flights,
    make_raw_readings,
    collect_rows,
    utc_datetime,
)


def make_staged_flights(spark, *overrides):
    return flights.stage_flights(make_raw_flights(spark, *overrides)).accepted


def dictionary(spark, *iata_codes):
    return make_df(
        spark,
        tables.AIRPORT_DICTIONARY.schema,
        [{"iata_code": code} for code in iata_codes],
    )


def test_rejection_reason_is_first_failed_rule(spark):
    too_long = {"carrier_code": "TOOLONG"}
    bad_number = too_long | {"distance": float("nan")}
    bad_time = bad_number | {"wheels_on_tm": "7:30"}
    date_cases = [
        bad_time | {"flight_dt": text} for text in ("2/30/2024", "7/1/2024", None)
    ]
    accepted_df, rejected_df = flights.stage_flights(
        make_raw_flights(spark, too_long, bad_number, bad_time, *date_cases)
    )
    assert accepted_df.isEmpty()
    assert sorted(collect_rows(rejected_df, "reason")) == [
        ("bad_clock",),
        ("bad_date",),
        ("bad_number",),
        ("too_long",),
    ]


def test_staging_filters_by_given_period(spark):
    raw_df = make_raw_flights(spark, {"flight_dt": "12/31/2023"}, {})
    accepted_df = flights.stage_flights(raw_df, Period.of_month(2023, 12)).accepted
    assert collect_rows(accepted_df, "flight_date") == [(date(2023, 12, 31),)]


def test_flights_equal_only_after_rounding_keep_distinct_ids(spark):
    overrides = [{"dep_delay_min": minutes} for minutes in (2.4, 2.5, 2.5)]
    ids, minutes = zip(
        *collect_rows(
            make_staged_flights(spark, *overrides), "flight_id", "dep_delay_min"
        )
    )
    assert minutes == (2, 2) and len(set(ids)) == 2


def test_strict_refresh_keeps_existing_table_and_quarantines_rejected_rows(
    spark, warehouse
):
    warehouse.replace(tables.RAW_FLIGHTS, make_raw_flights(spark, {}))
    flights.refresh_staged_flights(warehouse, strict=True)
    warehouse.append(
        tables.RAW_FLIGHTS,
        make_raw_flights(spark, {"flight_dt": "?"}, {"dest_code": "SLC"}),
    )
    with pytest.raises(RowsRejectedError):
        flights.refresh_staged_flights(warehouse, strict=True)
    assert warehouse.read(tables.STAGED_FLIGHTS).count() == 1
    quarantine_df = warehouse.read("stg.flights_rejected")
    assert collect_rows(quarantine_df, "reason", "flight_dt") == [("bad_date", "?")]
    assert set(tables.RAW_FLIGHTS.columns) < set(quarantine_df.columns)


def test_all_rows_with_duplicate_key_are_rejected_regardless_of_carrier(spark):
    midnight = {"carrier_flight_num": "7", "scheduled_dep_tm": "2400"}
    next_day = midnight | {
        "flight_dt": "1/6/2024",
        "scheduled_dep_tm": "0",
        "carrier_code": "ZY",
    }
    bad_time = {"carrier_code": "ZY", "wheels_on_tm": "0975"}
    staged_df = make_staged_flights(spark, midnight, next_day, {}, bad_time)
    accepted_df, rejected_df = facts.completed_flights(staged_df, dictionary(spark))
    assert collect_rows(accepted_df, "carrier_flight_num", "wheels_on_tm") == [
        ("101", None)
    ]
    assert collect_multiset(rejected_df, "reason") == {
        ("shared_key",): 2,
        ("bad_clock",): 1,
    }


def test_ambiguous_origin_fans_out_and_only_null_keys_are_accepted(spark):
    staged_df = make_staged_flights(spark, {}, {"carrier_flight_num": None})
    accepted_df, rejected_df = facts.completed_flights(
        staged_df, dictionary(spark, "JAC", "JAC", "DEN")
    )
    assert collect_rows(accepted_df, "carrier_flight_num") == [(None,), (None,)]
    assert collect_rows(rejected_df, "reason", "candidates") == [("shared_key", 2)]


def test_completed_flight_times_are_parsed_in_given_time_zone(spark):
    result = facts.completed_flights(
        make_staged_flights(spark, {}), dictionary(spark), time_zone="America/Denver"
    )
    assert collect_rows(result.accepted, "scheduled_dep_tm") == [
        (utc_datetime("01-05 14:30"),)
    ]


def test_legacy_minutes_applies_to_cancelled_flights(spark):
    overrides = [
        {"cancelled_flg": 1.0, "scheduled_dep_tm": t}
        for t in ("901", "905", "1007", "2405")
    ]
    accepted_df, rejected_df = facts.cancelled_flights(
        make_staged_flights(spark, *overrides), dictionary(spark), legacy_minutes=True
    )
    assert collect_rows(accepted_df, "scheduled_dep_tm") == [
        (local_datetime("01-05 10:00"),)
    ]
    assert collect_multiset(rejected_df, "reason") == {
        ("shared_key",): 2,
        ("bad_clock",): 1,
    }


def test_last_reading_in_sort_order_is_effective_on_timestamp_tie(spark):
    raw_df = make_raw_readings(
        spark, {"t": None}, {"t": Decimal("9.0")}, {"local_time": "06.01.2024 00:00"}
    )
    history_df = weather.build_weather_history(
        weather.stage_weather(raw_df).accepted
    ).accepted
    assert set(
        collect_rows(
            history_df.filter("NOT is_current_flg"),
            "air_temperature",
            "effective_to_dttm",
        )
    ) == {
        (9, local_datetime("01-05 05:59:59.999")),
        (None, local_datetime("01-05 23:59:59.999")),
    }


def test_weather_history_audit_detects_missing_version(spark):
    raw_df = make_raw_readings(
        spark, *({"local_time": f"05.01.2024 0{hour}:00"} for hour in (1, 2, 3))
    )
    history_df = weather.build_weather_history(
        weather.stage_weather(raw_df).accepted
    ).accepted
    audit_df = audits.audit_weather_history(
        history_df.filter("hour(effective_from_dttm) <> 2")
    )
    assert collect_rows(audit_df, "versions", "current_versions", "broken_links") == [
        (2, 1, 1)
    ]
