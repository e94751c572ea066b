from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from airstrata.functions import clocks, keys, parsing, timestamps, values
from tests.samples import local_datetime, make_df, collect_rows, utc_datetime


def assert_maps(spark, function, input_type: str, expected: dict) -> None:
    df = make_df(spark, f"x {input_type}", [(value,) for value in expected])
    assert dict(collect_rows(df, "x", function(col("x")))) == expected


def test_parse_integer_accepts_only_signed_digits_within_range(spark):
    valid = {"0905": 905, " +7 ": 7, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        " ",
        "7.0",
        "7:30",
        "\t7",
        "7\n",
        "2147483648",
        "1e3",
        "٧",
        "- 7",
    ]
    assert_maps(spark, parsing.parse_integer, "string", valid | dict.fromkeys(invalid))


def test_parse_double_accepts_only_finite_values_in_standard_notation(spark):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "5.": 5.0, "1E3": 1000.0, "1e-999": 0.0}
    invalid = ["NaN", "Infinity", "1e999", "1,5", "1d", "0x1p3", ".", "e5", "1e"]
    assert_maps(spark, parsing.parse_double, "string", valid | dict.fromkeys(invalid))


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow(spark):
    valid = {
        "0.25": "0.3",
        "-0.25": "-0.3",
        "999.94": "999.9",
        "1e-999999999": "0",
        "0e99": "0",
    }
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(["999.95", "1000.0", "1,5", "1e999999999"])
    assert_maps(
        spark,
        lambda text: parsing.parse_decimal(text, "decimal(4,1)"),
        "string",
        expected,
    )


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parsing.parse_field(col("x"), "binary")


def test_parse_month_first_date_ignores_text_after_first_space(spark):
    valid = dict.fromkeys(
        ["1/5/2024 12:00:00 AM", "01/05/2024", "1/5/2024 ?\n"], date(2024, 1, 5)
    )
    invalid = [
        "2/30/2024",
        "13/1/2024",
        "1/5/24",
        "2024-01-05",
        " 1/5/2024",
        "1/5/0000",
        "",
    ]
    assert_maps(
        spark, parsing.parse_month_first_date, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_day_first_timestamp_returns_naive_timestamp(spark):
    valid = {
        "05.01.2024 06:00": local_datetime("01-05 06:00"),
        "10.3.2024 2:30:59": local_datetime("03-10 02:30:59"),
    }
    invalid = [
        "5.1.2024 24:00",
        "5.1.2024 6:5",
        "5.1.2024 6:00:60",
        "5.1.2024",
        "5.1.2024  6:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert_maps(spark, parsing.parse_day_first_timestamp, "string", expected)


def test_all_hhmm_values_match_python_datetime(spark):
    hhmm = col("id").cast("int")
    day = lit(date(2024, 3, 10))
    results = collect_rows(
        spark.range(-101, 2502),
        hhmm,
        clocks.format_clock(hhmm),
        clocks.clock_to_timestamp(day, hhmm),
        clocks.clock_to_timestamp(day, hhmm, legacy_minutes=True),
    )
    for value, *actual in results:
        hour, minute = divmod(value, 100)
        time = local_datetime("03-10 00:00") + timedelta(hours=hour, minutes=minute)
        expected = [
            f"{hour:02d}:{minute:02d}",
            time,
            time.replace(minute=0) if minute < 10 else time,
        ]
        assert actual == (
            expected if 0 <= value <= 2400 and minute < 60 else [None] * 3
        )


def test_next_clock_occurrence_is_on_same_or_next_day(spark):
    expected = {
        2350: local_datetime("01-05 23:50"),
        2400: local_datetime("01-06 00:00"),
        2349: local_datetime("01-06 23:49"),
        975: None,
    }
    reference_time = timestamps.wall_clock_literal("2024-01-05 23:50")
    assert_maps(
        spark,
        lambda hhmm: clocks.next_clock_occurrence(hhmm, reference_time),
        "int",
        expected,
    )


def test_to_instant_uses_standard_offset_in_dst_gap(spark):
    expected = {
        local_datetime("03-10 01:59"): utc_datetime("03-10 08:59"),
        local_datetime("03-10 02:30"): utc_datetime("03-10 09:30"),
        local_datetime("03-10 03:00"): utc_datetime("03-10 09:00"),
    }
    assert_maps(
        spark,
        lambda t: timestamps.to_instant(t, "America/Denver"),
        "timestamp_ntz",
        expected,
    )


def test_floor_and_ceil_handle_pre_epoch_timestamps(spark):
    time = timestamps.wall_clock_literal("1969-12-31 22:00:01")
    rounded = timestamps.floor_time(time, timestamps.HOUR), timestamps.ceil_time(
        time, timestamps.HOUR
    )
    assert collect_rows(spark.range(1), *rounded) == [
        (datetime(1969, 12, 31, 22), datetime(1969, 12, 31, 23))
    ]


def test_floats_round_half_even_and_decimals_round_half_up(spark):
    half_even = {2.5: 2, 3.5: 4, -2.5: -2}
    assert_maps(spark, lambda x: values.coerce(x, "double", "int"), "double", half_even)
    assert_maps(
        spark, values.round_half_even, "double", half_even | {2147483647.5: None}
    )
    half_up = {Decimal("2.5"): 3, Decimal("-2.5"): -3, Decimal("2.4"): 2}
    assert_maps(
        spark,
        lambda x: values.coerce(x, "decimal(4,1)", "int"),
        "decimal(4,1)",
        half_up,
    )


def test_flag_to_boolean_is_false_only_for_zero(spark):
    assert_maps(
        spark,
        values.flag_to_boolean,
        "double",
        {0.0: False, 1.0: True, 2.0: True, None: True},
    )


def test_text_length_counts_code_points_without_trailing_spaces(spark):
    assert_maps(
        spark, values.text_length, "string", {"ab  ": 2, " ab\t": 4, "\U0001f6eb": 1}
    )


def test_keys_do_not_collide_for_rows_with_same_concatenation(spark):
    strings = [None, "", "a", "b", "ab", ",", '"', '","', '""']
    pairs_df = make_df(
        spark, "a string, b string", [(a, b) for a in strings for b in strings]
    )
    key_columns = col("a"), col("b")
    hashes, ids = zip(
        *collect_rows(
            pairs_df, keys.row_hash(*key_columns), keys.content_uuid(*key_columns)
        )
    )
    assert len(set(hashes)) == len(set(ids)) == len(strings) ** 2
    assert hashlib.md5(b'"a",').hexdigest() in hashes
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 8 for text in ids
    )


def test_content_uuid_normalizes_negative_zero(spark):
    zeros_df = make_df(spark, "x double", [(0.0,), (-0.0,)])
    assert len(set(collect_rows(zeros_df, keys.content_uuid(col("x"))))) == 1
