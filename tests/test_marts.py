"""Edge-case tests for each mart, using synthetic input and hand-calculated expected rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from airstrata import tables
from airstrata.marts import departures, network, performance, rotations, stations
from airstrata.plans import weather
from airstrata.settings import Period
from tests.samples import (
    local_datetime,
    make_df,
    make_raw_flights,
    collect_rows,
    utc_datetime,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
COLUMN_ALIASES = {
    "day": "flight_date",
    "clock": "scheduled_dep_tm",
    "origin": "origin_airport_dk",
    "dest": "dest_airport_dk",
    "delay": "dep_delay_min",
    "cancelled": "cancelled_flag",
}


def january(day: int) -> date:
    return JANUARY.replace(day=day)


def collect_sorted(df, columns: str) -> list[tuple]:
    return collect_rows(df.select(columns.split()).orderBy(columns.split()))


@pytest.fixture
def flights(spark):
    """Return a staged flights factory that overrides defaults in the given columns.

    The default is a non-cancelled flight from JAC on 5 January at noon.
    """

    def make_flights(columns: str, *rows):
        defaults = dict(
            zip(COLUMN_ALIASES.values(), (january(5), 1200, "JAC", "DEN", None, False))
        )
        column_names = [COLUMN_ALIASES.get(name, name) for name in columns.split()]
        records = (defaults | dict(zip(column_names, row)) for row in rows)
        return make_df(spark, tables.STAGED_FLIGHTS.schema, records)

    return make_flights


@pytest.fixture
def readings(spark):
    """Return a KJAC readings factory. Each row is a timestamp followed by the given columns."""

    def make_readings(columns: str, *rows):
        records = (
            {
                "station": "KJAC",
                "local_time": local_datetime(time),
                **dict(zip(columns.split(), measures)),
            }
            for time, *measures in rows
        )
        return make_df(spark, tables.STAGED_WEATHER.schema, records)

    return make_readings


@pytest.fixture
def history(readings):
    return lambda *args: weather.build_weather_history(readings(*args)).accepted


@pytest.fixture
def at_stations(spark, flights):
    airports = [
        {"iata_code": "JAC", "icao_code": code} for code in ("KJAC", "ZZZZ", None)
    ]
    airport_lookup_df = make_df(spark, tables.AIRPORT_DICTIONARY.schema, airports)
    return lambda *args: departures.join_departures_to_stations(
        flights(*args), airport_lookup_df
    )


@pytest.fixture
def legs(spark):
    def make_legs(*rows):
        column_names = (
            "tail_num origin_code dest_code scheduled_dep_tm scheduled_arr_tm".split()
        )
        reports = (
            {
                **dict(zip(column_names, row.split())),
                "dep_delay_min": delay,
                "arr_delay_min": delay,
            }
            for row, delay in rows
        )
        return rotations.get_flown_legs(make_raw_flights(spark, *reports))

    return make_legs


def test_departure_weather_includes_exact_time_match_and_uses_last_tied_reading(
    at_stations, history
):
    joined_df = departures.departure_weather(
        at_stations("clock", [559], [600], [2400], [2401]),
        history(
            "humidity", ("01-05 06:00", 10), ("01-05 06:00", 20), ("01-06 00:00:01", 30)
        ),
    )
    assert collect_sorted(joined_df, "scheduled_dep station humidity") == [
        (None, "KJAC", None),
        (local_datetime("01-05 05:59"), "KJAC", None),
        (local_datetime("01-05 06:00"), "KJAC", 20),
        (local_datetime("01-06 00:00"), "KJAC", 20),
    ]


def test_weather_delay_bands_cancellations_and_correlation(at_stations, history):
    joined_df = departures.departure_weather(
        at_stations(
            "clock delay cancelled cancellation_code",
            *[
                (100, 15),
                (200, 14),
                (300, 8),
                (130, 99, True, "B "),
                (330, None, True, "b"),
            ],
        ),
        history(
            "horiz_vision wind_speed humidity description_rain",
            ("01-05 01:00", Decimal("1.4"), 10, 50, "Snow; MIST ;snow"),
            ("01-05 02:00", Decimal("1.5"), 9, 50, "mist"),
            ("01-05 03:00", Decimal("7.5"), None, 50, " ; "),
        ),
    )
    assert sorted(collect_rows(departures.delay_by_weather(joined_df))) == [
        ("JAC", "good", "unknown", 2, 1, 0, 8.0),
        ("JAC", "low", "strong", 2, 1, 1, 15.0),
        ("JAC", "reduced", "light", 1, 0, 0, 14.0),
    ]
    assert sorted(collect_rows(departures.cancellations_by_weather(joined_df))) == [
        ("KJAC", "mist", 3, 1, 1, approx(1 / 3)),
        ("KJAC", "no rain", 2, 1, 0, 0.5),
        ("KJAC", "snow", 2, 1, 1, 0.5),
    ]
    assert sorted(collect_rows(departures.weather_delay_correlation(joined_df))) == [
        ("KJAC", "horiz_vision", 3, approx(-1), approx(-1)),
        ("KJAC", "humidity", 3, None, None),
        ("KJAC", "wind_speed", 2, approx(1), approx(1)),
    ]


def test_three_hour_departure_lookback_excludes_window_start(at_stations, history):
    lookback_df = departures.weather_before_departure(
        at_stations("clock", [1200], [1200], [1800]),
        history(
            "air_temperature",
            ("01-05 09:00", 90),
            ("01-05 09:00:01", 1),
            ("01-05 12:00", 2),
        ),
    )
    assert collect_sorted(lookback_df, "flights readings mean_temperature") == [
        (1, 0, None),
        (2, 2, 1.5),
    ]


def test_low_visibility_spell_ends_on_null_but_not_on_reporting_gap(
    at_stations, history
):
    spells_df = departures.low_visibility_spells(
        at_stations("clock delay", (1159, 7), (1100, -3), (1200, 50), (2400, 1)),
        history(
            "horiz_vision",
            *[
                ("01-01 00:00", 1),
                ("01-05 06:00", 0),
                ("01-05 12:00", None),
                ("01-05 13:00", 1),
            ],
        ),
    )
    assert collect_sorted(
        spells_df, "spell_start spell_end versions flights delay_minutes"
    ) == [
        (local_datetime("01-01 00:00"), local_datetime("01-05 12:00"), 2, 2, 7),
        (local_datetime("01-05 13:00"), None, 1, 1, 1),
    ]


def test_compaction_merges_only_adjacent_versions_with_equal_rounded_values(history):
    temperatures = zip(
        ["01-01", "01-03", "01-04", "01-05"], map(Decimal, ["0.5", "1.4", "1.5", "1.0"])
    )
    compacted_df = stations.compact_history(history("air_temperature", *temperatures))
    assert collect_sorted(
        compacted_df, "effective_from_dttm merged_versions is_current_flg"
    ) == [
        (local_datetime("01-01"), 2, False),
        (local_datetime("01-04"), 1, False),
        (local_datetime("01-05"), 1, True),
    ]


def test_hourly_snapshots_use_readings_at_most_six_hours_old(history):
    snapshots_df = stations.hourly_snapshots(
        history("", ["01-05 20:00"], ["06-30 22:59:59"])
    )
    assert collect_sorted(snapshots_df, "snapshot_time age_seconds")[5:] == [
        (local_datetime("01-06 01:00"), 18_000),
        (local_datetime("01-06 02:00"), 21_600),
        (local_datetime("06-30 23:00"), 1),
    ]


def test_daily_summary_weights_readings_by_duration(history):
    versions_df = history(
        "air_temperature description_rain",
        *[("01-01 18:00", 4, "Snow"), ("01-02 06:00", 8), ("01-03 00:00", None)],
    )
    assert sorted(
        collect_rows(stations.daily_summary(versions_df, Period(JANUARY, january(3))))
    ) == [
        ("KJAC", january(1), 21_600, 21_600, 4, 4, 4.0),
        ("KJAC", january(2), 86_400, 21_600, 4, 8, 7.0),
        ("KJAC", january(3), 86_400, 0, None, None, None),
    ]


def test_reporting_gap_must_exceed_three_times_lower_median_interval(readings):
    timestamps = ([f"01-05 {hour:02d}:00"] for hour in (0, 0, 1, 2, 5, 9))
    assert collect_rows(stations.reporting_gaps(readings("", *timestamps))) == [
        (
            "KJAC",
            local_datetime("01-05 05:00"),
            local_datetime("01-05 09:00"),
            14_400,
            3600,
        )
    ]


def test_nearest_station_matches_across_antimeridian(spark):
    locations = [
        ("B", "179.75"),
        ("A", "179.75"),
        ("near", "-179.75"),
        ("far", "-179.35"),
    ]
    airports = (
        {
            "ident": code,
            "icao_code": code,
            "latitude_deg": 0,
            "longitude_deg": Decimal(longitude),
        }
        for code, longitude in locations
    )
    nearest_df = stations.nearest_stations(
        make_df(spark, tables.RAW_AIRPORTS.schema, airports),
        make_df(spark, "station string", "AB"),
    )
    assert collect_sorted(nearest_df, "ident station distance_km") == [
        ("A", "A", 0),
        ("B", "A", 0),
        ("far", None, None),
        ("near", "A", approx(55.597, abs=0.001)),
    ]


def test_trailing_mean_spans_seven_calendar_days_and_weights_flights_equally(flights):
    delays = [
        (january(1), 15),
        (january(1), 14),
        (january(7), -5),
        (january(8), 99, True),
    ]
    daily_df = performance.airport_daily_performance(
        flights("day delay cancelled", *delays)
    )
    assert sorted(collect_rows(daily_df)) == [
        ("JAC", january(1), 2, 0, 1, 14.5, 14.5),
        ("JAC", january(7), 1, 0, 0, -5.0, 8.0),
        ("JAC", january(8), 1, 1, 0, None, -5.0),
    ]


def test_tied_carriers_share_rank_and_previous_rank_is_null_after_missing_month(
    flights,
):
    arrivals = [(JANUARY, "A", 14), (JANUARY, "B", 0), (JANUARY, "C", 15)]
    arrivals += [(FEBRUARY, "C", None), (APRIL, "C", 0)]
    staged_df = flights("day carrier_code arr_delay_min", *arrivals)
    ranking_df = performance.carrier_monthly_ranking(staged_df)
    assert collect_sorted(
        ranking_df, "flight_month carrier_code on_time carrier_rank previous_rank"
    ) == [
        (JANUARY, "A", 1, 1, None),
        (JANUARY, "B", 1, 1, None),
        (JANUARY, "C", 0, 3, None),
        (FEBRUARY, "C", 0, 1, 3),
        (APRIL, "C", 1, 1, None),
    ]


def test_rollup_distinguishes_null_carrier_from_subtotal(spark):
    flight = {
        "origin_airport_dk": "JAC",
        "flight_date": JANUARY,
        "weather_delay_min": 5,
    }
    rows = [flight, flight | {"carrier_code": "A"}]
    completed_df = make_df(spark, tables.COMPLETED_FLIGHTS.schema, rows)
    rollup_df = performance.delay_cause_rollup(completed_df)
    assert collect_sorted(rollup_df, "detail_level carrier_code weather_delay_min") == [
        *((level, None, 10) for level in range(3)),
        (3, None, 5),
        (3, "A", 5),
    ]
    assert performance.delay_cause_rollup(completed_df.limit(0)).isEmpty()


def test_cancellation_rates_are_grouped_by_scheduled_month_in_utc(spark):
    completed = [{"scheduled_dep_tm": utc_datetime("02-01 00:00")}, {}]
    cancelled = [
        {
            "scheduled_dep_tm": local_datetime("02-29 23:59"),
            "cancellation_reason": "Weather",
        },
        {
            "scheduled_dep_tm": local_datetime("03-01 00:00"),
            "cancellation_reason": "Unknown",
        },
    ]
    summary_df = performance.cancellation_reason_summary(
        make_df(spark, tables.COMPLETED_FLIGHTS.schema, completed),
        make_df(spark, tables.CANCELLED_FLIGHTS.schema, cancelled),
    )
    assert collect_sorted(
        summary_df, "scheduled_month by_weather by_unknown cancellation_rate"
    ) == [
        (FEBRUARY, 1, 0, 0.5),
        (MARCH, 0, 1, 1.0),
    ]


def test_route_delay_percentiles_use_nearest_rank(flights):
    arrivals_df = flights("arr_delay_min", *([minutes] for minutes in range(-1, 10)))
    assert collect_rows(performance.route_delay_percentiles(arrivals_df)) == [
        ("JAC", "DEN", 11, 4, 8, 9)
    ]


def test_worst_departure_delays_include_ties_at_rank_ten(flights):
    delays = [*([minutes] for minutes in (*range(1, 12), 2)), (0, FEBRUARY)]
    worst_delays_df = performance.worst_departure_delays(flights("delay day", *delays))
    assert collect_sorted(worst_delays_df, "delay_rank dep_delay_min")[8:] == [
        (9, 3),
        (10, 2),
        (10, 2),
    ]


def test_peak_hour_excludes_window_end_and_crosses_midnight(flights):
    staged_df = flights("clock", [1000], [1100], [2330], [2400], [960])
    assert sorted(collect_rows(performance.peak_departure_hours(staged_df))) == [
        ("JAC", january(5), 3, local_datetime("01-05 23:30"), 2),
        ("JAC", january(6), 1, local_datetime("01-06 00:00"), 1),
    ]


def test_wheels_off_time_resolves_to_first_occurrence_at_or_after_gate_departure(
    flights,
):
    timings = [(2350, 5, 10), (5, -20, 2350), (1200, 0, 1200), (1200, 0, 1159)]
    taxi_out_df = performance.taxi_out_times(
        flights("clock delay wheels_off_tm", *timings)
    )
    assert collect_sorted(taxi_out_df, "taxi_out_min day_shift") == [
        (0, 0),
        (5, -1),
        (15, 1),
        (1439, 1),
    ]


def test_builds_rotations_and_knock_on_delay_chains(legs):
    rotations_df = rotations.build_rotations(
        legs(
            ("N1 A B 0600 0700", 15),
            ("N1 B C 0855 1000", 20),
            ("N1 C D 1201 1300", 20),
            ("N1 X Y 1400 0030", 30),
        )
    )
    assert collect_sorted(rotations_df, "leg_no ground_min arrived") == [
        (1, None, local_datetime("01-05 07:15")),
        (2, 120, local_datetime("01-05 10:20")),
        (3, 121, local_datetime("01-05 13:20")),
        (4, None, local_datetime("01-06 01:00")),
    ]
    assert collect_rows(rotations.knock_on_chains(rotations_df)) == [
        ("N1", local_datetime("01-05 06:00"), "A", 15, "C", 2, 20)
    ]


def test_connection_requires_at_least_thirty_minutes(legs):
    legs_df = legs(
        ("N1 JAC A 0600 0700", 0),
        ("N2 A B 0729 0800", 0),
        ("N3 A B 0725 0900", 5),
        ("N4 B JAC 1000 1100", 0),
    )
    assert collect_sorted(
        network.earliest_arrivals(legs_df), "airport earliest_arrival"
    ) == [
        ("A", local_datetime("01-05 07:00")),
        ("B", local_datetime("01-05 09:05")),
    ]


def test_reachability_minimizes_legs_and_miles_independently(flights):
    routes = [
        ("JAC", "A", 1),
        ("A", "B", 1),
        ("JAC", "B", 9),
        ("B", "C", 0),
        ("D", "JAC", 1),
    ]
    reachable_df = network.route_reachability(
        flights("origin dest distance_miles", *routes)
    )
    assert sorted(collect_rows(reachable_df)) == [
        ("JAC", "A", 1, 1),
        ("JAC", "B", 1, 2),
    ]


def test_network_rank_redistributes_dangling_node_score(flights):
    # At convergence, a = 0.075 + 0.425 * (1 - a), so a = 20 / 57.
    ranks_df = network.network_rank(flights("origin dest", "AB", "BB"))
    assert sorted(collect_rows(ranks_df)) == [
        ("A", 1, approx(20 / 57)),
        ("B", 0, approx(37 / 57)),
    ]


def test_identity_groups_match_location_codes_across_columns_but_not_to_iata_codes(
    spark,
):
    airports = [
        {"ident": "A"},
        {"ident": "B", "gps_code": "A", "iata_code": "D"},
        {"ident": "C", "iata_code": "D", "icao_code": ""},
        {"ident": "D", "icao_code": ""},
    ]
    groups_df = network.identity_groups(
        make_df(spark, tables.RAW_AIRPORTS.schema, airports)
    )
    assert sorted(collect_rows(groups_df)) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]
