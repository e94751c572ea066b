"""Edge-case rows for every table in an extract. All rows, including corrupt ones, are synthetic.

Values are sampled from small pools to produce duplicate keys, tied timestamps and combinations
of edge cases.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import AIRPORT_LINES, FLIGHT_LINES, WEATHER_LINES

LOAD_TIMES = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [(2024, 2, 5), (2024, 4, 30, 23, 59, 59), (2024, 5, 1), (2024, 6, 1)]
]
AIRPORTS = ["JAC", "LAR", "GCC", "RIW", "ODD"]
EDGE_CASE_AIRPORTS = [
    None,
    "",
    "jac",
    "JAC ",
    "ÖDÉ",
    "\U0001f6ebX",
    "￭X",
    "ELEVENCHARS",
]
DATES = [
    "1/1/2024",
    "01/31/2024 12:00:00 AM",
    "2/1/2024 x",
    "3/9/2024",
    "3/10/2024",
    "6/30/2024",
]
EDGE_CASE_DATES = [
    None,
    "",
    " 1/5/2024",
    "2/30/2024",
    "1/5/24",
    "12/31/2023",
    "7/1/2024",
    "1/1/1500",
]
CLOCKS = ["0000", "5", "0230", "0300", "0901", "905", "1001", "2301", "2359", "2400"]
EDGE_CASE_CLOCKS = [
    None,
    "",
    "  ",
    " +905 ",
    "0975",
    "2405",
    "-5",
    "9:05",
    "\t905",
    "99999999999",
]
MINUTES = [0.0, -0.0, -7.0, 2.5, 3.5, 14.5, 15.0, 15.5, 61.0, 1500.0]
EDGE_CASE_MINUTES = [None, None, float("nan"), float("inf"), 2147483647.5, 1e9]
DAYS = ["31.12.2023", "1.1.2024", "31.01.2024", "09.03.2024", "10.3.2024", "30.06.2024"]
TIMES = [
    "0:00",
    "00:00:00",
    "02:30",
    "2:30:01",
    "06:01",
    "09:01",
    "09:00:59",
    "23:59:59",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "31.02.2024 06:00",
    "1.1.2024 24:00",
    "1.1.2024 6:5",
    "1.1.2024 06:00 ",
]
EXTREME_TIMES = ["01.01.1024 00:00", "01.06.5998 00:00", "31.12.9999 23:59"]


def write_edge_case_extract(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    rows_by_table = {
        "ods_flights": _generate_flights(rng),
        "ods_weather": _generate_readings(rng),
        "ods_airports": _generate_airports(rng),
        "flight_lines": _generate_archive_lines(_flight_files()),
        "weather_lines": _generate_archive_lines(_weather_files()),
        "airport_lines": _generate_archive_lines(_airport_files()),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(list(rows), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _sample_value(
    rng: random.Random,
    values: Sequence,
    edge_cases: Sequence = (None,),
    rate: float = 0.05,
):
    return rng.choice(edge_cases if rng.random() < rate else values)


def _generate_duplicates(rng: random.Random, row: dict) -> Iterator[dict]:
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        yield row | {"processed_dttm": rng.choice(LOAD_TIMES)}


def _generate_flights(rng: random.Random) -> Iterator[dict]:
    time_columns = [
        "scheduled_dep_tm",
        "actual_dep_tm",
        "wheels_off_tm",
        "wheels_on_tm",
        "scheduled_arr_tm",
    ]
    numeric_columns = [
        "distance",
        "dep_delay_min",
        "arr_delay_min",
        "weather_delay_min",
    ]
    for _ in range(1500):
        row = {
            "flight_dt": _sample_value(rng, DATES, EDGE_CASE_DATES),
            "carrier_code": _sample_value(
                rng, ["ZZ", "ZY"], [None, "", "ZZ       ", "SIXSIX"]
            ),
            "tail_num": _sample_value(
                rng, [f"T{n}" for n in range(12)], [None, "", " "]
            ),
            "carrier_flight_num": _sample_value(
                rng, [str(n) for n in range(9)], [None, "", '1"', "1,"]
            ),
            "origin_code": _sample_value(rng, AIRPORTS, EDGE_CASE_AIRPORTS),
            "dest_code": _sample_value(rng, [*AIRPORTS, "END"], EDGE_CASE_AIRPORTS),
            "cancelled_flg": _sample_value(
                rng, [0.0, -0.0, 0.0, 1.0], [None, 2.0, float("nan")]
            ),
            "cancellation_code": rng.choice(
                [None, "A", "B", "B  ", "C", "D", "b", " ", "AB"]
            ),
        }
        row |= {
            name: _sample_value(rng, CLOCKS, EDGE_CASE_CLOCKS) for name in time_columns
        }
        row |= {
            name: _sample_value(rng, MINUTES, EDGE_CASE_MINUTES)
            for name in numeric_columns
        }
        yield from _generate_duplicates(rng, row)
        if rng.random() < 0.1:
            yield from _generate_duplicates(
                rng, row | {"dep_delay_min": rng.choice([0.0, -0.0, 0.4])}
            )


def _generate_readings(rng: random.Random) -> Iterator[dict]:
    def sample_decimal(*values: str) -> Decimal | None:
        return _sample_value(rng, [Decimal(value) for value in values])

    for _ in range(700):
        local_time = f"{rng.choice(DAYS)} {rng.choice(TIMES)}"
        row = {
            "station": rng.choice(["KJAC", "KLAR", "KODD", "KPOL", "KDAT", "KDAU", ""]),
            "local_time": _sample_value(
                rng, [local_time], EDGE_CASE_TIMES + EXTREME_TIMES
            ),
            "t": sample_decimal("-2.5", "2.5", "2.6"),
            "p0": sample_decimal("600.1"),
            "p": sample_decimal("765.0"),
            "u": _sample_value(rng, [80]),
            "dd": _sample_value(rng, ["West"], [None, "", "\U0001f32c", "￭"], rate=0.2),
            "ff": _sample_value(rng, [3, 3, 3, 10, 12]),
            "ff10": _sample_value(
                rng, [None], ["", " ", "12", " 12", "+12", "12-15", "1.0"], rate=0.2
            ),
            "ww": _sample_value(
                rng, [None], ["", " ; ", "Fog; fog ;MIST", "É;no rain", "x" * 101], 0.3
            ),
            "c": _sample_value(rng, ["Clear"], [None, "y" * 100 + "  ", 'a","b']),
            "vv": sample_decimal("0.4", "1.4", "1.5", "7.5"),
        }
        yield from _generate_duplicates(rng, row)


def _generate_airports(rng: random.Random) -> Iterator[dict]:
    def make_airport(
        ident: str | None, latitude: str, longitude: str, **codes: str
    ) -> dict:
        coordinates = {
            "latitude_deg": Decimal(latitude),
            "longitude_deg": Decimal(longitude),
        }
        airport_type = _sample_value(rng, ["heliport", "closed"])
        return (
            {
                "id": _sample_value(rng, range(12), rate=0.2),
                "ident": ident,
                "type": airport_type,
            }
            | coordinates
            | codes
        )

    yield make_airport("SECOND-LAR", "41", "-105", iata_code="LAR", icao_code="KZZZ")
    yield make_airport("KODD", "10", "10", iata_code="ODD", icao_code="KODD")
    yield make_airport("KPOL", "89.9", "0", icao_code="KPOL")
    yield make_airport("KDAT", "0", "179.9", icao_code="KDAT")
    yield make_airport("KDAU", "0", "-179.9", icao_code="KDAU")
    locations = [
        ("90", "77"),
        ("89.6", "180"),
        ("0", "180"),
        ("0", "-179.5"),
        ("91", "0"),
        ("10", "10"),
    ]
    for i, location in enumerate(locations):
        yield make_airport(f"FIELD{i}", *location)
    yield make_airport(None, "10", "10", gps_code="FIELD0")
    yield make_airport("", "10", "10.5", gps_code="FIELD1", icao_code="")
    yield make_airport("ODD", "10", "11")
    ident_chain = [f"LINK{i}" for i in rng.sample(range(20), 20)]
    for previous_ident, ident in zip(ident_chain, ident_chain[1:]):
        yield make_airport(ident, "-10", "10", gps_code=previous_ident)


def _generate_archive_lines(files: dict[str, Sequence[str]]) -> Iterator[dict]:
    """Yield file lines with arbitrary headers and non-contiguous line numbers starting above 1."""
    for name, records in files.items():
        for i, text in enumerate([records[0] if records else "", *records]):
            yield {"file_name": name, "line_no": 5 + 2 * i, "line_text": text}


def _flight_files() -> dict[str, Sequence[str]]:
    line = FLIGHT_LINES[0]
    valid_values = [" +406 ", '"406"', "4.06e2", ".5", "5.", '""']
    invalid_values = [
        "NaN",
        "1e999",
        "0x10",
        "1d",
        " ",
        '"1,5"',
        "\t1",
        '4"06',
        '"406" ',
        '"406',
    ]
    return {
        "flights/_ö 100%+a=b[1]/x-2024-01.csv": FLIGHT_LINES,
        "flights/_ö 100%+a=b[1]/x-2024-02.csv": [],
        "flights/odd/x-2024-03.csv": [
            line.replace("406", text) for text in valid_values
        ],
        "flights/odd/x-2024-04.csv": [
            line,
            *(line.replace("406", text) for text in invalid_values),
        ],
        "flights/odd/x-2024-05.csv": [line, "", line + ","],
        "flights/odd/x-2024-06.csv.tmp": [line],
        "top-2024-06.csv": [line.replace("N1", '" N""1\r "').replace("ZZ", "\\")],
    }


def _weather_files() -> dict[str, Sequence[str]]:
    line = WEATHER_LINES["KJAC"][0]
    return {
        "weather/odd/KJAC.csv": WEATHER_LINES["KJAC"],
        "weather/odd/K Ö.txt": [
            line.replace("0.5", text) for text in ["-0.25", "999.94", "5e-1"]
        ],
        "weather/odd/deeper/KBAD.csv": [line.replace("0.5", "999.95")],
        "weather/odd/deeper/KFINE.csv": [line],
        "KTOP.csv": [line],
    }


def _airport_files() -> dict[str, Sequence[str]]:
    return {
        "airports/odd/list": AIRPORT_LINES,
        "airports/odd/overflow.csv": ["9223372036854775808" + AIRPORT_LINES[0][1:]],
    }
