"""Sample source files and raw rows. All flights, airports and readings are synthetic test data."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata import tables
from airstrata.plans.build import BuildSettings

SAMPLE_LOAD_TIME = datetime(2024, 7, 5, tzinfo=timezone.utc)

_DENVER = 'DEN,"Denver, CO"'
_JACKSON = 'JAC,"Jackson, WY"'
FLIGHT_LINES = [
    f"2024,1,1/5/2024 12:00:00 AM,ZZ,N1,101,{_JACKSON},{_DENVER},"
    "0730,0745,15,1,0755,0910,0900,0920,20,1,0,,1,406,2,5,15,0,0,0",
    f"2024,1,1/5/2024 12:00:00 AM,ZZ,N2,101,{_JACKSON},{_DENVER},"
    "730,0745,15,1,0755,0910,0900,0920,20,1,0,,1,406,2,5,15,0,0,0",
    f'2024,1,1/1/2024 12:00:00 AM,ZZ,N3,102,LAR,"Laramie, WY",{_DENVER},'
    "0905,0907,2.5,0,0915,1001,1005,1008,3.5,0,0,,1,113,1,,,,,",
    f'2024,6,6/30/2024 12:00:00 AM,ZZ,N4,103,GCC,"Gillette, WY",{_DENVER},'
    "2350,2400,10,0,0012,0115,0115,0125,10,0,0,,1,313,2,,,,,",
    f'2024,2,2/29/2024 12:00:00 AM,ZZ,N5,104,RIW,"Riverton, WY",{_DENVER},'
    "0615,,,,,,0740,,,,1,B,1,295,2,,,,,",
    f"2024,3,3/2/2024 12:00:00 AM,ZZ,N6,105,{_JACKSON},{_DENVER},1200,,,,,,1330,,,,,,1,406,2,,,,,",
    f"2024,7,7/1/2024 12:00:00 AM,ZZ,N7,106,{_JACKSON},{_DENVER},"
    "0800,0800,0,0,0810,0920,0930,0930,0,0,0,,1,406,2,,,,,",
    f"2024,4,4/3/2024 12:00:00 AM,ZZ,N8,107,{_DENVER},{_JACKSON},"
    "1000,0955,-5,-1,1010,1120,1130,1125,-5,-1,0,,1,406,2,,,,,",
]

_JACKSON_AIRPORT_LINE = (
    '1,KJAC,medium_airport,"Jackson ""Test"", Field",43.607300,-110.7377005,6451,'
    "NA,US,US-WY,Jackson,yes,KJAC,JAC,KJAC,JAC,,,"
)
AIRPORT_LINES = [
    _JACKSON_AIRPORT_LINE,
    _JACKSON_AIRPORT_LINE + "ski",
    "2,KLAR,medium_airport,Laramie Field,41.3121,-105.675,7284,NA,US,US-WY,,yes,KLAR,LAR,,,,,",
    "3,KRIW,medium_airport,Riverton Field,43.0642,-108.4599,5525,NA,US,US-WY,,yes,KRIW,RIW,,,,,",
    "4,00XX,heliport,Ranch Pad,42,-107,,NA,US,US-WY,,no,,,,,,,",
]

_SNOW_READING_PREFIX = '"05.01.2024 06:00";"-2.5";"600.1";"765.0";"80";"North";"3";;"Snow; mist";;"Overcast";'
WEATHER_LINES = {
    "KJAC": [
        '"05.01.2024 07:00:00";"0.5";"600.4";"765.3";"70";"West";"7";"12";;;"Clear";"16.0";"-5.0";',
        _SNOW_READING_PREFIX + '"2.5";"-6.0";',
        _SNOW_READING_PREFIX + '"2.5";"-7.0";',
    ],
    "KLAR": [
        '"05.01.2024 06:30";"1.4";"580.0";"762.0";"55";"Calm";"0";"";;;"Clear";"0.4";"-8.0";'
    ],
}


def write_file(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in ["any header", *lines]).encode()
    )


def write_sources(source_dir: Path, **settings: object) -> BuildSettings:
    """Write the sample source files and return build settings that point to them."""
    write_file(source_dir / "flights" / "ontime-2024-01.csv", FLIGHT_LINES[:4])
    write_file(
        source_dir / "flights" / "ontime-2024-02.csv", FLIGHT_LINES[4:], line_end="\r\n"
    )
    write_file(source_dir / "airports.csv", AIRPORT_LINES)
    for station, lines in WEATHER_LINES.items():
        write_file(source_dir / "weather" / f"{station}.csv", lines)
    locations = (
        str(source_dir / name) for name in ("flights", "airports.csv", "weather")
    )
    return BuildSettings(*locations, **settings)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_raw_flights(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create one raw flight per mapping of overrides, starting from valid defaults."""
    defaults = {
        "flight_dt": "1/5/2024 12:00:00 AM",
        "carrier_code": "ZZ",
        "tail_num": "N1",
        "carrier_flight_num": "101",
        "origin_code": "JAC",
        "dest_code": "DEN",
        "scheduled_dep_tm": "0730",
        "cancelled_flg": 0.0,
        "processed_dttm": SAMPLE_LOAD_TIME,
    }
    return make_df(
        spark,
        tables.RAW_FLIGHTS.schema,
        [defaults | dict(override) for override in overrides],
    )


def make_raw_readings(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create one raw weather reading per mapping of overrides, starting from valid defaults."""
    defaults = {
        "station": "KJAC",
        "local_time": "05.01.2024 06:00",
        "t": Decimal("1.0"),
        "processed_dttm": SAMPLE_LOAD_TIME,
    }
    return make_df(
        spark,
        tables.RAW_WEATHER.schema,
        [defaults | dict(override) for override in overrides],
    )


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps in UTC regardless of the local zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns) -> Counter:
    return Counter(collect_rows(df, *columns))


def local_datetime(text: str) -> datetime:
    """Parse a string such as ``01-05 07:30`` as a naive datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def utc_datetime(text: str) -> datetime:
    return local_datetime(text).replace(tzinfo=timezone.utc)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def corrupt_input_files(df: DataFrame) -> None:
    """Deliberately corrupt a test table's files so that any job reading them fails."""
    for uri in df.inputFiles():
        Path(unquote(urlparse(uri).path)).write_bytes(b"not Parquet")
