"""Source file formats and table definitions for the raw, staging and modelled layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from airstrata.functions.parsing import parse_month_first_date
from airstrata.functions.values import decode
from airstrata.sources.delimited import DelimitedFormat
from airstrata.warehouse import LOAD_TIME, Table

# Schemas of the three source file types, with fields in file order.
FLIGHT_FORMAT = DelimitedFormat(
    {
        "year": "int",
        "month": "int",
        "flight_dt": "string",
        "carrier_code": "string",
        "tail_num": "string",
        "carrier_flight_num": "string",
        "origin_code": "string",
        "origin_city_name": "string",
        "dest_code": "string",
        "dest_city_name": "string",
        "scheduled_dep_tm": "string",
        "actual_dep_tm": "string",
        "dep_delay_min": "double",
        "dep_delay_group_num": "double",
        "wheels_off_tm": "string",
        "wheels_on_tm": "string",
        "scheduled_arr_tm": "string",
        "actual_arr_tm": "string",
        "arr_delay_min": "double",
        "arr_delay_group_num": "double",
        "cancelled_flg": "double",
        "cancellation_code": "string",
        "flights_cnt": "double",
        "distance": "double",
        "distance_group_num": "double",
        "carrier_delay_min": "double",
        "weather_delay_min": "double",
        "nas_delay_min": "double",
        "security_delay_min": "double",
        "late_aircraft_delay_min": "double",
    }
)
AIRPORT_FORMAT = DelimitedFormat(
    {
        "id": "bigint",
        "ident": "string",
        "type": "string",
        "name": "string",
        "latitude_deg": "decimal(10,6)",
        "longitude_deg": "decimal(10,6)",
        "elevation_ft": "int",
        "continent": "string",
        "iso_country": "string",
        "iso_region": "string",
        "municipality": "string",
        "scheduled_service": "string",
        "icao_code": "string",
        "iata_code": "string",
        "gps_code": "string",
        "local_code": "string",
        "home_link": "string",
        "wikipedia_link": "string",
        "keywords": "string",
    }
)
WEATHER_FORMAT = DelimitedFormat(
    {
        "local_time": "string",
        "t": "decimal(4,1)",
        "p0": "decimal(5,1)",
        "p": "decimal(5,1)",
        "u": "int",
        "dd": "string",
        "ff": "int",
        "ff10": "string",
        "ww": "string",
        "w_w_": "string",
        "c": "string",
        "vv": "decimal(4,1)",
        "td": "decimal(4,1)",
        "col14": "string",
    },
    separator=";",
)

# Maps the cancellation codes in the flight files to their descriptions.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}
UNKNOWN_REASON = "Unknown"


def _cancellation_reason() -> Column:
    return decode(col("cancellation_code"), CANCELLATION_REASONS, UNKNOWN_REASON)


# Raw layer: source records, typed but otherwise unchanged.

_LINEAGE_COLUMNS = {LOAD_TIME: "timestamp", "file_name": "string"}

RAW_FLIGHTS = Table(
    "ods.flights",
    {**FLIGHT_FORMAT.fields, **_LINEAGE_COLUMNS},
    partitioned_by_month_of="flight_dt",
    read_date=parse_month_first_date,
    rebalanced_by=["flight_dt", "carrier_code"],
)
RAW_AIRPORTS = Table("ods.airports_data", {**AIRPORT_FORMAT.fields, **_LINEAGE_COLUMNS})
RAW_WEATHER = Table(
    "ods.weather",
    {"station": "string", **WEATHER_FORMAT.fields, **_LINEAGE_COLUMNS},
    partitioned_by_month_of=LOAD_TIME,
)

# Staging layer: parsed, projected to the required columns and deduplicated.

FLIGHT_VALUE_COLUMNS = {
    "carrier_flight_num": "string",
    "flight_date": "date",
    "scheduled_dep_tm": "int",
    "actual_dep_tm": "int",
    "origin_airport_dk": "string",
    "dest_airport_dk": "string",
    "carrier_code": "string",
    "distance_miles": "int",
    "dep_delay_min": "int",
    "arr_delay_min": "int",
    "carrier_delay_min": "int",
    "weather_delay_min": "int",
    "nas_delay_min": "int",
    "security_delay_min": "int",
    "late_aircraft_delay_min": "int",
    "wheels_off_tm": "int",
    "wheels_on_tm": "int",
    "cancelled_flag": "boolean",
    "cancellation_code": "string",
}
FLIGHT_CLOCK_COLUMNS = (
    "scheduled_dep_tm",
    "actual_dep_tm",
    "wheels_off_tm",
    "wheels_on_tm",
)
FLIGHT_DELAY_COLUMNS = tuple(
    name for name in FLIGHT_VALUE_COLUMNS if name.endswith("_delay_min")
)
FLIGHT_TEXT_LIMITS = {
    "carrier_flight_num": 10,
    "origin_airport_dk": 10,
    "dest_airport_dk": 10,
    "carrier_code": 5,
}
STAGED_FLIGHTS = Table(
    "stg.flights",
    {"flight_id": "string", **FLIGHT_VALUE_COLUMNS, LOAD_TIME: "timestamp"},
    defaults={
        "flight_id": "uuid()",
        **dict.fromkeys(FLIGHT_DELAY_COLUMNS, "0"),
        "cancellation_code": "'Unknown'",
    },
    primary_key=["flight_id"],
    max_lengths=FLIGHT_TEXT_LIMITS,
    partitioned_by_month_of="flight_date",
    sorted_by=["origin_airport_dk"],
)

AIRPORT_VALUE_COLUMNS = {
    "id": "bigint",
    "ident": "string",
    "type": "string",
    "name": "string",
    "icao_code": "string",
    "iata_code": "string",
}
STAGED_AIRPORTS = Table(
    "stg.airports_data",
    AIRPORT_VALUE_COLUMNS,
    defaults={"icao_code": "'Unknown'", "iata_code": "'Unknown'"},
)

WEATHER_MEASURES = {
    "air_temperature": "decimal(4,1)",
    "pressure_ground": "decimal(5,1)",
    "pressure_sea": "decimal(5,1)",
    "humidity": "int",
    "mean_wind": "string",
    "wind_speed": "int",
    "wind_speed_10_m": "string",
    "description_rain": "string",
    "descr_vision": "string",
    "horiz_vision": "decimal(4,1)",
}
STAGED_WEATHER = Table(
    "stg.weather",
    {"station": "string", "local_time": "timestamp_ntz", **WEATHER_MEASURES},
    defaults={"description_rain": "'no rain'"},
    partitioned_by_month_of="local_time",
)

# Modelled layer: the airport lookup table, the two flight fact tables and the weather history.

AIRPORT_DICTIONARY = Table("dds_dict.dict_airports", AIRPORT_VALUE_COLUMNS)

FACT_KEY = ("carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk")
COMPLETED_FLIGHTS = Table(
    "dds.completed_flights",
    {
        "flight_id": "string",
        "carrier_flight_num": "string",
        "flight_date": "date",
        "scheduled_dep_tm": "timestamp",
        "actual_dep_tm": "timestamp",
        "origin_airport_dk": "string",
        "dest_airport_dk": "string",
        "carrier_code": "string",
        "distance_miles": "int",
        "dep_delay_min": "int",
        "arr_delay_min": "int",
        "carrier_delay_min": "int",
        "weather_delay_min": "int",
        "nas_delay_min": "int",
        "security_delay_min": "int",
        "late_aircraft_min": "int",
        "wheels_off_tm": "timestamp",
        "wheels_on_tm": "timestamp",
        LOAD_TIME: "timestamp",
    },
    defaults={"flight_id": "uuid()"},
    primary_key=["flight_id"],
    unique=FACT_KEY,
    max_lengths=FLIGHT_TEXT_LIMITS,
    partitioned_by_month_of="scheduled_dep_tm",
)
CANCELLED_FLIGHTS = Table(
    "dds.cancelled_flights",
    {
        "cancellation_id": "string",
        "carrier_flight_num": "string",
        "scheduled_dep_tm": "timestamp_ntz",
        "origin_airport_dk": "string",
        "dest_airport_dk": "string",
        "carrier_code": "string",
        "cancellation_code": "string",
        "cancellation_reason": "string",
        LOAD_TIME: "timestamp",
    },
    defaults={"cancellation_id": "uuid()"},
    generated={"cancellation_reason": _cancellation_reason},
    primary_key=["cancellation_id"],
    unique=FACT_KEY,
    max_lengths={**FLIGHT_TEXT_LIMITS, "cancellation_code": 1},
    partitioned_by_month_of="scheduled_dep_tm",
)

HISTORY_MEASURES = {
    **WEATHER_MEASURES,
    "air_temperature": "int",
    "pressure_ground": "decimal(7,2)",
    "pressure_sea": "decimal(7,2)",
    "wind_speed_10_m": "int",
    "horiz_vision": "int",
}
# Three measures lose precision in the history table. Their original values are stored as well,
# because later merges need them to detect duplicate readings and to break timestamp ties.
REPORTED_MEASURE_COLUMNS = {
    "air_temperature": "reported_temperature",
    "wind_speed_10_m": "reported_gust",
    "horiz_vision": "reported_vision",
}
WEATHER_HISTORY = Table(
    "dds.h2_weather",
    {
        "hash_key": "string",
        "airport_rk": "string",
        **HISTORY_MEASURES,
        "effective_from_dttm": "timestamp_ntz",
        "effective_to_dttm": "timestamp_ntz",
        "is_current_flg": "boolean",
        "is_deleted_flg": "boolean",
        LOAD_TIME: "timestamp_ntz",
        **{
            column: WEATHER_MEASURES[measure]
            for measure, column in REPORTED_MEASURE_COLUMNS.items()
        },
    },
    defaults={
        "effective_to_dttm": "'9999-12-31 23:59:59'",
        "is_current_flg": "true",
        "is_deleted_flg": "false",
    },
    primary_key=["hash_key"],
    not_null=["effective_from_dttm"],
    max_lengths={"description_rain": 100, "descr_vision": 100},
    partitioned_by_month_of="effective_from_dttm",
)
