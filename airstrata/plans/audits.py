"""Data quality and reconciliation checks across warehouse layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from airstrata import tables
from airstrata.functions.clocks import clock_to_timestamp, is_valid_clock
from airstrata.functions.timestamps import minutes_between
from airstrata.operators.constraints import length_violations, unique_violations
from airstrata.operators.history import next_version_start
from airstrata.operators.projection import union_all
from airstrata.plans import flights, weather
from airstrata.settings import HOME_AIRPORTS, REPORTING_PERIOD, Period


def find_conflicting_flight_keys(staged: DataFrame) -> DataFrame:
    """Find natural keys, across all origins, that would violate a fact's unique constraint."""
    key_columns = [
        "cancelled_flag",
        "carrier_flight_num",
        "scheduled_dep",
        "origin_airport_dk",
    ]
    return unique_violations(
        staged.withColumn("scheduled_dep", flights.scheduled_departure()),
        key_columns,
        count_distinct("carrier_code").alias("carrier_count"),
    )


def overlong_flight_text(raw: DataFrame) -> DataFrame:
    """Find raw flight values that exceed the length limit of a staging or fact column."""
    limits = tables.CANCELLED_FLIGHTS.max_lengths
    return length_violations(
        raw, {flights.get_raw_column_name(name): limits[name] for name in limits}
    )


def overlong_weather_text(raw: DataFrame) -> DataFrame:
    """Find raw weather values that exceed the length limit of a weather history column."""
    raw_names = dict(zip(weather.READING_COLUMNS, weather.RAW_FIELDS))
    limits = tables.WEATHER_HISTORY.max_lengths
    return length_violations(raw, {raw_names[name]: limits[name] for name in limits})


def reconcile_flight_layers(
    raw: DataFrame,
    staged: DataFrame,
    completed: DataFrame,
    cancelled: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Reconcile flight row counts per origin across the raw, staging and both fact tables."""
    raw_status = (
        when(col("is_dropped"), "dropped")
        .when(col("reason").isNotNull(), "rejected")
        .otherwise("accepted")
    )
    downstream = {"staged": staged, "completed": completed, "cancelled": cancelled}
    origin = col("origin_airport_dk").alias("origin_code")
    tagged_raw = flights.with_validation_columns(raw, period).select(
        "origin_code", raw_status.alias("seen_as")
    )
    tagged_downstream = (
        df.select(origin, lit(name).alias("seen_as")) for name, df in downstream.items()
    )
    tagged_rows = union_all([tagged_raw, *tagged_downstream])

    def count_status(*statuses: str) -> Column:
        return count_if(col("seen_as").isin(*statuses))

    return tagged_rows.groupBy("origin_code").agg(
        count_status("dropped", "rejected", "accepted").alias("raw_rows"),
        count_status("dropped").alias("dropped_rows"),
        count_status("rejected").alias("rejected_rows"),
        (count_status("accepted") - count_status("staged")).alias("duplicate_rows"),
        count_status("staged").alias("staged_rows"),
        count_status("completed").alias("completed_rows"),
        count_status("cancelled").alias("cancelled_rows"),
        (count_status("staged") - count_status("completed", "cancelled")).alias(
            "unpublished_rows"
        ),
    )


def legacy_minute_differences(
    staged: DataFrame, origins: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Count timestamps that ``legacy_minutes`` would shift earlier, per origin and fact column.

    This quantifies the expected differences when comparing fact tables with a legacy warehouse.
    """
    exact_ts, legacy_ts = (
        clock_to_timestamp(col("flight_date"), col("reading"), legacy_minutes)
        for legacy_minutes in (False, True)
    )
    is_fact_column = ~col("cancelled_flag") | (col("clock") == "scheduled_dep_tm")
    id_columns = ["origin_airport_dk", "cancelled_flag", "flight_date"]
    return (
        staged.filter(col("origin_airport_dk").isin(list(origins)))
        .unpivot(id_columns, list(tables.FLIGHT_CLOCK_COLUMNS), "clock", "reading")
        .filter(is_fact_column & is_valid_clock(col("reading")))
        .groupBy("origin_airport_dk", "cancelled_flag", "clock")
        .agg(
            count("*").alias("times"),
            count_if(legacy_ts < exact_ts).alias("early_times"),
            F.sum(minutes_between(legacy_ts, exact_ts)).alias("minutes_lost"),
        )
    )


def audit_airport_codes(
    staged: DataFrame, dictionary: DataFrame, readings: DataFrame
) -> DataFrame:
    """Classify flights' airport codes as ``missing``, ``ambiguous``, ``no_weather`` or ``ok``."""
    route_airports = posexplode(array("origin_airport_dk", "dest_airport_dk"))
    traffic = (
        staged.select(route_airports.alias("is_arrival", "airport_code"))
        .filter(col("airport_code").isNotNull())
        .groupBy("airport_code")
        .agg(
            count_if(col("is_arrival") == 0).alias("departures"),
            count_if(col("is_arrival") == 1).alias("arrivals"),
        )
    )
    airport_lookup = dictionary.groupBy(col("iata_code").alias("airport_code")).agg(
        count("*").alias("dictionary_rows"), F.min("icao_code").alias("station")
    )
    stations = readings.select("station").distinct().withColumn("reports", lit(True))
    status = (
        when(col("dictionary_rows") == 0, "missing")
        .when(col("dictionary_rows") > 1, "ambiguous")
        .when(col("reports"), "ok")
        .otherwise("no_weather")
    )
    return (
        traffic.join(
            airport_lookup.join(stations, "station", "left"), "airport_code", "left"
        )
        .fillna({"dictionary_rows": 0})
        .select(
            "airport_code",
            "departures",
            "arrivals",
            "dictionary_rows",
            status.alias("status"),
        )
    )


def audit_weather_history(history: DataFrame) -> DataFrame:
    """Return SCD2 integrity counts per station. Expect one current version and no broken links.

    Each version is exploded into its start time and the expected start time of its successor.
    Grouping by that timestamp detects conflicts and missing successors without a self-join.
    """
    start, end, is_current = map(
        col, ["effective_from_dttm", "effective_to_dttm", "is_current_flg"]
    )
    is_start = col("mark") == 0
    boundary_counts = (
        history.select(
            "*",
            posexplode(array(start, next_version_start(end))).alias("mark", "moment"),
        )
        .groupBy("airport_rk", "moment")
        .agg(
            count_if(is_start).alias("starts"),
            count_if(is_start & is_current).alias("current"),
            count_if(is_start & (end < start)).alias("inverted"),
            count_if(~is_start & ~is_current).alias("expected"),
        )
    )
    has_start = col("starts") > 0
    return boundary_counts.groupBy("airport_rk").agg(
        F.sum("starts").alias("versions"),
        F.sum("current").alias("current_versions"),
        F.sum("inverted").alias("inverted_versions"),
        count_if(col("starts") > 1).alias("conflicting_times"),
        F.sum(when(has_start, 0).otherwise(col("expected"))).alias("broken_links"),
        F.min(when(has_start, col("moment"))).alias("first_from"),
        F.max(when(has_start, col("moment"))).alias("last_from"),
    )
