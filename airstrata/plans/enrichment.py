"""Enriched views of staged flights for consumers other than the two fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from airstrata.functions.clocks import format_clock
from airstrata.functions.keys import row_hash
from airstrata.functions.timestamps import to_instant
from airstrata.operators.joins import lookup_join
from airstrata.plans.flights import NATURAL_KEY, scheduled_departure


def with_origin_airport(staged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join flights to the airport dictionary on origin, keeping every matching entry."""
    airport_lookup = dictionary.select(
        col("iata_code").alias("origin_airport_dk"),
        col("id").alias("airport_id"),
        col("type").alias("airport_type"),
        col("name").alias("airport_name"),
        "icao_code",
    )
    return lookup_join(staged, airport_lookup, ["origin_airport_dk"]).select(
        "carrier_code", *NATURAL_KEY, "dest_airport_dk", *airport_lookup.columns[1:]
    )


def localized_departures(staged: DataFrame, time_zone: str) -> DataFrame:
    """Return scheduled departures as formatted text, local time and an instant in ``time_zone``."""
    return staged.select(
        "carrier_flight_num",
        "origin_airport_dk",
        "flight_date",
        "scheduled_dep_tm",
        format_clock(col("scheduled_dep_tm")).alias("clock_text"),
        scheduled_departure().alias("scheduled_local"),
        to_instant(scheduled_departure(), time_zone).alias("scheduled_instant"),
    )


def build_flight_keys(staged: DataFrame) -> DataFrame:
    """Hash each natural key into a surrogate key that is stable across full refreshes."""
    return (
        staged.groupBy(*NATURAL_KEY)
        .agg(count("*").alias("row_count"))
        .withColumn("flight_key", row_hash(*map(col, NATURAL_KEY)))
    )
