"""Stage airport reference data, publish the airport dictionary and track SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from airstrata import tables
from airstrata.functions.keys import nulls_last_sort_key
from airstrata.operators.history import merge_scd2_snapshot
from airstrata.warehouse import Load, Table, Warehouse

AIRPORT_VERSIONS = Table(
    "dds_dict.airport_versions",
    {
        "ident": "string",
        "version_no": "int",
        **tables.AIRPORT_VALUE_COLUMNS,
        "is_current_flg": "boolean",
        "is_deleted_flg": "boolean",
    },
    primary_key=["ident", "version_no"],
)


def stage_airports(raw: DataFrame) -> DataFrame:
    """Select the six columns used by the warehouse and drop exact duplicates."""
    return raw.select(*tables.AIRPORT_VALUE_COLUMNS).distinct()


def refresh_staged_airports(warehouse: Warehouse, load: Load | None = None) -> None:
    """Replace ``stg.airports_data`` from ``ods.airports_data``."""
    staged = stage_airports(warehouse.read(tables.RAW_AIRPORTS))
    warehouse.replace(tables.STAGED_AIRPORTS, staged, load)


def refresh_dictionary(warehouse: Warehouse, load: Load | None = None) -> None:
    """Publish the staged airports unchanged. With no primary key, duplicate codes are allowed."""
    warehouse.replace(
        tables.AIRPORT_DICTIONARY, warehouse.read(tables.STAGED_AIRPORTS), load
    )


def map_airports_to_stations(dictionary: DataFrame) -> DataFrame:
    """Map each ``origin_airport_dk`` to one ``station``, using its smallest ICAO code."""
    return (
        dictionary.dropna(subset=["iata_code", "icao_code"])
        .groupBy(col("iata_code").alias("origin_airport_dk"))
        .agg(F.min("icao_code").alias("station"))
    )


def merge_airport_edition(
    warehouse: Warehouse, airports: DataFrame, load: Load | None = None
) -> None:
    """Merge a full airport snapshot into ``dds_dict.airport_versions``.

    Rows are deduplicated on the natural key ``ident``, keeping the one whose values sort first.
    """
    value_columns = [name for name in tables.AIRPORT_VALUE_COLUMNS if name != "ident"]
    snapshot = (
        airports.filter(col("ident").isNotNull())
        .groupBy("ident")
        .agg(
            min_by(struct(*value_columns), nulls_last_sort_key(*value_columns)).alias(
                "entry"
            )
        )
        .select("ident", "entry.*")
    )
    versions = merge_scd2_snapshot(
        warehouse.read_or_empty(AIRPORT_VERSIONS), snapshot, ["ident"]
    )
    warehouse.replace(AIRPORT_VERSIONS, versions, load)
