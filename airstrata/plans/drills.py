"""Recovery drills that interrupt a load, restart it and report the persisted state.

Use them to verify that restarts are safe on a given cluster and file system before a real outage.
Each restart creates a new ``Warehouse`` instance, so recovery relies only on persisted state.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from airstrata import tables
from airstrata.extract import Extract
from airstrata.operators.projection import union_all
from airstrata.plans import build, station_files
from airstrata.plans.queries import unpack_sources
from airstrata.warehouse import Table, Warehouse

PRIORITY_STATIONS = ("KGCC", "KJAC")


class SimulatedInterrupt(BaseException):
    """Aborts a run like a real interrupt, bypassing error handling and cleanup."""


def resume_warehouse_build(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Interrupt a build between writing and publishing ``stg.flights``, then resume it.

    Returns each table's visibility after the interrupt, the run that built it and its row count.
    """

    def interrupt_on_staged_flights(table: Table, _: DataFrame) -> None:
        if table is tables.STAGED_FLIGHTS:
            raise SimulatedInterrupt

    extract = Extract(spark, extract_dir)
    reader = extract.new_warehouse()
    with suppress(SimulatedInterrupt):
        writer = Warehouse(
            spark, reader.root.uri, before_publish=interrupt_on_staged_flights
        )
        build.build_warehouse(writer, unpack_sources(extract))
    visible_tables = [table.name for table in build.ALL_TABLES if reader.exists(table)]
    resumed_tables = [
        table.name for table in build.resume_build(Warehouse(spark, reader.root.uri))
    ]

    table_name = col("table_name")
    return build.summarize_tables(reader).select(
        table_name,
        table_name.isin(visible_tables).alias("visible_after_stop"),
        when(table_name.isin(resumed_tables), 2).otherwise(1).alias("built_in_run"),
        "row_count",
    )


def retry_weather_load(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Append station files in three attempts, interrupting the first after the priority stations.

    Returns the attempt that loaded each file and the file's row count in the final table.
    """

    def interrupt_on_non_priority_stations(table: Table, rows: DataFrame) -> None:
        if (
            table is tables.RAW_WEATHER
            and f"={station_files.USUAL}" in rows.inputFiles()[0]
        ):
            raise SimulatedInterrupt

    extract = Extract(spark, extract_dir)
    reader = extract.new_warehouse()
    location = extract.unpack("weather_lines")
    counts_per_attempt = []
    for attempt, hook in enumerate(
        [interrupt_on_non_priority_stations, None, None], start=1
    ):
        with suppress(SimulatedInterrupt):
            writer = Warehouse(spark, reader.root.uri, before_publish=hook)
            station_files.append_weather(writer, location, PRIORITY_STATIONS)
        raw_weather = reader.read_or_empty(tables.RAW_WEATHER)
        counts_per_attempt.append(
            raw_weather.groupBy("file_name", "station")
            .count()
            .withColumn("after", lit(attempt))
        )
    return (
        union_all(counts_per_attempt)
        .groupBy("file_name", "station")
        .agg(
            F.min("after").alias("attempt"), max_by("count", "after").alias("row_count")
        )
    )
