"""Read extracts: folders containing a copy of the raw layer and archives of the source files.

An extract has six Parquet tables: ``ods_flights``, ``ods_airports`` and ``ods_weather``, and the
line archives ``flight_lines``, ``airport_lines`` and ``weather_lines``. Each package's ``queries``
module runs that package's jobs on an extract, without touching an existing warehouse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airstrata import tables
from airstrata.plans import airports, facts, flights, weather
from airstrata.settings import HOME_AIRPORTS
from airstrata.sources.lines import unpack_archive
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import Table, Warehouse

RAW_TABLES = {
    tables.RAW_FLIGHTS: "ods_flights",
    tables.RAW_AIRPORTS: "ods_airports",
    tables.RAW_WEATHER: "ods_weather",
}
ARCHIVE_FORMATS = {
    "flight_lines": tables.FLIGHT_FORMAT,
    "airport_lines": tables.AIRPORT_FORMAT,
    "weather_lines": tables.WEATHER_FORMAT,
}
ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"


class Extract:
    """Read an extract's tables and compute the downstream layers without a warehouse."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def scratch(self) -> Scratch:
        """Scratch space for results. It is not cleaned up, since callers read them later."""
        return Scratch(self.spark, "extract")

    def raw(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            self._location(RAW_TABLES[table])
        )

    def archive(self, name: str) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self._location(name))

    def unpack(self, name: str) -> str:
        """Unpack an archive into source files and return their location."""
        target = self.scratch.new_child(name)
        unpack_archive(self.archive(name), target)
        return target.uri

    def new_warehouse(self, *raw_tables: Table) -> Warehouse:
        """Create a warehouse in scratch space containing only the given raw tables."""
        warehouse = Warehouse(self.spark, self.scratch.new_child("warehouse").uri)
        for table in raw_tables:
            warehouse.attach(table, self._location(RAW_TABLES[table]))
        return warehouse

    def staged_flights(self) -> DataFrame:
        return flights.stage_flights(self.raw(tables.RAW_FLIGHTS)).accepted.drop(
            "flight_id"
        )

    def staged_weather(self) -> DataFrame:
        return weather.stage_weather(self.raw(tables.RAW_WEATHER)).accepted

    def dictionary(self) -> DataFrame:
        return airports.stage_airports(self.raw(tables.RAW_AIRPORTS))

    def history(self) -> DataFrame:
        return weather.build_weather_history(self.staged_weather()).accepted

    def completed_flights(self) -> DataFrame:
        return facts.completed_flights(self.home_departures, self.dictionary()).accepted

    def cancelled_flights(self) -> DataFrame:
        return facts.cancelled_flights(self.home_departures, self.dictionary()).accepted

    @cached_property
    def home_departures(self) -> DataFrame:
        """Staged home airport departures, materialized because each fact table reads them twice."""
        is_home_departure = col("origin_airport_dk").isin(*HOME_AIRPORTS)
        return self.scratch.materialize(self.staged_flights().filter(is_home_departure))

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
