"""Ingest source files into the raw layer.

A load is a flight file, an airport file or a folder of station files. Each load is atomic: one
malformed line fails it, and the other loads continue. Every run writes a report with one row per
file to ``<table>_files``. Source files are read and parsed exactly once.

With ``multiline``, quoted fields may contain line breaks. This adds shuffles and is off by default.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from airstrata import tables
from airstrata.operators.joins import lookup_join
from airstrata.operators.projection import create_string_df, union_all
from airstrata.sources.delimited import DelimitedFormat
from airstrata.sources.folders import Folder
from airstrata.sources.lines import number_lines, scan_lines
from airstrata.sources.multiline import assemble_multiline_records
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import Load, Table, Warehouse

log = logging.getLogger(__name__)

FILE_EXTENSION = ".csv"
REPORT_COLUMNS = {
    "file_name": "string",
    "status": "string",
    "records": "bigint",
    "bad_lines": "bigint",
    "first_bad_line": "bigint",
    "loaded_rows": "bigint",
}
EMPTY_FILE_COUNTS = {"records": 0, "bad_lines": 0, "loaded_rows": 0}


class LoadFailedError(ValueError):
    """Raised when the source files cannot be loaded. The target table is left unchanged."""


def report_table(table: Table) -> Table:
    return Table(f"{table}_files", REPORT_COLUMNS)


def load_flights(
    warehouse: Warehouse,
    location: str,
    year: int,
    months: Iterable[int],
    load: Load | None = None,
    multiline: bool = False,
) -> None:
    """Overwrite ``ods.flights`` with the ``<prefix>-YYYY-MM.csv`` files under ``location``."""
    year_months = [f"{year}-{month:02d}" for month in months]
    load_flight_months(warehouse, location, year_months, load=load, multiline=multiline)


def load_flight_months(
    warehouse: Warehouse,
    location: str,
    months: Sequence[str],
    strict: bool = False,
    load: Load | None = None,
    multiline: bool = False,
) -> None:
    """Like ``load_flights``, but takes ``YYYY-MM`` months, which may span multiple years.

    Missing and malformed files are skipped, unless ``strict``. The run fails if no file loads.
    """
    table = tables.RAW_FLIGHTS
    suffixes = get_month_suffixes(months)
    with Scratch(warehouse.spark) as scratch:
        records_df = read_records(
            location, tables.FLIGHT_FORMAT, scratch, suffixes, multiline
        )
        report_df = with_hidden_files(
            build_flight_file_report(records_df, months), location, suffixes
        )
        publish_raw_table(
            warehouse, table, records_df, report_df, strict, load, may_start_empty=False
        )


def load_airports(
    warehouse: Warehouse,
    location: str,
    strict: bool = False,
    load: Load | None = None,
    multiline: bool = False,
) -> None:
    """Replace ``ods.airports_data`` by one airport file, or by all those below a folder."""
    with Scratch(warehouse.spark) as scratch:
        records_df = read_records(
            location, tables.AIRPORT_FORMAT, scratch, multiline=multiline
        )
        report_df = with_hidden_files(build_file_report(records_df), location)
        publish_raw_table(
            warehouse, tables.RAW_AIRPORTS, records_df, report_df, strict, load
        )


def load_weather(
    warehouse: Warehouse,
    location: str,
    strict: bool = False,
    load: Load | None = None,
    multiline: bool = False,
) -> None:
    """Overwrite ``ods.weather`` with the files under ``location``, each named ``<station>.csv``."""
    with Scratch(warehouse.spark) as scratch:
        records_df = read_records(
            location, tables.WEATHER_FORMAT, scratch, multiline=multiline
        )
        report_df = with_hidden_files(
            build_file_report(records_df, by_folder=True), location
        )
        records_df = records_df.withColumn("station", station_from_file_name())
        publish_raw_table(
            warehouse, tables.RAW_WEATHER, records_df, report_df, strict, load
        )


def get_month_suffixes(months: Sequence[str]) -> list[str]:
    return [f"-{month}{FILE_EXTENSION}" for month in months]


def station_from_file_name() -> Column:
    basename = substring_index("file_name", "/", -1)
    return regexp_replace(basename, rf"{re.escape(FILE_EXTENSION)}\z", "")


def read_records(
    location: str,
    file_format: DelimitedFormat,
    scratch: Scratch,
    suffixes: Sequence[str] = (),
    multiline: bool = False,
    paths: Collection[str] | None = None,
) -> DataFrame:
    """Parse each record into ``file_name``, ``line_no``, ``is_header``, ``is_bad`` and its fields."""
    source = Folder(scratch.spark, location)
    lines_df = scan_lines(source, suffixes, paths=paths, keep_returns=multiline)
    if multiline:
        numbered_df = number_lines(lines_df, source, scratch)
        return scratch.materialize(
            file_format.parse(
                assemble_multiline_records(numbered_df, file_format, scratch)
            )
        )
    return number_lines(file_format.parse(lines_df), source, scratch)


def build_file_report(records_df: DataFrame, by_folder: bool = False) -> DataFrame:
    """Report each file as ``loaded``, or as ``rejected`` if it has a malformed line.

    With ``by_folder``, one malformed line rejects every file in the same folder.
    """
    is_record = ~col("is_header")
    is_malformed = is_record & col("is_bad")
    load_key = (
        regexp_replace("file_name", r"[^/]*\z", "") if by_folder else col("file_name")
    )
    is_rejected = F.max("bad_lines").over(Window.partitionBy(load_key)) > 0
    return (
        records_df.groupBy("file_name")
        .agg(
            count_if(is_record).alias("records"),
            count_if(is_malformed).alias("bad_lines"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
        )
        .withColumns(
            {
                "status": when(is_rejected, "rejected").otherwise("loaded"),
                "loaded_rows": when(is_rejected, 0).otherwise(col("records")),
            }
        )
        .select(*REPORT_COLUMNS)
    )


def build_flight_file_report(
    records_df: DataFrame, months: Sequence[str], *known_file_dfs: DataFrame
) -> DataFrame:
    """Build the monthly file report, marking a month as ``missing`` if a prefix has no file for it.

    Prefixes come from the ``file_name`` column of ``records_df`` and of any ``known_file_dfs``.
    """
    prefix = regexp_replace(
        "file_name", rf"-[0-9]+-[0-9]+{re.escape(FILE_EXTENSION)}\z", ""
    )
    expected_files = array(
        *(concat(prefix, lit(suffix)) for suffix in get_month_suffixes(months))
    )
    is_found = col("file_name") == col("expected")
    outcome_columns = [name for name in REPORT_COLUMNS if name != "file_name"]
    return (
        union_all([build_file_report(records_df), *known_file_dfs])
        .withColumn("expected", explode(expected_files))
        .groupBy("expected")
        .agg(
            *(F.max(when(is_found, col(name))).alias(name) for name in outcome_columns)
        )
        .withColumnRenamed("expected", "file_name")
        .fillna({"status": "missing", **EMPTY_FILE_COUNTS})
    )


def with_hidden_files(
    report_df: DataFrame, location: str, suffixes: Sequence[str] = ()
) -> DataFrame:
    """Add a ``hidden`` row for each file or folder that Spark cannot read because of its name."""
    spark = report_df.sparkSession
    suffix_filter = (*suffixes, "/") if suffixes else ""
    hidden_names = [
        name
        for name in Folder(spark, location).hidden_entries()
        if name.endswith(suffix_filter)
    ]
    if not hidden_names:
        return report_df
    hidden_df = create_string_df(
        spark, ((name, "hidden") for name in hidden_names), "file_name", "status"
    )
    return union_all([report_df, hidden_df]).fillna(EMPTY_FILE_COUNTS)


def filter_loaded_records(records_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return the fields and ``file_name`` of the records in files reported as ``loaded``."""
    loaded_files_df = report_df.filter(col("status") == "loaded").select("file_name")
    accepted_df = lookup_join(
        records_df.filter(~col("is_header")),
        loaded_files_df,
        ["file_name"],
        "left_semi",
    )
    return accepted_df.drop("line_no", "is_header", "is_bad")


def write_file_report(
    warehouse: Warehouse, table: Table, report_df: DataFrame
) -> DataFrame:
    """Overwrite a table's file report, log the failed files, and return the stored report."""
    warehouse.replace(
        Table(report_table(table).name, dict(report_df.dtypes)), report_df
    )
    stored_report_df = warehouse.read(report_table(table))
    log_failed_files(table, stored_report_df)
    return stored_report_df


def log_failed_files(table: Table, report_df: DataFrame) -> None:
    """Log every file that did not load, fetching rows to the driver one partition at a time."""
    for row in report_df.filter(col("status") != "loaded").toLocalIterator():
        station = row.asDict().get("station")
        file_label = (
            f"{row.file_name} of station {station}" if station else row.file_name
        )
        if row.status == "hidden":
            log.error(
                "%s: %s is skipped, as its name starts with _ or .", table, file_label
            )
        elif row.status != "rejected":
            level = logging.ERROR if station else logging.WARNING
            log.log(level, "%s: %s is %s", table, file_label, row.status)
        elif row.bad_lines:
            log.error(
                "%s: %s is rejected at line %d", table, file_label, row.first_bad_line
            )
        else:
            log.error(
                "%s: %s is rejected with the rest of its folder", table, file_label
            )


def publish_raw_table(
    warehouse: Warehouse,
    table: Table,
    records_df: DataFrame,
    report_df: DataFrame,
    strict: bool,
    load: Load | None,
    may_start_empty: bool = True,
) -> None:
    """Publish the loaded records. An existing table is never overwritten if no files load."""
    report_df = write_file_report(warehouse, table, report_df)
    status = col("status")
    counts_df = report_df.agg(
        count_if(status != "unlisted"), count_if(status == "loaded")
    )
    file_count, loaded_count = counts_df.first()
    if (strict and loaded_count < file_count) or (
        loaded_count == 0 and (warehouse.exists(table) or not may_start_empty)
    ):
        raise LoadFailedError(
            f"{table} was not changed: {loaded_count} of {file_count} files load; see {report_table(table)}"
        )
    warehouse.replace(table, filter_loaded_records(records_df, report_df), load)
