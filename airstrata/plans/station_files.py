"""Load selected station files into ``ods.weather``, either from a manifest or incrementally.

Files are selected by name from a directory listing, so other files are never opened.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, sha2, when

from airstrata.operators.joins import lookup_join
from airstrata.operators.projection import create_string_df
from airstrata.plans import raw
from airstrata.sources.folders import Folder
from airstrata.sources.lines import list_files
from airstrata.sources.scratch import Scratch
from airstrata.tables import RAW_WEATHER, WEATHER_FORMAT
from airstrata.warehouse import Load, Warehouse

# Commit label prefixes, followed by a hash of the file name. The urgent prefix sorts first.
URGENT, USUAL = "urgent-", "usual-"


def load_listed_weather(
    warehouse: Warehouse,
    location: str,
    file_by_station: Mapping[str, str],
    strict: bool = False,
    load: Load | None = None,
    multiline: bool = False,
) -> None:
    """Overwrite ``ods.weather`` with the file listed for each station under ``location``.

    Each file loads or fails independently, and its rows take their station from the manifest.
    The report has a ``station`` column and marks files outside the manifest as ``unlisted``.
    If ``strict``, a missing or rejected file fails the run and leaves the table unchanged.
    """
    manifest_df = create_string_df(
        warehouse.spark, file_by_station.items(), "station", "file_name"
    )
    with Scratch(warehouse.spark) as scratch:
        manifest_df = scratch.materialize(manifest_df)
        files_df = scratch.materialize(list_files(Folder(warehouse.spark, location)))
        matched_files_df = files_df.join(manifest_df, "file_name", "left_semi")
        records_df = _read_station_files(matched_files_df, location, scratch, multiline)
        fallback_status = when(isnull("station"), "unlisted").otherwise("missing")
        report_df = (
            manifest_df.join(
                files_df.select("file_name").distinct(), "file_name", "full"
            )
            .join(raw.build_file_report(records_df), "file_name", "left")
            .withColumn("status", coalesce("status", fallback_status))
            .fillna(raw.EMPTY_FILE_COUNTS)
        )
        records_df = lookup_join(records_df, manifest_df, ["file_name"], "inner")
        raw.publish_raw_table(
            warehouse, RAW_WEATHER, records_df, report_df, strict, load
        )


def append_weather(
    warehouse: Warehouse,
    location: str,
    urgent_stations: Sequence[str] = (),
    multiline: bool = False,
) -> int:
    """Append station files not yet in ``ods.weather`` and return the number of files loaded.

    Each file is committed separately, urgent stations first. The commit also marks the file as
    processed, so a retry after any interruption loads exactly the remaining files.
    An invalid line blocks all uncommitted files in the same folder.
    """
    spark = warehouse.spark
    file_name_hash = sha2("file_name", 256)
    commit_labels, unlabeled_df = warehouse.parts(RAW_WEATHER)
    committed_df = create_string_df(
        spark, ([label.partition("-")[2]] for label in commit_labels), "digest"
    )
    committed_df = committed_df.union(
        unlabeled_df.select("file_name").distinct().select(file_name_hash)
    )
    files_df = list_files(Folder(spark, location)).withColumn("digest", file_name_hash)
    previous_report_df = warehouse.read_or_empty(raw.report_table(RAW_WEATHER)).select(
        *raw.REPORT_COLUMNS
    )
    previous_report_df = previous_report_df.join(
        committed_df, file_name_hash == col("digest"), "left_semi"
    )
    with Scratch(spark) as scratch:
        pending_files_df = files_df.join(committed_df, "digest", "left_anti")
        records_df = _read_station_files(pending_files_df, location, scratch, multiline)
        report_df = raw.with_hidden_files(
            raw.build_file_report(records_df, by_folder=True), location
        )
        report_df = raw.write_file_report(
            warehouse, RAW_WEATHER, previous_report_df.unionByName(report_df)
        )
        valid_df = raw.filter_loaded_records(records_df, report_df).withColumn(
            "station", raw.station_from_file_name()
        )
        priority_prefix = when(
            col("station").isin(list(urgent_stations)), URGENT
        ).otherwise(USUAL)
        return warehouse.append_parts(
            RAW_WEATHER, valid_df, concat(priority_prefix, file_name_hash)
        )


def _read_station_files(
    files_df: DataFrame, location: str, scratch: Scratch, multiline: bool
) -> DataFrame:
    """Read records from the given files.

    Collecting the paths is safe, since Spark needs them on the driver to plan the scan anyway.
    """
    paths = [path for (path,) in files_df.select("path").collect()]
    return raw.read_records(
        location, WEATHER_FORMAT, scratch, multiline=multiline, paths=paths
    )
