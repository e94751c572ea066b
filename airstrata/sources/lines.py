"""Read and write source files as numbered lines, in parallel regardless of file size.

A source file is either a plain text file, named by its path relative to the source location, or a
partition folder ``file_name=<escaped name>`` whose ``part-*`` files are concatenated in name order.
If a name is too long for one folder, its prefix goes in parent folders ``name_<n>=-<escaped part>``.
A line archive is a table of ``file_name``, ``line_no`` and ``line_text`` that stores many files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    url_decode,
    when,
)

from airstrata.functions.values import any_of
from airstrata.operators.joins import lookup_join
from airstrata.sources.folders import Folder
from airstrata.sources.scratch import Scratch

PART_FILE_PATTERN = r"((?:name_[0-9]+=-[^/]*/)*file_name=[^/]*)/part-[^/]*\z"
# Keeps folder names within the 255-byte limit, even at four bytes per character.
MAX_FOLDER_NAME_CHARS = 60


def scan_lines(
    source: Folder,
    suffixes: Sequence[str] = (),
    streaming: bool = False,
    paths: Collection[str] | None = None,
    keep_returns: bool = False,
) -> DataFrame:
    """Read ``line_text`` from files under ``source``. ``path`` and ``block`` identify the split.

    If ``suffixes`` or ``paths`` (from ``list_files``) are given, only matching files are opened.
    """
    reader = source.spark.readStream if streaming else source.spark.read
    lines_df = reader.text(source.uri, lineSep="\n", recursiveFileLookup=True)
    path = col("_metadata.file_path")
    line = col("value")
    if suffixes:
        suffix_filters = (
            path.endswith(suffix) | path.contains(f"{suffix}/part-")
            for suffix in suffixes
        )
        lines_df = lines_df.filter(any_of(suffix_filters))
    if paths is not None:
        lines_df = lines_df.filter(path.isin(list(paths)))
    return lines_df.select(
        path.alias("path"),
        col("_metadata.file_block_start").alias("block"),
        (line if keep_returns else strip_carriage_return(line)).alias("line_text"),
    )


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def list_files(source: Folder) -> DataFrame:
    """List ``path`` and ``file_name`` for each non-empty file or part file without opening it."""
    files_df = source.spark.read.load(
        source.uri, "binaryFile", recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    return files_df.select(
        path.alias("path"), _extract_file_name(path, source).alias("file_name")
    )


def number_lines(scanned_df: DataFrame, source: Folder, scratch: Scratch) -> DataFrame:
    """Materialize scanned rows and number them within each file.

    Replaces ``path`` and ``block`` with ``file_name``, ``line_no`` and ``is_header``. The rows
    must still be in scan order: they may have been parsed, but not shuffled. Only one row per
    input split is sorted, so a whole file is never shuffled into a single task.
    """
    indexed_df = scratch.materialize(
        scanned_df.withColumn("position", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name").orderBy("path", "block")
    preceding_line_count = F.sum("lines").over(file_window) - col("lines")
    split_offsets_df = scratch.materialize(
        indexed_df.groupBy("path", "block")
        .agg(F.min("position").alias("first"), count("*").alias("lines"))
        .withColumn("file_name", _extract_file_name(col("path"), source))
        .select(
            "path",
            "block",
            "file_name",
            (preceding_line_count - col("first")).alias("offset"),
        )
    )
    return (
        lookup_join(indexed_df, split_offsets_df, ["path", "block"], "inner")
        .withColumn("line_no", col("position") + col("offset") + 1)
        .withColumn("is_header", col("line_no") == 1)
        .drop("path", "block", "position", "offset")
    )


def mark_headers(archive_df: DataFrame) -> DataFrame:
    """Add ``is_header`` to a line archive, flagging the lowest-numbered line of each file."""
    headers_df = archive_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no")
    )
    return (
        lookup_join(archive_df, headers_df, ["file_name"], "inner")
        .withColumn("is_header", col("line_no") == col("header_no"))
        .drop("header_no")
    )


def unpack_archive(
    archive_df: DataFrame,
    target: Folder,
    subfolder_column: str | None = None,
    line_separator: str = "\r\n",
) -> None:
    """Write a line archive as source files in a new folder, splitting large files into part files.

    If given, ``subfolder_column`` is used as the top-level partition column.
    """
    file_name = col("file_name")
    chunk_size = MAX_FOLDER_NAME_CHARS
    max_name_length = archive_df.agg(F.max(length(file_name))).first()[0] or 1
    name_chunks = {
        f"name_{index}": concat(
            lit("-"), substring(file_name, -chunk_size * (index + 1), chunk_size)
        )
        for index in range((max_name_length - 1) // chunk_size, 0, -1)
    }
    name_chunks["file_name"] = substring(file_name, -chunk_size, chunk_size)
    partition_columns = (
        [subfolder_column, *name_chunks] if subfolder_column else list(name_chunks)
    )
    (
        archive_df.withColumns(name_chunks)
        .repartitionByRange(*partition_columns, "line_no")
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(target.uri, lineSep=line_separator)
    )


def _extract_file_name(path: Column, source: Folder) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    depth = source.depth() - source.is_file()
    relative_path = percent_decode(
        regexp_replace(path, rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{{depth}}}", "")
    )
    partition_path = regexp_extract(relative_path, PART_FILE_PATTERN, 1)
    full_name = percent_decode(
        regexp_replace(partition_path, r"(?:\A|/)(?:name_[0-9]+=-|file_name=)", "")
    )
    return when(relative_path.rlike(PART_FILE_PATTERN), full_name).otherwise(
        relative_path
    )
