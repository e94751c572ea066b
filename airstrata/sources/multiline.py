"""Assemble records with line breaks in quoted fields, without reading a whole file in one task.

A line feed ends a record if an even number of quotes precedes it in its file. The quote count is a
running sum, computed within chunks of lines and then across the chunk totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    every,
    floor,
    isnull,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
)

from airstrata.operators.joins import lookup_join
from airstrata.sources.delimited import DelimitedFormat
from airstrata.sources.lines import strip_carriage_return
from airstrata.sources.scratch import Scratch

STRETCH_LINES = 100_000
RECORD_KEY = ("file_name", "record_no")


def assemble_multiline_records(
    lines_df: DataFrame, file_format: DelimitedFormat, scratch: Scratch
) -> DataFrame:
    """Combine numbered lines into one row per record, keeping the record's first line number.

    A stray quote can make one record span most of a file. Records with a misplaced or unclosed
    quote are therefore never concatenated; their text is null, which every format rejects.
    """
    line_text = col("line_text")
    quote_count = col("quotes")
    starts_in_quotes = col("earlier_quotes") % 2 == 1
    ends_in_quotes = (col("earlier_quotes") + quote_count) % 2 == 1
    lines_df = lines_df.withColumn("quotes", regexp_count(line_text, lit('"')))
    lines_df = scratch.materialize(
        _with_exclusive_running_sum(lines_df, "earlier_quotes", quote_count)
    )
    lines_df = scratch.materialize(
        _with_exclusive_running_sum(
            lines_df, "record_no", (~ends_in_quotes).cast("int")
        )
    )

    fragments_df = lines_df.filter(starts_in_quotes | ends_in_quotes)
    balanced_text = concat_ws(
        "", when(starts_in_quotes, '"'), line_text, when(ends_in_quotes, '"')
    )
    has_valid_quoting = file_format.is_quoted_soundly(
        strip_carriage_return(balanced_text)
    )
    is_well_formed = (F.sum(quote_count) % 2 == 0) & every(has_valid_quoting)
    malformed_df = (
        fragments_df.groupBy(*RECORD_KEY)
        .agg(is_well_formed.alias("is_sound"))
        .filter("NOT is_sound")
    )
    record_lines = collect_list(when(isnull("is_sound"), struct("line_no", line_text)))
    record_text = when(
        size(record_lines) > 0, array_join(sort_array(record_lines)["line_text"], "\n")
    )
    multiline_df = (
        lookup_join(fragments_df, scratch.materialize(malformed_df), RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(F.min("line_no").alias("line_no"), record_text.alias("line_text"))
    )
    single_line_df = lines_df.filter(~starts_in_quotes & ~ends_in_quotes).select(
        multiline_df.columns
    )
    output_exprs = {
        "is_header": col("record_no") == 0,
        "line_text": strip_carriage_return(line_text),
    }
    return (
        single_line_df.union(multiline_df).withColumns(output_exprs).drop("record_no")
    )


def _with_exclusive_running_sum(
    lines_df: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over all preceding lines in the same file."""
    chunk_keys = ["file_name", "stretch"]
    chunked_df = lines_df.withColumn("stretch", floor(col("line_no") / STRETCH_LINES))
    sum_across_chunks = F.sum(F.sum(value)).over(
        Window.partitionBy("file_name").orderBy("stretch")
    )
    chunk_offsets_df = chunked_df.groupBy(*chunk_keys).agg(
        (sum_across_chunks - F.sum(value)).alias("carried")
    )
    sum_within_chunk = (
        F.sum(value).over(Window.partitionBy(*chunk_keys).orderBy("line_no")) - value
    )
    running_sum = sum_within_chunk + col("carried")
    return chunked_df.join(chunk_offsets_df, chunk_keys).select(
        *lines_df.columns, running_sum.alias(name)
    )
