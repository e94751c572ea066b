"""Table constraint checks that return violations. An empty result means the constraint holds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from airstrata.functions.values import any_of, any_exceeds_max_length, text_length


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null (``null_key``) or occur more than once (``duplicate``)."""
    has_null_key = any_of(col(name).isNull() for name in keys)
    violation = when(has_null_key, "null_key").otherwise("duplicate")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(has_null_key | (col("row_count") > 1))
        .select(violation.alias("violation"), *keys, "row_count")
    )


def unique_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with any extra aggregates. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), *extra_aggs)
        .filter(col("row_count") > 1)
    )


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(any_of(col(name).isNull() for name in columns))


def length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return each distinct value that exceeds its column's maximum length, in a single scan."""
    values = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("text_value"),
            text_length(col(name)).alias("text_length"),
            lit(max_length).alias("max_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    return (
        df.filter(any_exceeds_max_length(max_lengths))
        .select(inline(array(*values)))
        .filter(col("text_length") > col("max_length"))
        .groupBy("column_name", "text_value", "text_length", "max_length")
        .agg(count("*").alias("row_count"))
    )
