"""Joins against lookup tables with few rows per key, where join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``. Null keys never match.

    No broadcast hint is used. Adaptive query execution measures ``lookup_df`` and broadcasts it if
    it is small; otherwise it splits skewed partitions across tasks. It can do neither if
    ``lookup_df`` was just aggregated by the same keys and so needs no shuffle of its own. Also
    joining on a hash of the keys forces that shuffle, and gives the sort a cheap leading column.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def null_safe_filter_join(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join on ``columns``. Unlike in ``lookup_join``, nulls compare as equal."""
    join_key = struct(*columns)
    return df.join(
        other_df.select(join_key.alias("_values")), join_key == col("_values"), how
    )
