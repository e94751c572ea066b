"""Projection and union helpers that need no shuffle."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, struct


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression wherever a filter references it, so one date
    would be parsed several times. Spark does not do this for generator output. Filters on other
    columns are still pushed down to the scan.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(computed)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_string_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of strings. Unlike ``createDataFrame``, it runs no Python task."""
    parsed = from_json(lit(json.dumps(list(rows))), "array<array<string>>")
    exploded_df = spark.range(0, 1, numPartitions=1).select(
        explode(parsed).alias("row")
    )
    return exploded_df.select(
        *(col("row")[i].alias(name) for i, name in enumerate(columns))
    )
