"""Exact ranks and percentiles from histograms.

Rows are counted per distinct value before sorting, so the cost of a group scales with its number
of distinct values, such as whole minutes of delay, rather than with its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from airstrata.operators.joins import lookup_join


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``size`` n and, for each percentile p, the value at rank ceil(p*n/100)."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy(value_col))
    group_size = F.sum("count").over(group_window)
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns({"position": cumulative_count, "size": group_size})
        .groupBy(*keys, "size")
        .agg(
            *(
                F.min(
                    when(
                        col("position") * 100 >= col("size") * percentile,
                        col(value_col),
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``. Ties share a rank and are all kept.

    Keys and values must not be null. Rows stay distributed across tasks even if most of them tie.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    top_values = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("rank", F.sum("count").over(rank_window) - col("count") + 1)
        .filter(col("rank") <= n)
        .select(*keys, value_col, col("rank").cast("int"))
    )
    return lookup_join(df, top_values, [*keys, value_col], "inner")
