"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, isnull

from airstrata.operators.joins import lookup_join

MAX_BROADCAST_ROWS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count and expects a materialized DataFrame with narrow rows. Larger inputs fall back
    to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` (default: itself) and flag representatives as ``kept``."""
    return lookup_join(df, components, ["node"]).withColumns(
        {"component": coalesce("component", "node"), "kept": isnull("component")}
    )
