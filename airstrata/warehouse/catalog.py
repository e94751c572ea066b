"""Register warehouse tables in the Spark SQL catalog as views with the same names."""

from __future__ import annotations

from airstrata.warehouse.store import MONTH_COLUMN, Warehouse


def register_tables(warehouse: Warehouse) -> list[str]:
    """Create a database per layer and a view per table, and return the view names.

    This enables queries such as ``SELECT * FROM dds.completed_flights``. Each view is pinned to the
    current table version, so call this again after a load. Views with the same names are replaced.

    Each view adds a ``stored_month`` column, e.g. ``2024-03`` or ``undated``. Filtering on it
    prunes the other month partitions.
    """
    spark = warehouse.spark
    view_names = []
    for layer in warehouse.layers():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table_name in warehouse.table_names(layer):
            spark.sql(
                f"CREATE OR REPLACE VIEW {table_name} AS {_build_view_query(warehouse, table_name)}"
            )
            view_names.append(table_name)
    return view_names


def _build_view_query(warehouse: Warehouse, table_name: str) -> str:
    partition_queries = [
        f"SELECT *, '{month}' AS {MONTH_COLUMN} FROM parquet.`{location}`"
        for location, month in warehouse.month_by_location(table_name).items()
    ]
    if partition_queries:
        return " UNION ALL ".join(partition_queries)
    columns = [*warehouse.read(table_name).dtypes, (MONTH_COLUMN, "string")]
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{column}`" for column, data_type in columns
    )
    return f"SELECT {', '.join(null_exprs)} LIMIT 0"
