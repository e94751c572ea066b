"""Quarantine invalid rows in ``<table>_rejected``, along with the rejection reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from airstrata.operators.joins import null_safe_filter_join
from airstrata.session import in_background
from airstrata.warehouse import Load, Table, Warehouse


class ValidationResult(NamedTuple):
    """A job's input, split into accepted rows and rejected rows with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


class RowsRejectedError(ValueError):
    """Raised when rows fail validation in strict mode."""


def quarantine_name(table: Table) -> str:
    return f"{table}_rejected"


def quarantine_table(table: Table, rejected_df: DataFrame) -> Table:
    """Define a table's quarantine, partitioned by month if its rows have the partition column."""
    column_types = dict(rejected_df.dtypes)
    partition_column = table.partitioned_by_month_of
    has_partition_column = (
        partition_column is not None
        and column_types.get(partition_column) == table.columns[partition_column]
    )
    return Table(
        quarantine_name(table),
        column_types,
        partitioned_by_month_of=partition_column if has_partition_column else None,
    )


def append_to_quarantine(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame, load: Load | None
) -> None:
    warehouse.append(quarantine_table(table, rejected_df), rejected_df, load)


def append_missing_to_quarantine(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame
) -> None:
    """Append the rejected rows that are not already quarantined. Reads ``rejected_df`` twice."""
    quarantine = quarantine_table(table, rejected_df)
    if warehouse.exists(quarantine):
        existing_df = warehouse.read(quarantine, quarantine.months_of(rejected_df))
        rejected_df = rejected_df.exceptAll(
            null_safe_filter_join(existing_df, rejected_df, existing_df.columns)
        )
    warehouse.append(quarantine, rejected_df)


def refresh_table(
    warehouse: Warehouse,
    table: Table,
    result: ValidationResult,
    strict: bool = False,
    load: Load | None = None,
) -> None:
    """Overwrite a table and its quarantine table.

    Both are written concurrently, but the table is published only after its quarantine.
    If ``strict``, any rejected row raises ``RowsRejectedError`` and leaves the table unchanged.
    """
    quarantine = quarantine_table(table, result.rejected)

    def write_quarantine() -> None:
        warehouse.replace(quarantine, result.rejected, load)
        if strict and (rejected_count := warehouse.read(quarantine).count()):
            raise RowsRejectedError(
                f"{table} was not changed: {rejected_count} rows are in {quarantine}"
            )

    with in_background(warehouse.spark, write_quarantine) as quarantine_future:
        warehouse.replace(
            table, result.accepted, load, precondition=quarantine_future.result
        )
