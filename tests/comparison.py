"""Assertions that Spark and DuckDB results have the same schema and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.extract import ARCHIVE_FORMATS, RAW_TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in (*RAW_TABLES.values(), *ARCHIVE_FORMATS):
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name], expected[name])
        ):
            assert _values_match(actual_value, expected_value), (
                f"{name} differs:\n{actual.slice(index, 1).to_pylist()}\n"
                f"{expected.slice(index, 1).to_pylist()}"
            )


def _values_match(actual: pa.Scalar, expected: pa.Scalar) -> bool:
    if actual == expected:
        return True
    if not (
        pa.types.is_floating(actual.type) and actual.is_valid and expected.is_valid
    ):
        return False
    return math.isclose(actual.as_py(), expected.as_py(), rel_tol=1e-9, abs_tol=1e-9)


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make columns nullable, cast tz-aware timestamps to UTC and sort rows with float keys last."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.timestamp("us", "UTC") if getattr(data_type, "tz", None) else data_type
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
