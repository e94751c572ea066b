"""Declarative table definitions used to enforce the schema and constraints on every write."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from airstrata.functions.timestamps import month_label, to_utc_wall_clock
from airstrata.functions.values import any_of, coerce
from airstrata.operators import constraints
from airstrata.operators.projection import union_all

LOAD_TIME = "processed_dttm"
UNDATED_PARTITION = "undated"


@dataclass(frozen=True, eq=False)
class Table:
    """Schema, constraints and storage layout of a warehouse table.

    Attributes:
        name: Qualified name in the form ``layer.table``.
        columns: Ordered mapping of column name to Spark SQL type.
        defaults: SQL expressions for columns missing from the input. Explicit nulls are preserved.
        generated: Columns derived from other columns on every write.
        primary_key: Columns that form a unique, non-null key.
        unique: Columns that form a unique key. Rows with a null in any of them are exempt.
        not_null: Non-nullable columns.
        max_lengths: Maximum lengths of string columns, ignoring trailing spaces.
        partitioned_by_month_of: Date or timestamp column used for monthly partitioning. Partitions
            can be overwritten independently. Rows with the same key must share a partition.
        read_date: Parser for the partitioning column, if it is a string.
        sorted_by: Sort columns within each file, which enable data skipping when filtering.
        rebalanced_by: Columns used to rebalance the input into tasks of bounded size before
            sorting by month. Intended for wide rows read directly from a file scan.
    """

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    primary_key: Sequence[str] = ()
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partitioned_by_month_of: str | None = None
    read_date: Callable[[Column], Column] | None = None
    sorted_by: Sequence[str] = ()
    rebalanced_by: Sequence[str] = ()

    def __str__(self) -> str:
        return self.name

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema).limit(0)

    def by_position(self, df: DataFrame) -> DataFrame:
        """Rename the input columns by position to match the table's leading columns."""
        if len(df.columns) > len(self.columns):
            raise ValueError(
                f"{self} has {len(self.columns)} columns, not {len(df.columns)}"
            )
        return df.toDF(*list(self.columns)[: len(df.columns)])

    def conform(self, df: DataFrame, load_time: datetime) -> DataFrame:
        """Align ``df`` to the table schema by name, coercing types and filling missing columns."""
        input_types = dict(df.dtypes)
        if unknown_cols := input_types.keys() - self.columns.keys():
            raise ValueError(f"{self} has no column {', '.join(sorted(unknown_cols))}")

        def resolve_column(name: str, data_type: str) -> Column:
            if name in input_types:
                return coerce(col(name), input_types[name], data_type)
            if name == LOAD_TIME:
                load_ts = lit(load_time)
                return (
                    load_ts if data_type == "timestamp" else to_utc_wall_clock(load_ts)
                )
            return expr(self.defaults.get(name, "NULL")).cast(data_type)

        df = df.select(
            *(
                resolve_column(name, data_type).alias(name)
                for name, data_type in self.columns.items()
            )
        )
        return df.withColumns(
            {name: build_expr() for name, build_expr in self.generated.items()}
        )

    def month(self) -> Column:
        """Return the month partition expression, e.g. ``2024-03``, using UTC for timestamps."""
        if self.partitioned_by_month_of is None:
            return lit(UNDATED_PARTITION)
        time_col = col(self.partitioned_by_month_of)
        if self.read_date:
            time_col = self.read_date(time_col)
        elif self.columns[self.partitioned_by_month_of] == "timestamp":
            time_col = to_utc_wall_clock(time_col)
        return coalesce(month_label(time_col), lit(UNDATED_PARTITION))

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the distinct month partition values for ``df``, sorted."""
        if self.partitioned_by_month_of is None:
            return [UNDATED_PARTITION]
        return sorted(
            month for (month,) in df.select(self.month()).distinct().collect()
        )

    def violations(
        self, df: DataFrame, stored: DataFrame | None = None, by_hash: bool = False
    ) -> DataFrame | None:
        """Return the ``rule``, ``offender`` and ``row_count`` of each constraint violation.

        Returns None if the table has no constraints. Existing rows in ``stored`` are assumed valid
        and are counted only when their key also appears in ``df``.

        ``by_hash`` shuffles 64-bit hashes instead of full keys. It has no false negatives, but
        collisions can cause false positives, and the original key values are not reported.
        """

        def select_keys(key_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
            if by_hash:
                has_no_nulls = ~any_of(col(name).isNull() for name in key_cols)
                key_cols = [when(has_no_nulls, xxhash64(*key_cols)).alias("key_hash")]
            keys_df = df.select(*key_cols)
            if stored is not None:
                keys_df = keys_df.union(
                    stored.select(*key_cols).join(keys_df, keys_df.columns, "left_semi")
                )
            return keys_df, keys_df.columns

        violations_by_rule = {}
        if key_cols := self.primary_key:
            violations_by_rule["primary_key"] = constraints.primary_key_violations(
                *select_keys(key_cols)
            )
        if key_cols := self.unique:
            violations_by_rule["unique"] = constraints.unique_violations(
                *select_keys(key_cols)
            )
        if self.not_null:
            null_groups = constraints.null_violations(df, self.not_null).groupBy(
                *self.not_null
            )
            violations_by_rule["not_null"] = null_groups.agg(
                count("*").alias("row_count")
            )
        if self.max_lengths:
            violations_by_rule["max_length"] = constraints.length_violations(
                df, self.max_lengths
            )
        return (
            union_all(
                map(_format_violations, violations_by_rule, violations_by_rule.values())
            )
            if violations_by_rule
            else None
        )


def _format_violations(rule: str, violations: DataFrame) -> DataFrame:
    invalid_values = struct(
        *(name for name in violations.columns if name != "row_count")
    )
    return violations.select(
        lit(rule).alias("rule"),
        to_json(invalid_values, {"ignoreNullFields": "false"}).alias("offender"),
        "row_count",
    )
