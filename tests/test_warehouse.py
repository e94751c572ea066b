from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from airstrata.warehouse import (
    LAYERS,
    ConstraintViolation,
    Load,
    Table,
    TableNotFound,
    Warehouse,
)
from airstrata.warehouse.catalog import register_tables
from tests.samples import (
    local_datetime,
    collect_multiset,
    make_df,
    collect_rows,
    utc_datetime,
)

NUMBERS_TABLE = Table("stg.numbers", {"id": "bigint"}, primary_key=["id"])
DAYS_TABLE = Table(
    "stg.days", {"day": "date", "amount": "bigint"}, partitioned_by_month_of="day"
)


def days(spark, *rows):
    return make_df(
        spark,
        DAYS_TABLE.schema,
        [(month and date(2024, month, 1), amount) for month, amount in rows],
    )


def test_only_missing_layers_are_created(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    assert warehouse.create_layers() == ["ods", "dds", "dds_dict", "dm"]
    assert warehouse.create_layers() == []
    assert warehouse.layers() == list(LAYERS)
    assert warehouse.read(NUMBERS_TABLE).count() == 3


def test_table_is_not_visible_until_published(spark, warehouse):
    def assert_not_visible(table, df):
        assert df.count() == 3 and warehouse.table_names("stg") == []
        with pytest.raises(TableNotFound):
            warehouse.read(table)

    Warehouse(spark, warehouse.root.uri, before_publish=assert_not_visible).replace(
        NUMBERS_TABLE, spark.range(3)
    )
    assert warehouse.table_names("stg") == ["stg.numbers"]


def test_replace_overwrites_schema_and_rows_but_preserves_reader_snapshot(
    spark, warehouse
):
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    snapshot_df = warehouse.read(NUMBERS_TABLE)
    original_locations = warehouse.locations(NUMBERS_TABLE)
    words_table = Table(NUMBERS_TABLE.name, {"word": "string"})
    with pytest.raises(ValueError, match="other columns"):
        warehouse.append(words_table, make_df(spark, words_table.schema, [("one",)]))
    warehouse.replace(words_table, make_df(spark, words_table.schema, [("one",)]))
    assert collect_rows(warehouse.read("stg.numbers")) == [("one",)]
    assert snapshot_df.count() == 3
    assert warehouse.superseded_locations(NUMBERS_TABLE) == original_locations


def test_mid_write_failure_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    failing_expr = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("disk on fire"))
    )
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(
            NUMBERS_TABLE, spark.range(100).select(failing_expr.alias("id"))
        )
    assert warehouse.read(NUMBERS_TABLE).count() == 3


def test_rejected_replace_reports_all_violations_and_keeps_existing_table(
    spark, warehouse
):
    table = Table(
        "dds.guarded",
        {"id": "int", "a": "string", "b": "string"},
        primary_key=["id"],
        unique=["a", "b"],
        not_null=["a"],
        max_lengths={"b": 2},
    )
    valid_rows = [(1, "x", None), (2, "x", None), (3, "x", "ab   ")]
    warehouse.replace(table, make_df(spark, table.schema, valid_rows))
    invalid_rows = [(1, "x", "y"), (1, "x", "y"), (None, "z", "abc"), (4, None, "y")]
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.replace(table, make_df(spark, table.schema, invalid_rows))
    assert sorted(collect_rows(exc_info.value.violations, "rule", "row_count")) == [
        ("max_length", 1),
        ("not_null", 1),
        ("primary_key", 1),
        ("primary_key", 2),
        ("unique", 2),
    ]
    assert set(collect_rows(warehouse.read(table))) == set(valid_rows)
    assert warehouse.superseded_locations(table) == []


def test_append_rejects_existing_primary_keys(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(3))
    with pytest.raises(ConstraintViolation):
        warehouse.append(NUMBERS_TABLE, spark.range(2, 5))
    assert warehouse.read(NUMBERS_TABLE).count() == 3


def test_append_casts_values_and_applies_defaults_only_to_omitted_columns(
    spark, warehouse
):
    table = Table(
        "stg.filled",
        {
            "amount": "int",
            "label": "string",
            "twice": "int",
            "processed_dttm": "timestamp_ntz",
        },
        defaults={"label": "'Unknown'"},
        generated={"twice": lambda: col("amount") * 2},
    )
    load = Load(time=utc_datetime("03-10 02:30"))
    warehouse.append(table, make_df(spark, "amount double", [(2.5,)]), load)
    positional_df = make_df(
        spark, "x decimal(4,1), y string, z int", [(Decimal("2.5"), None, 99)]
    )
    warehouse.append(table, table.by_position(positional_df), load)
    assert set(collect_rows(warehouse.read(table))) == {
        (2, "Unknown", 4, local_datetime("03-10 02:30")),
        (3, None, 6, local_datetime("03-10 02:30")),
    }
    with pytest.raises(ValueError, match="no column x, y, z"):
        warehouse.append(table, positional_df)


def test_replayed_load_is_ignored(spark, warehouse):
    for load in [
        Load("feed", 0),
        Load("feed", 1),
        Load("other", 0),
        Load("feed", 0),
        Load("feed", 1),
    ]:
        warehouse.append(DAYS_TABLE, days(spark, (1, 1)), load)
    assert warehouse.read(DAYS_TABLE).count() == 3


def test_replace_months_overwrites_only_given_partitions(spark, warehouse):
    warehouse.replace(DAYS_TABLE, days(spark, (1, 1), (2, 2), (3, 3), (None, 4)))
    assert warehouse.months(DAYS_TABLE) == ["2024-01", "2024-02", "2024-03", "undated"]
    january_files = warehouse.read(DAYS_TABLE, ["2024-01"]).inputFiles()
    with pytest.raises(ValueError, match="2024-01"):
        warehouse.replace_months(DAYS_TABLE, days(spark, (1, 9), (2, 9)), ["2024-02"])
    warehouse.replace_months(DAYS_TABLE, days(spark, (2, 20)), ["2024-02", "2024-03"])
    assert sorted(collect_rows(warehouse.read(DAYS_TABLE), "amount")) == [
        (1,),
        (4,),
        (20,),
    ]
    assert warehouse.read(DAYS_TABLE, ["2024-01"]).inputFiles() == january_files
    assert [path[-7:] for path in warehouse.superseded_locations(DAYS_TABLE)] == [
        "2024-02",
        "2024-03",
    ]


def test_path_traversal_in_table_name_is_rejected(warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.read("dm.../../elsewhere")


def test_compaction_preserves_rows_and_load_idempotency(spark, warehouse):
    batches = [days(spark, (1, 1), (2, 2)), days(spark, (2, 3))]
    for batch_id, batch_df in enumerate(batches):
        warehouse.append(DAYS_TABLE, batch_df, Load("feed", batch_id))
    expected_rows = collect_multiset(warehouse.read(DAYS_TABLE))
    assert warehouse.compact(DAYS_TABLE) == ["2024-02"]
    warehouse.append(DAYS_TABLE, batches[1], Load("feed", 1))
    assert len(warehouse.locations(DAYS_TABLE)) == 2
    assert collect_multiset(warehouse.read(DAYS_TABLE)) == expected_rows


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    def commit_competing_write(table, _):
        warehouse.replace(table, spark.range(1))

    with pytest.raises(FileExistsError):
        Warehouse(
            spark, warehouse.root.uri, before_publish=commit_competing_write
        ).replace(NUMBERS_TABLE, spark.range(5))
    assert warehouse.read(NUMBERS_TABLE).count() == 1


def test_copied_warehouse_reads_from_new_location(spark, warehouse, tmp_path):
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    shutil.copytree(tmp_path / "warehouse", tmp_path / "elsewhere")
    df = Warehouse(spark, str(tmp_path / "elsewhere")).read(NUMBERS_TABLE)
    assert df.count() == 3 and all("/elsewhere/" in path for path in df.inputFiles())


def test_tables_can_be_queried_by_name_in_sql(spark, warehouse):
    empty_table = replace(DAYS_TABLE, name="dm.nothing")
    warehouse.replace(empty_table, days(spark))
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    warehouse.append(DAYS_TABLE, days(spark, (1, 1), (2, 2)))
    warehouse.append(DAYS_TABLE, days(spark, (2, 3)))
    assert register_tables(warehouse) == ["stg.days", "stg.numbers", "dm.nothing"]
    for table in (DAYS_TABLE, NUMBERS_TABLE, empty_table):
        view_df = spark.sql(f"SELECT * FROM {table}")
        assert view_df.dtypes == [*table.columns.items(), ("stored_month", "string")]
        assert collect_multiset(view_df.drop("stored_month")) == collect_multiset(
            warehouse.read(table)
        )
    february_df = spark.sql(
        "SELECT amount FROM stg.days WHERE stored_month = '2024-02'"
    )
    assert sorted(february_df.inputFiles()) == sorted(
        warehouse.read(DAYS_TABLE, ["2024-02"]).inputFiles()
    )


def test_attached_rows_can_be_read_by_month_but_not_replaced_by_month(
    spark, warehouse, tmp_path
):
    days(spark, (1, 1), (2, 2)).write.parquet(str(tmp_path / "elsewhere"))
    warehouse.attach(DAYS_TABLE, str(tmp_path / "elsewhere"))
    assert collect_rows(warehouse.read(DAYS_TABLE, ["2024-02"]), "amount") == [(2,)]
    with pytest.raises(ValueError, match="attached"):
        warehouse.replace_months(DAYS_TABLE, days(spark), ["2024-02"])
