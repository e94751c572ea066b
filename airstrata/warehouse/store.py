"""Versioned Parquet table storage using the write-audit-publish pattern.

Overwriting a Parquet directory deletes the old data before the new data exists. To keep writes
atomic, each one is staged and validated in a new directory, then published by committing a small
manifest that lists the table's data directories::

    <root>/<layer>/<table>/data-<random>/[stored_month=2024-03/]part-*.parquet
    <root>/<layer>/<table>/versions/0000000007.json

Readers always see a consistent snapshot, and a failed write leaves the table unchanged.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession

from airstrata.sources.folders import Folder, Journal, OwnedFolder
from airstrata.warehouse.table import UNDATED_PARTITION, Table

log = logging.getLogger(__name__)

# The raw, staging, modelled, reference data and data mart layers.
LAYERS = ("ods", "stg", "dds", "dds_dict", "dm")

MONTH_COLUMN = "stored_month"
PART_COLUMN = "stored_part"
ANY_MONTH = "any"
MAX_REPORTED_VIOLATIONS = 5


class TableNotFound(LookupError):
    """Raised when a table has no published version."""


class ConstraintViolation(ValueError):
    """Raised when a write fails validation. ``violations`` is the full persisted report."""

    def __init__(self, table: Table, violations: DataFrame) -> None:
        examples = (
            f"{row.rule} {row.offender}"
            for row in violations.take(MAX_REPORTED_VIOLATIONS)
        )
        super().__init__(
            f"{table} was not changed; see {table}_violations: {'; '.join(examples)}"
        )
        self.violations = violations


@dataclass(frozen=True)
class Load:
    """Metadata for one job run. ``time`` is the load timestamp for all rows it writes.

    Setting ``source`` makes the load idempotent: each table tracks the highest committed
    ``number`` per source as a high-water mark and skips replayed loads.
    """

    source: str | None = None
    number: int = 0
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of data directories; a delta on the previous version if ``is_addition`` is set."""

    number: int = 0
    schema: str = ""
    month_by_folder: dict[str, str] = field(default_factory=dict)
    last_load_by_source: dict[str, int] = field(default_factory=dict)
    is_addition: bool = False

    def has_applied(self, load: Load) -> bool:
        return self.last_load_by_source.get(load.source, -1) >= load.number

    def followed_by(
        self, table: Table, folders: dict[str, str], load: Load
    ) -> _TableVersion:
        applied_loads = {load.source: load.number} if load.source else {}
        return _TableVersion(
            self.number + 1,
            table.schema,
            folders,
            self.last_load_by_source | applied_loads,
        )


class Warehouse:
    """Reads and writes the versioned tables under a root directory.

    The ``before_publish`` hook receives the table and its staged rows after the constraint checks
    pass. It can abort the write by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        before_publish: Callable[[Table, DataFrame], None] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, location)
        self._before_publish = before_publish

    def create_layers(self) -> list[str]:
        """Create any missing layers and return their names."""
        missing_layers = [layer for layer in LAYERS if not (self.root / layer).exists()]
        for layer in missing_layers:
            (self.root / layer).create()
        return missing_layers

    def layers(self) -> list[str]:
        existing_names = self.root.names()
        return [layer for layer in LAYERS if layer in existing_names]

    def table_names(self, layer: str) -> list[str]:
        names = (f"{layer}.{name}" for name in (self.root / layer).names())
        return [name for name in names if self.exists(name)]

    def exists(self, table: Table | str) -> bool:
        return self._version(table).number > 0

    def has_applied(self, table: Table | str, load: Load) -> bool:
        return self._version(table).has_applied(load)

    def months(self, table: Table | str) -> list[str]:
        """Return the table's month partitions, e.g. ``2024-03``."""
        return sorted(set(self._version(table).month_by_folder.values()))

    def locations(self, table: Table | str) -> list[str]:
        """Return the URIs of the Parquet directories in the current table version."""
        return list(self.month_by_location(table))

    def month_by_location(self, table: Table | str) -> dict[str, str]:
        folders = self._version(table).month_by_folder
        return dict(zip(self._uris(table, folders), folders.values()))

    def superseded_locations(self, table: Table | str) -> list[str]:
        """Return the URIs of data directories not referenced by the current version.

        They are retained because running queries may still read them. They are safe to delete
        once all queries and writes that started earlier have finished.
        """
        table_dir = self._home(table)
        folders = self._version(table).month_by_folder
        active_folders = {folder.partition(f"/{PART_COLUMN}=")[0] for folder in folders}
        active_roots = {folder.split("/")[0] for folder in active_folders}
        stale_folders = []
        for name in sorted(set(table_dir.names()) - active_folders):
            if name in active_roots:
                month_folders = (
                    name + subpath
                    for subpath in _list_partition_folders(
                        table_dir / name, MONTH_COLUMN
                    )
                )
                stale_folders += [
                    folder for folder in month_folders if folder not in active_folders
                ]
            elif name.startswith("data-"):
                stale_folders.append(name)
        return self._uris(table, stale_folders)

    def read(
        self, table: Table | str, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally limited to ``months``. Later writes do not affect it."""
        version = self._version(table)
        if version.number == 0:
            raise TableNotFound(f"{table} does not exist in {self.root.uri}")
        if months is not None and ANY_MONTH in version.month_by_folder.values():
            if isinstance(table, str):
                raise ValueError(
                    f"{table} has attached rows; pass its Table to read it by month"
                )
            df = self._scan(
                table, version.schema, version.month_by_folder, [*months, ANY_MONTH]
            )
            return df.filter(table.month().isin(list(months)))
        return self._scan(table, version.schema, version.month_by_folder, months)

    def read_or_empty(
        self, table: Table, months: Collection[str] | None = None
    ) -> DataFrame:
        return (
            self.read(table, months) if self.exists(table) else table.empty(self.spark)
        )

    def parts(self, table: Table) -> tuple[set[str], DataFrame]:
        """Return the part labels committed by ``append_parts`` and the rows outside any part."""
        folders = self._version(table).month_by_folder
        unlabeled_folders = {
            name: month
            for name, month in folders.items()
            if _parse_part_value(name) is None
        }
        labels = {
            _parse_part_value(name)
            for name in folders.keys() - unlabeled_folders.keys()
        }
        return labels, self._scan(table, table.schema, unlabeled_folders)

    def lacking(self, table: Table, rows: DataFrame, join_key: str) -> DataFrame:
        """Return the rows whose join key is not in the table. ``rows`` should be materialized.

        Reads only the key column of overlapping month partitions, and needs no shuffle for small
        inputs. Rows in new partitions skip the join entirely.
        """
        existing_months = self.months(table)
        shared_months = [
            month
            for month in table.months_of(rows)
            if month in existing_months or ANY_MONTH in existing_months
        ]
        if not shared_months:
            return rows
        in_shared_month = table.month().isin(shared_months)
        candidates_df = rows.filter(in_shared_month)
        matched_keys_df = (
            self.read(table, shared_months)
            .select(join_key)
            .join(candidates_df, join_key, "left_semi")
        )
        return rows.filter(~in_shared_month).unionByName(
            candidates_df.join(matched_keys_df, join_key, "left_anti")
        )

    def attach(self, table: Table, location: str) -> None:
        """Register external Parquet data as the table's contents, without partitioning by month."""
        month = ANY_MONTH if table.partitioned_by_month_of else UNDATED_PARTITION
        folders = {Folder(self.spark, location).uri: month}
        self._audit(table, self._scan(table, table.schema, folders))
        self._publish(table, self._version(table).followed_by(table, folders, Load()))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        load: Load | None = None,
        precondition: Callable[[], None] | None = None,
    ) -> None:
        """Atomically overwrite the table's schema and data.

        ``precondition`` runs just before the commit and can abort it by raising an exception.
        """
        self._write(table, rows, load, replaced_months=None, precondition=precondition)

    def replace_months(
        self,
        table: Table,
        rows: DataFrame,
        months: Collection[str],
        load: Load | None = None,
    ) -> None:
        """Overwrite the given month partitions without reading or rewriting the others."""
        self._write(table, rows, load, replaced_months=months, allowed_months=months)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load: Load | None = None,
        instead_of_months: Collection[str] = (),
    ) -> None:
        """Append rows, matching columns by name. See ``Table.by_position`` to match by position.

        Existing rows in the ``instead_of_months`` partitions are removed in the same commit.
        """
        self._write(table, rows, load, replaced_months=instead_of_months)

    def append_parts(self, table: Table, rows: DataFrame, part_col: Column) -> int:
        """Append rows with one commit per part, in label order, and return the number of parts.

        All parts are written and validated up front, so each commit only adds a small manifest.
        Committed parts survive an interruption. The labels in ``part_col`` may contain only
        letters, digits and hyphens.
        """
        load, version = Load(), self._version(table)
        folders = self._folders_kept(table, version, replaced_months=())
        with self._draft(table) as staging_dir:
            staged_folders = _write_parquet(
                table, table.conform(rows, load.time), staging_dir, part_col
            )
            self._audit_addition(table, staged_folders, folders)
        parts = [
            list(names)
            for _, names in groupby(
                sorted(staged_folders, key=_parse_part_value), _parse_part_value
            )
        ]
        for names in parts:
            added_folders = {name: staged_folders[name] for name in names}
            if self._before_publish:
                self._before_publish(
                    table, self._scan(table, table.schema, added_folders)
                )
            folders |= added_folders
            version = version.followed_by(table, folders, load)
            if names is parts[-1]:
                self._publish(table, version)
            else:
                self._publish(
                    table,
                    replace(version, month_by_folder=added_folders, is_addition=True),
                )
        return len(parts)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to the union of old and new rows.

        ``rows`` is evaluated twice, so it should be materialized or cheap to recompute.
        """
        months = table.months_of(rows)
        existing_df = self.read_or_empty(table, months).select(*rows.columns)
        self.replace_months(
            table, merge_fn(existing_df.unionByName(rows)), months, load
        )

    def compact(self, table: Table) -> list[str]:
        """Compact month partitions that span multiple directories and return those months."""
        folder_counts = Counter(self._version(table).month_by_folder.values())
        months = sorted(month for month, count in folder_counts.items() if count > 1)
        for month in months:
            self.replace_months(
                table, self.read(table, [month]).hint("rebalance"), [month]
            )
        return months

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        load: Load | None,
        replaced_months: Collection[str] | None,
        allowed_months: Collection[str] | None = None,
        precondition: Callable[[], None] | None = None,
    ) -> None:
        load = load or Load()
        base_version = self._version(table)
        if base_version.has_applied(load):
            log.info("%s already holds load %s of %s", table, load.number, load.source)
            return
        retained_folders = self._folders_kept(table, base_version, replaced_months)
        with self._draft(table) as staging_dir:
            staged_folders = _write_parquet(
                table, table.conform(rows, load.time), staging_dir
            )
            months = set(staged_folders.values())
            if allowed_months is not None and (
                unexpected_months := months - set(allowed_months)
            ):
                raise ValueError(
                    f"{table} was offered rows of {', '.join(sorted(unexpected_months))} too"
                )
            self._audit_addition(table, staged_folders, retained_folders)
            if self._before_publish:
                self._before_publish(
                    table, self._scan(table, table.schema, staged_folders)
                )
            if precondition:
                precondition()
        self._publish(
            table,
            base_version.followed_by(table, retained_folders | staged_folders, load),
        )

    def _folders_kept(
        self,
        table: Table,
        base_version: _TableVersion,
        replaced_months: Collection[str] | None,
    ) -> dict[str, str]:
        retained_folders = {
            folder: month
            for folder, month in base_version.month_by_folder.items()
            if replaced_months is not None and month not in replaced_months
        }
        if retained_folders and base_version.schema != table.schema:
            raise ValueError(
                f"{table} is stored with other columns; replace it as a whole"
            )
        if replaced_months and ANY_MONTH in retained_folders.values():
            raise ValueError(f"{table} has attached rows; replace it as a whole")
        return retained_folders

    @contextmanager
    def _draft(self, table: Table) -> Iterator[OwnedFolder]:
        """Yield a new staging directory for the table, deleting it if the block raises."""
        staging_dir = self._home(table).new_child("data")
        try:
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise

    def _audit_addition(
        self,
        table: Table,
        staged_folders: dict[str, str],
        retained_folders: dict[str, str],
    ) -> None:
        shared_months = set(staged_folders.values()) & set(retained_folders.values())
        existing_df = (
            self._scan(table, table.schema, retained_folders, shared_months)
            if shared_months
            else None
        )
        self._audit(table, self._scan(table, table.schema, staged_folders), existing_df)

    def _audit(
        self, table: Table, rows: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        candidate_violations_df = table.violations(rows, existing_df, by_hash=True)
        if candidate_violations_df is None or candidate_violations_df.count() == 0:
            return
        violations_df = table.violations(rows, existing_df)
        if violations_df.count() > 0:
            report_table = Table(f"{table}_violations", dict(violations_df.dtypes))
            self.replace(report_table, violations_df)
            raise ConstraintViolation(table, self.read(report_table))

    def _publish(self, table: Table, version: _TableVersion) -> None:
        self._journal(table).add(version.number, asdict(version))
        log.info("published version %d of %s", version.number, table)

    def _scan(
        self,
        table: Table | str,
        schema: str,
        month_by_folder: dict[str, str],
        months: Collection[str] | None = None,
    ) -> DataFrame:
        folders = [
            name
            for name, month in month_by_folder.items()
            if months is None or month in months
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*self._uris(table, folders))

    def _uris(self, table: Table | str, folders: Iterable[str]) -> list[str]:
        """Resolve paths to URIs. Managed paths are relative so the warehouse can be relocated."""
        table_uri = self._home_uri(table)
        return [
            f"{table_uri}/{name}" if name.startswith("data-") else name
            for name in folders
        ]

    def _home_uri(self, table: Table | str) -> str:
        layer, _, name = str(table).partition(".")
        if layer not in LAYERS or not name.isidentifier():
            raise ValueError(f"{table} is not a table name like dds.completed_flights")
        return f"{self.root.uri}/{layer}/{name}"

    def _home(self, table: Table | str) -> Folder:
        return Folder(self.spark, self._home_uri(table))

    def _journal(self, table: Table | str) -> Journal:
        return Journal(self.spark, f"{self._home_uri(table)}/versions")

    def _version(self, table: Table | str) -> _TableVersion:
        journal, added_folders = self._journal(table), {}
        latest = version = _TableVersion(**(journal.latest() or {}))
        while version.is_addition and version.number > 1:
            added_folders |= version.month_by_folder
            version = _TableVersion(**journal.record(version.number - 1))
        return replace(
            latest,
            month_by_folder=version.month_by_folder | added_folders,
            is_addition=False,
        )


def _write_parquet(
    table: Table,
    rows: DataFrame,
    staging_dir: OwnedFolder,
    part_col: Column | None = None,
) -> dict[str, str]:
    """Write rows to the staging directory and return a mapping of output directory to month."""
    partition_cols = (
        {MONTH_COLUMN: table.month()} if table.partitioned_by_month_of else {}
    )
    if part_col is not None:
        partition_cols[PART_COLUMN] = part_col
    if table.rebalanced_by:
        rows = rows.hint("rebalance", *table.rebalanced_by)
    if sort_cols := [*partition_cols, *table.sorted_by]:
        rows = rows.withColumns(partition_cols).sortWithinPartitions(*sort_cols)
    rows.write.parquet(staging_dir.uri, partitionBy=list(partition_cols))
    month_by_subpath = (
        _list_partition_folders(staging_dir, MONTH_COLUMN)
        if MONTH_COLUMN in partition_cols
        else {"": UNDATED_PARTITION}
    )
    if part_col is not None:
        month_by_subpath = {
            month_path + part_path: month
            for month_path, month in month_by_subpath.items()
            for part_path in _list_partition_folders(
                Folder(staging_dir.spark, staging_dir.uri + month_path), PART_COLUMN
            )
        }
    return {
        staging_dir.name + subpath: month for subpath, month in month_by_subpath.items()
    }


def _list_partition_folders(folder: Folder, column: str) -> dict[str, str]:
    """Map each ``/<column>=<value>`` subdirectory to its partition value."""
    entries = (entry.partition("=") for entry in folder.names())
    return {f"/{key}={value}": value for key, _, value in entries if key == column}


def _parse_part_value(folder: str) -> str | None:
    return folder.partition(f"/{PART_COLUMN}=")[2] or None
