"""A ``foreachBatch`` sink that writes to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airstrata.sources.scratch import Scratch
from airstrata.warehouse import Load, Table, Warehouse

ApplyBatch = Callable[[DataFrame, Load, Scratch], None]


def read_raw_stream(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Read a raw table as a stream of Parquet files from ``location`` and its subdirectories."""
    return spark.readStream.schema(table.schema).parquet(
        location, recursiveFileLookup=True
    )


def start(
    warehouse: Warehouse,
    target: Table,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    **trigger: Any,
) -> StreamingQuery:
    """Start streaming into a table, or resume from the checkpoint at ``<root>/streams/<table>``.

    ``apply_batch`` receives each micro-batch, the ``Load`` to pass to its writes, and batch-scoped
    scratch space. After a restart, Spark may replay the last batch with the same batch ID; tables
    that have already committed that load skip it. ``trigger`` is passed to Spark unchanged,
    e.g. ``availableNow=True`` or ``processingTime="10 minutes"``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts. If the checkpoint is lost, the query gets a new
        # ID, so its batches are not mistaken for replays when batch IDs restart from 0.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with Scratch(warehouse.spark, "batch") as scratch:
            apply_batch(batch_df, Load(f"stream {query_id}", batch_id), scratch)

    checkpoint_dir = warehouse.root / "streams" / target.name
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir.uri
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def with_deduplication(
    warehouse: Warehouse, target: Table, apply_batch: ApplyBatch
) -> ApplyBatch:
    """Wrap ``apply_batch`` to deduplicate events across batches. Requires ``event_id`` and ``time``.

    Duplicates can arrive arbitrarily late, so IDs never expire and Spark's state store would grow
    without bound on the executors. IDs are stored in the ``<target>_seen`` table instead. That
    table is committed last, so a batch replayed after an interruption treats the same events as new.
    """
    columns = {"event_id": "string", "time": "timestamp_ntz"}
    seen_table = Table(f"{target}_seen", columns, partitioned_by_month_of="time")

    def apply_deduplicated_batch(
        batch_df: DataFrame, load: Load, scratch: Scratch
    ) -> None:
        events_df = scratch.materialize(batch_df.distinct())
        new_events_df = scratch.materialize(
            warehouse.lacking(seen_table, events_df, "event_id")
        )
        apply_batch(new_events_df, load, scratch)
        warehouse.append(seen_table, new_events_df.select(*columns), load)

    return apply_deduplicated_batch
