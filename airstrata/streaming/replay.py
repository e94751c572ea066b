"""Replay stored data as a series of file deliveries to backfill a stream or test a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from airstrata.operators.projection import evaluate_once
from airstrata.sources.folders import Folder
from airstrata.sources.lines import unpack_archive
from airstrata.warehouse import LOAD_TIME

NUM_DELIVERIES = 3


class FileDeliverySimulator:
    """Moves files from a staging directory into ``watched``, one complete delivery at a time."""

    def __init__(self, parent_dir: Folder) -> None:
        self._waiting = parent_dir.new_child("waiting")
        self.watched = parent_dir.new_child("watched")
        self.watched.create()

    @classmethod
    def of_raw_rows(
        cls, raw_df: DataFrame, parent_dir: Folder
    ) -> FileDeliverySimulator:
        """Split a raw table into deliveries of similar size, ordered by load time.

        Each delivery uses a separate scan, since one partitioned write would sort every input split.
        """
        # Add up to 1 ms of jitter so that a very large load can be split across deliveries.
        jittered_time = unix_micros(LOAD_TIME) + pmod(
            xxhash64(*raw_df.columns), lit(1000)
        )
        quantiles = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
        bounds = (
            raw_df.agg(percentile_approx(jittered_time, quantiles, 100)).first()[0]
            or []
        )
        delivery_expr = zeroifnull(
            sum(((jittered_time > bound).cast("int") for bound in bounds), lit(0))
        )
        deliveries_df = evaluate_once(raw_df, {"delivery": delivery_expr})
        simulator = cls(parent_dir)
        for delivery_id in range(NUM_DELIVERIES):
            delivery_dir = simulator._waiting / f"delivery={delivery_id}"
            deliveries_df.filter(col("delivery") == delivery_id).drop(
                "delivery"
            ).write.parquet(delivery_dir.uri)
        return simulator

    @classmethod
    def of_archive(
        cls, archive_df: DataFrame, parent_dir: Folder
    ) -> FileDeliverySimulator:
        """Unpack a line archive into files and assign them to deliveries by file name hash."""
        simulator = cls(parent_dir)
        delivery_expr = pmod(xxhash64("file_name"), lit(NUM_DELIVERIES))
        unpack_archive(
            archive_df.withColumn("delivery", delivery_expr),
            simulator._waiting,
            "delivery",
        )
        return simulator

    def land(self, delivery_id: int) -> None:
        delivery_dir = self._waiting / f"delivery={delivery_id}"
        if delivery_dir.exists():
            delivery_dir.move_to(self.watched / f"delivery-{delivery_id}")


def replay(
    start_query: Callable[[], StreamingQuery], sources: Sequence[FileDeliverySimulator]
) -> None:
    """Run a streaming query over all deliveries, restarting it before the last one."""
    delivery_ids = range(NUM_DELIVERIES)
    for run_delivery_ids in (delivery_ids[:-1], delivery_ids[-1:]):
        query = start_query()
        try:
            for delivery_id in run_delivery_ids:
                for source in sources:
                    source.land(delivery_id)
                query.processAllAvailable()
        finally:
            query.stop()
