"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airstrata.sources.folders import Folder, OwnedFolder

_PARENT_SCRATCH_FOLDER: ContextVar[Folder | None] = ContextVar(
    "enclosing scratch space", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airstrata-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Scratch(OwnedFolder):
    """A temporary folder in shared storage, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str = "scratch") -> None:
        parent = _PARENT_SCRATCH_FOLDER.get() or Folder(
            spark, get_checkpoint_dir(spark)
        )
        super().__init__(parent, f"airstrata-{label}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, so that it is computed only once.

        Later scans can prune columns, and the planner knows the actual size: a small result is
        broadcast in joins, which avoids shuffling the other side.
        """
        output_path = self.new_child("rows").uri
        df.write.parquet(output_path)
        return self.spark.read.schema(df.schema).parquet(output_path)


def materialize(df: DataFrame) -> DataFrame:
    """Call ``Scratch.materialize`` without cleanup, for data that a returned plan still reads."""
    return Scratch(df.sparkSession).materialize(df)


@contextmanager
def leaving_no_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, remove all scratch folders that this thread created within the context.

    Write out any results before the context exits.
    """
    with Scratch(spark, "job") as job_scratch:
        token = _PARENT_SCRATCH_FOLDER.set(job_scratch)
        try:
            yield
        finally:
            _PARENT_SCRATCH_FOLDER.reset(token)
