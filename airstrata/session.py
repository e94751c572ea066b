"""Create a Spark session and run independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# These settings only affect performance. Results do not depend on them or on the session time zone.
SPARK_TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned Spark session. Omit ``master`` to use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("airstrata").config(
        map={**SPARK_TUNING_CONFIG, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def in_background(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a job in a background thread and wait for it to finish when the context exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently. All jobs finish before the first error is raised."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
