"""Session configuration, the shared working directory, and helpers for running Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.app.name": "shoptrail",
    "spark.ui.enabled": "false",
    # Prevent streams that checkpoint a DataFrame in every batch from filling the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default encoding has no Parquet statistics, so timestamp filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batches are cached for only seconds, and compressing one takes as long as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Streaming state keyed by session or event ID outgrows the heap; RocksDB stores it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a configured session; ``settings`` extend or override the defaults."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply default settings and force the time zone to UTC, which all dates and hours use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive execution coalesces them."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def cache_bytes(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of the current executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    # Executors are equally sized. The list includes the driver, which caches rows only when there
    # are no separate executors.
    return median_low(storage_bytes) * max(1, len(storage_bytes) - 1)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without the setting a single-machine session gets a temporary folder, and a cluster an error:
    there a temporary folder would be a different one on every machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/shoptrail/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that executor loss can't change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Persist ``rows`` to memory and disk for the ``with`` block, and yield the row count.

    The cache is materialized eagerly, so that concurrent jobs don't each compute it, and so that
    Spark knows its actual size when it decides what to broadcast.
    """
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all, then raise the first error, if any.

    The threads inherit the caller's job group, so stopping a stream also cancels them. Jobs beyond
    ``max_workers`` are queued.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(make_inheritable(job)) for job in jobs]
    return [future.result() for future in futures]
