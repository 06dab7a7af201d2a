"""Spark session setup, shared working directories and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Three years of monthly partitions. A task that exceeds this limit falls back to sorting its remaining rows.
MAX_WRITERS_PER_TASK = 36

# One entry per active write that relies on CONCURRENT_WRITERS_SETTING; acts as a per-session reference count.
_unsorted_writes: list[SparkSession] = []
_unsorted_writes_lock = threading.Lock()


def build_session() -> SparkSession:
    """Get or create a session with the library's settings. Master, memory and parallelism are left to the cluster."""
    return (
        SparkSession.builder.appName("farelake")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="farelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/farelake-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to truncate its lineage and tolerate executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so partitioned writes keep one file open per partition instead of sorting.

    Spark only exposes this as a session setting, which must not change during a write, so it stays set until all
    overlapping writes have finished. An existing user-configured value is left unchanged.
    """
    with _unsorted_writes_lock:
        owns_setting = (
            spark in _unsorted_writes
            or spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(CONCURRENT_WRITERS_SETTING, MAX_WRITERS_PER_TASK)
            _unsorted_writes.append(spark)
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            if owns_setting:
                _unsorted_writes.remove(spark)
                if spark not in _unsorted_writes:
                    spark.conf.unset(CONCURRENT_WRITERS_SETTING)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in submission order. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
