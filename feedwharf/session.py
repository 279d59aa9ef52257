"""SparkSession configuration, and helpers for partitioning work and running jobs concurrently."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Target total size of the files read by one task.
TASK_BYTES = 128 << 20

# Maximum number of partitions a task writes concurrently before it falls back to sorting the remaining rows.
MAX_OPEN_PARTITIONS = 32

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Extracts are highly compressed, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A load generates code for every table, producing far more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with ``SESSION_DEFAULTS``, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("feedwharf")
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Settings are session-wide, so jobs in other threads may see them change mid-run. Use this only for settings where
    that is safe, such as task sizes. An override applied by several threads stays active until the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_session_conf(spark, key, value))
        yield


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Enable concurrent output writers, so tasks stream rows to a few partitions without buffering and sorting them.

    The setting must not be reverted while a partitioned write is starting, so every partitioned write that may run
    concurrently must also use this context manager.
    """
    return session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_PARTITIONS)}
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def spread_scan(scan_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a file scan across all cores, for rows that cost more to process than their stored size suggests.

    A scan that already has enough partitions, as any large scan does, is returned unchanged to avoid a shuffle.
    """
    cores = core_count(scan_df.sparkSession)
    return (
        scan_df
        if 2 * scan_df.rdd.getNumPartitions() > cores
        else scan_df.repartition(cores, *partition_cols)
    )


def repartition_paths(names: DataFrame, *cols: str) -> DataFrame:
    """Repartition file or directory paths across the tasks that will read them.

    By default, Spark would size these tasks by the path strings rather than the files. This uses at least one partition
    per core and, if a ``size_bytes`` column is present, enough partitions to keep each near ``TASK_BYTES``.
    """
    total_bytes = (
        names.agg(F.sum("size_bytes")).first()[0]
        if "size_bytes" in names.columns
        else None
    )
    return names.repartition(
        max(core_count(names.sparkSession), math.ceil((total_bytes or 0) / TASK_BYTES)),
        *cols
    )


def allocate_tasks(
    spark: SparkSession, work: Mapping[Item, float], per_core: int
) -> dict[Item, int]:
    """Return the task count for each concurrent job, where one unit of ``work`` warrants one task.

    The total is capped at roughly ``per_core`` tasks per core, since more would only add startup overhead.
    """
    units_per_task = max(sum(work.values()) / (per_core * core_count(spark)), 1)
    return {
        job: max(math.ceil(units / units_per_task), 1) for job, units in work.items()
    }


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle.

    On failure, pending jobs are cancelled and running jobs finish before the error is raised.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run several zero-argument callables with ``run_concurrently``."""
    return run_concurrently(spark, lambda job: job(), jobs)


@contextmanager
def _override_session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override one setting, tracking its original value followed by all active overrides.

    This state is stored on the session, because module globals would be serialized and sent to tasks.
    """
    lock, values_by_key = vars(spark).setdefault(
        "_feedwharf_settings", (threading.Lock(), {})
    )
    with lock:
        values = values_by_key.get(key) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        values_by_key[key] = [*values, value]
    try:
        yield
    finally:
        with lock:
            values = values_by_key.pop(key)
            del values[-1 - values[::-1].index(value)]
            if len(values) > 1:
                values_by_key[key] = values
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])
