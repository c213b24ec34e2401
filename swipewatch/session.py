"""Utilities for creating Spark sessions and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only tune Spark for the workload; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}
CONCURRENT_JOBS = 10
MIN_TASK_ROWS = 10_000
# A task may buffer its rows in several sorts at once.
MAX_TASK_ROWS = 500_000
# Jobs run concurrently only while their combined row count per core stays within this limit.
CONCURRENT_ROWS_PER_CORE = 1_000_000
CANCEL_SECONDS = 0.05


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Under ``spark-submit`` leave ``master`` unset."""
    builder = SparkSession.builder.appName("swipewatch").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a cloned session with ``settings``. Other jobs are unaffected."""
    spark = df.sparkSession
    view = f"swipewatch_{uuid4().hex}"
    session = _clone_session(spark, settings)
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def refresh_files(df: DataFrame) -> None:
    """Refresh the file listing of ``df``. All derived plans, including running streams, see the new files."""
    catalog = df.sparkSession.catalog
    view = f"swipewatch_{uuid4().hex}"
    df.createTempView(view)
    try:
        catalog.refreshTable(view)
    finally:
        catalog.dropTempView(view)


def task_count(spark: SparkSession, n_rows: int, n_concurrent: int = 1) -> int:
    """Return the task count for one of ``n_concurrent`` jobs that adaptive query execution (AQE) cannot size.

    Uses the job's share of the cores, adjusted so that tasks are neither too large nor dominated by startup overhead.
    """
    cores_per_job = ceil(spark.sparkContext.defaultParallelism / n_concurrent)
    return max(
        2,
        min(cores_per_job, ceil(n_rows / MIN_TASK_ROWS)),
        ceil(n_rows / MAX_TASK_ROWS),
    )


def with_bounded_tasks(df: DataFrame, n_rows: int) -> DataFrame:
    """Rebind ``df`` (about ``n_rows`` rows) to a session that caps shuffle tasks at roughly ``MAX_TASK_ROWS``.

    AQE sizes tasks by compressed bytes, regardless of how many sorts they run, and never creates more tasks than
    there are shuffle partitions. A DataFrame that is small relative to the core count keeps its original session.
    """
    settings = _partition_settings(df.sparkSession, n_rows)
    return with_settings(df, settings) if settings else df


def bounded_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session configured as in :func:`with_bounded_tasks`. The task size cap also applies to file scans."""
    settings = _partition_settings(spark, n_rows)
    return _clone_session(spark, settings) if settings else spark


def _partition_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    n_tasks = ceil(n_rows / MAX_TASK_ROWS)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(max(n_partitions, 2 * n_tasks)),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(n_tasks),
        "spark.sql.files.minPartitionNum": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
    }


def job_count(spark: SparkSession, n_rows: int, n_jobs: int = CONCURRENT_JOBS) -> int:
    """Return how many of ``n_jobs`` jobs should run concurrently when each processes ``n_rows`` rows.

    Small jobs leave cores idle. One large job saturates them, so a second would only double disk and memory usage.
    """
    capacity = (
        spark.sparkContext.defaultParallelism
        * CONCURRENT_ROWS_PER_CORE
        // max(1, n_rows)
    )
    return max(1, min(n_jobs, CONCURRENT_JOBS, capacity))


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``work`` to each item using ``max_workers`` threads, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``work`` in a background thread and yield its future. Its unfinished Spark jobs are cancelled on exit."""
    sc = spark.sparkContext
    tag = f"swipewatch-{uuid4().hex}"

    def run_with_job_tag() -> Result:
        sc.addJobTag(tag)
        return work()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(run_with_job_tag)
        )
        try:
            yield future
        finally:
            # Retry because Spark only cancels running jobs, and the thread may be between two jobs.
            while not future.done():
                sc.cancelJobsWithTag(tag)
                wait([future], CANCEL_SECONDS)
