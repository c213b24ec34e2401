"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage behind it, and tells the planner its true size.
Scratch folders get random names when they are created here, and only those are ever removed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from time import monotonic
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from swipewatch.session import with_bounded_tasks
from swipewatch.sources.filesystem import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shorter steps do not produce enough shuffle data to justify a garbage collection.
LONG_STEP_SECONDS = 8.0

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="swipewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise a new output folder that is not cleaned up."""
    return path or f"{shared_folder(spark)}/swipewatch-output-{uuid4().hex}"


def _generate_scratch_path(spark: SparkSession) -> str:
    return f"{_scope_folder.get() or shared_folder(spark)}/swipewatch-scratch-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new folder, deleted when the enclosing :func:`scratch_scope` (if any) or the application exits."""
    folder = _generate_scratch_path(spark)
    if _scope_folder.get() is None:
        filesystem, location = hadoop_path(spark, folder)
        filesystem.mkdirs(location)
        filesystem.deleteOnExit(location)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written in this context. Required for long-running jobs."""
    folder = _generate_scratch_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem, location = hadoop_path(spark, folder)
        filesystem.delete(location, True)


@contextmanager
def passing_copy(
    spark: SparkSession, make: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the result of ``make`` and delete its scratch data on exit. Data written in the ``with`` body is kept."""
    outer_scope = _scope_folder.get()
    with scratch_scope(spark):
        df = make()
        token = _scope_folder.set(outer_scope)
        try:
            yield df
        finally:
            _scope_folder.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger cleanup of unreferenced shuffle files after a long-running block.

    Spark only detects them during JVM garbage collection, which it requests every 30 minutes by default. Until
    then, a multi-step job keeps the shuffle files of every step on disk.
    """
    start_time = monotonic()
    yield
    if monotonic() - start_time >= LONG_STEP_SECONDS:
        # Spark's listeners retain a reference to the latest plan, so replace it with a trivial one.
        spark.range(0, 1, numPartitions=1).collect()
        spark.sparkContext._jvm.System.gc()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with ``spark``, which defaults to its own session."""
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bounded(df: DataFrame, n_rows: int) -> DataFrame:
    """Run :func:`materialize` with bounded task sizes for a plan that shuffles about ``n_rows`` rows."""
    return materialize(with_bounded_tasks(df, n_rows), df.sparkSession)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and also return ``aggregates`` over all rows, computed without an extra scan."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in zip(names, aggregates))
    )
    materialized = materialize(observed, spark)
    metrics = observation.get
    return materialized, [metrics[name] for name in names]
