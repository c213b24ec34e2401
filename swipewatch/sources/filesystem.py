"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, location = hadoop_path(spark, folder)
    if not filesystem.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(location)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    filesystem, location = hadoop_path(spark, path)
    stream = filesystem.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    filesystem, target = hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(target) or not filesystem.rename(temp_path, target):
        raise FileExistsError(f"{path} was written by another job in the meantime")
