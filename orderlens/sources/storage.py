"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark writes this file into a folder once all of its data is committed.
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving relative paths against the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob(spark, pattern)) > 0


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of all paths that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file. Fails if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file, such as a marker or a log entry."""
    write_bytes(spark, path, text.encode())


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/orderlens-temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` that is deleted when the context exits."""
    path = create_temp_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
