"""Metadata operations on any Hadoop-compatible file system (HDFS, object stores, local).

These helpers handle only marker, report and model files, never table data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for programs that don't share Spark's defaults."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new output path")


def create_directory(
    spark: SparkSession, path: str, *, remove_at_exit: bool = False
) -> None:
    """Create a directory that must not exist yet, optionally deleting it on application exit."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"cannot create a new folder at {path}: it already exists"
        )
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create a new folder at {path}")
    if remove_at_exit:
        fs.deleteOnExit(hadoop_path)


def remove_owned_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory created by this application now, cancelling any pending delete-on-exit."""
    fs, hadoop_path = _resolve(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries :func:`list_names` would return, without fetching each name from the JVM."""
    return len(_list_entries(spark, folder))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    return sorted(entry.getPath().getName() for entry in _list_entries(spark, folder))


def _list_entries(spark: SparkSession, folder: str) -> Sequence[Any]:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory to a path that must not exist yet."""
    require_absent(spark, destination)
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, destination)[1]):
        raise OSError(f"cannot rename {source} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, json.dumps(value) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
