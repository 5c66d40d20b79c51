"""Utilities for small files and directories on any file system accessible through the cluster's Hadoop config."""

import json
import threading
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

# HDFS rejects renames onto an existing file. On other file systems, this lock prevents races within one process only.
_create_lock = threading.Lock()


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of `path` in bytes, including subdirectories."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, in ascending order."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def glob_older_than(spark: SparkSession, pattern: str, cutoff: datetime) -> list[str]:
    """List the paths matching a glob pattern that were last modified before `cutoff`, in ascending order."""
    older_statuses = [
        status
        for status in _glob_status(spark, pattern)
        if status.getModificationTime() < cutoff.timestamp() * 1000
    ]
    return [status.getPath().toString() for status in older_statuses]


def glob_last(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if there is no match."""
    statuses = _glob_status(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file with the same guarantees as `create_file`."""
    create_file(spark, path, json.dumps(content).encode() + b"\n")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    _, temp_path = _resolve_filesystem(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _create_lock:
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise (
                FileExistsError(path)
                if fs.exists(hadoop_path)
                else OSError(f"Cannot create {path}")
            )


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or directory recursively. Use only on paths that the caller created."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)


def create_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory under `parent_dir` that is deleted when the application exits."""
    fs, hadoop_path = _resolve_filesystem(
        spark, f"{parent_dir}/fleetgauge-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
