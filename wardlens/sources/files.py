"""File utilities for any file system that Spark supports: local, HDFS or object store."""

import json
import re
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

# Spark writes this file into a folder last, once every task's output is committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the entries in a folder, excluding the hidden ones that Spark ignores."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/[^._]*")
    return len(file_system.globStatus(pattern) or [])


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that have a success marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    markers = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(pattern)
    )
    # Fetch the paths as one string: a long-running stream has thousands, and JVM calls are slow.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(markers)
    return re.findall(f"([^/]+)/{SUCCESS_MARKER}", listing)


def remove_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Register a scratch folder created by this run for deletion when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    file_system.deleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize the path to a fully qualified URI, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toString()
        .replace(":///", ":/", 1)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small document as a single JSON file, overwriting any existing file."""
    write_bytes(
        spark, path, (json.dumps(document, indent=2, allow_nan=False) + "\n").encode()
    )


def write_report(spark: SparkSession, path: str, report: dict[str, Any]) -> None:
    """Write a JSON report with the current UTC timestamp."""
    write_json(
        spark,
        path,
        {"generated_at_utc": datetime.now(timezone.utc).isoformat(), **report},
    )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))
