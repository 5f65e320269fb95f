"""File utilities for any Hadoop-compatible file system available to Spark."""

import json
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the paths matching the glob pattern, including subdirectories."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def is_hidden(path: str) -> bool:
    """Return whether Spark readers skip this file or directory as hidden."""
    return path.rsplit("/", 1)[-1].startswith(("_", "."))


def find_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return any non-empty file that Spark would read for the path or glob pattern, or None if there is none."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)

    def iter_data_files(statuses: Iterable[Any]) -> Iterator[str]:
        for status in statuses:
            path = status.getPath()
            if status.isDirectory():
                children = file_system.listStatus(path)
                yield from iter_data_files(
                    child
                    for child in children
                    if not is_hidden(child.getPath().getName())
                )
            elif status.getLen() and not is_hidden(path.getName()):
                yield path.toString()

    return next(iter_data_files(file_system.globStatus(hadoop_path) or ()), None)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file for format detection."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document as a single file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(
            json.dumps(document, indent=2, sort_keys=True, default=str).encode() + b"\n"
        )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON document."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
