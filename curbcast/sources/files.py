"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths matching a glob ``pattern``, relative to ``directory``. A missing directory has no matches."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(directory))
    fs, hadoop_path = _get_filesystem_and_path(spark, join(escaped_dir, pattern))
    depth = pattern.count("/") + 1
    matches = fs.globStatus(hadoop_path) or []
    return [
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of ``path`` in bytes, including subdirectories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any one data file in ``directory``, or None if it has none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return join(directory, name)
    return None


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted on application exit."""
    temp_dir = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or metadata file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
