"""Utilities for paths, marker files and other small files on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments. ``pathlib`` would collapse the double slash of a URI."""
    return "/".join((str(folder).rstrip("/"), *names))


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI that resolves the same way on every machine."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under ``path``."""
    file_system, hadoop_path = _resolve_path(df.sparkSession, path)
    target = urlsplit(file_system.makeQualified(hadoop_path).toUri().toString())
    sources = map(urlsplit, df.inputFiles())
    return any(
        source.netloc == target.netloc
        and f"{source.path}/".startswith(f"{target.path}/")
        for source in sources
    )


def size(spark: SparkSession, uri: str) -> int:
    """Return an input file's size in bytes, given the percent-encoded URI reported by a scan."""
    file_system, hadoop_path = _resolve_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of everything matching a path or glob pattern, recursing into folders."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = join_path(hadoop_path.getParent().toString(), f".draft-{uuid4().hex}")
    write_text(spark, temp_path, text)
    if not file_system.rename(_resolve_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not create {path}")


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        delete_if_exists(spark, path)


def delete_if_exists(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder if it exists. Only use this on paths created by the current process."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = join_path(parent, f"{label}-{uuid4().hex}")
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
