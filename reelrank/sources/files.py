"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Join ``parts`` onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def in_task_store(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and path, since Python tasks cannot call the Hadoop API."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def iter_entry_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield entry names from a paginated listing of ``directory``, or nothing if it does not exist."""
    return (status.getPath().getName() for status in _iter_entries(spark, directory))


def has_file_larger_than(spark: SparkSession, path: str, n_bytes: int) -> bool:
    """Return whether the file at ``path``, or any in that directory, exceeds ``n_bytes``. Stops at the first match."""
    return any(status.getLen() > n_bytes for status in _iter_entries(spark, path))


def _iter_entries(spark: SparkSession, path: str) -> Iterator:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        entries = filesystem.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as Parquet to a new path and return a DataFrame backed by the written files."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
