"""Helpers for small files on any Hadoop-compatible file system the session can access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob."""
    fs, path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_hadoop_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    temp_file = f"{file.rpartition('/')[0]}/_{uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, temp_file)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode("utf-8"))
    move(spark, temp_file, file)


def move(spark: SparkSession, draft: str, destination: str) -> None:
    """Move a fully written file or folder to `destination`, failing if that already exists."""
    fs, source_path = resolve_hadoop_path(spark, draft)
    _, destination_path = resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise FileExistsError(destination)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
