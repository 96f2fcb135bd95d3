"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its URI scheme, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_filesystem(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _list_entries(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    """List a folder's non-hidden entries, sorted by name. A missing folder has no entries."""
    filesystem, pattern = _resolve_filesystem(spark, f"{escape_glob(folder)}/[^._]*")
    return filesystem.globStatus(pattern)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries."""
    return [entry.getPath().getName() for entry in _list_entries(spark, folder)]


def last_name(spark: SparkSession, folder: str) -> str | None:
    """Return the last entry name in sort order, if any, without fetching the others from the JVM."""
    entries = _list_entries(spark, folder)
    return entries[-1].getPath().getName() if entries else None


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    _, temp_path = _resolve_filesystem(
        spark, f"{posixpath.dirname(path)}/_draft-{uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    filesystem, source_path = _resolve_filesystem(spark, path)
    _, target_path = _resolve_filesystem(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {path} to {target}")


class ManagedFolder:
    """A uniquely named folder created by this process. The process never deletes any other folders.

    It is deleted on application exit unless ``keep`` is called.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_filesystem(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def keep(self) -> None:
        """Cancel the folder's deletion on application exit."""
        self._system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
