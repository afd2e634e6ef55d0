"""A directory on any Spark-accessible file system, for metadata too small to need a table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """Manages small JSON metadata files (notes) and scratch directories under a location."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(location)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        if is_instance_of(
            spark.sparkContext._gateway,
            self._files,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        ):
            # A sidecar checksum would make a partially written metadata file unreadable.
            self._files = self._files.getRawFileSystem()
        self.location: str = self._files.makeQualified(root).toString()

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._path(relative_path))

    def is_empty(self, relative_path: str = "") -> bool:
        """Return whether the directory at ``relative_path`` (the root by default) is missing or empty."""
        return (
            not self.exists(relative_path)
            or not self._files.listStatusIterator(self._path(relative_path)).hasNext()
        )

    def any_data_file(self, relative_path: str) -> str | None:
        """Return the relative path of an arbitrary Parquet file in the given directory, or None if it has none."""
        entries = (
            self._files.listStatus(self._path(relative_path))
            if self.exists(relative_path)
            else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return next(
            (f"{relative_path}/{name}" for name in names if name.endswith(".parquet")),
            None,
        )

    def make(self, relative_path: str) -> None:
        """Create the directory at ``relative_path`` if it doesn't exist."""
        self._files.mkdirs(self._path(relative_path))

    def read_note(self, key: str) -> Any:
        """Return the value stored under ``key``, or None if its file is missing or partially written."""
        path = self._note_path(key)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())["value"]
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, key: str, value: Any) -> None:
        """Store ``value`` as JSON under ``key``."""
        stream = self._files.create(self._note_path(key), True)
        try:
            stream.write(json.dumps({"value": value}).encode())
        finally:
            stream.close()

    def remember(self, key: str, compute: Callable[[], Any]) -> Any:
        """Return the value stored under ``key``, computing and storing it if absent. It persists across restarts."""
        value = self.read_note(key)
        if value is None:
            value = compute()
            self.write_note(key, value)
        return value

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a scratch directory and yield its relative path. It is deleted on exit unless the block raises."""
        relative_path = f"_scratch/{uuid.uuid4().hex}"
        self.make(relative_path)
        yield relative_path
        self._files.delete(self._path(relative_path), True)

    def _path(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.location}/{relative_path}")

    def _note_path(self, key: str) -> Any:
        return self._path(f"_notes/{key}.json")
