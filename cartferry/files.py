"""File utilities for any file system accessible to the Spark session (HDFS, object stores, local)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a path. Fails if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._fs.rename(self._hadoop_path(name), self._hadoop_path(new_name)):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        name = self._make_unique(prefix)
        self._fs.deleteOnExit(self._hadoop_path(name))
        return self.path(name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = self._make_unique(prefix)
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._hadoop_path(name), True)

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        return name

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._hadoop_path(pattern)) or []

    def _hadoop_path(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))
