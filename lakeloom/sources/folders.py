"""Small-file I/O on any storage Spark can write to, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A handle to a directory that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._root).toUri().getPath()

    def uri(self) -> str:
        """Return the percent-encoded URI, including scheme and host."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        self._files.mkdirs(self._child(name).getParent())
        if self.exists(name) or not self._files.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else.")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} exists already.")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a temporary subdirectory and delete it when the context exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._child(name), True)
