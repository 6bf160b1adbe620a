"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. Pre-existing files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(str(path))
        self._system = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(folder_path).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob, or ``None`` if nothing matches."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._system.create(self._child(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def make(self, name: str) -> str:
        """Create a subfolder and return its path."""
        self._system.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def move(self, source: str, target: str) -> bool:
        """Move ``source`` with a single rename, unless ``target`` exists. Return whether it was moved."""
        return not self.has(target) and self._system.rename(
            self._child(source), self._child(target)
        )

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a uniquely named temporary subfolder, and delete only that subfolder on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        try:
            yield self.make(name)
        finally:
            self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
