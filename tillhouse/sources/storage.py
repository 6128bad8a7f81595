"""File and directory operations on any file system Spark is configured to access."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop FileSystem for a location. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the names in a directory, sorted, excluding those that Spark treats as hidden."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under a path or glob pattern."""
        statuses = self._fs.globStatus(self._path(path)) or ()
        summaries = [
            self._fs.getContentSummary(status.getPath()) for status in statuses
        ]
        return sum(s.getFileCount() for s in summaries), sum(
            s.getLength() for s in summaries
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Write a new small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new small file."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def discard(self, path: str) -> None:
        """Delete a directory recursively. Use only for data written by the current run."""
        self._fs.cancelDeleteOnExit(self._path(path))
        self._fs.delete(self._path(path), True)
