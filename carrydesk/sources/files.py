"""Small-file operations using the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, which resolves the same way in later sessions."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden entry names in `folder`, or [] if it does not exist."""
        if not self.exists(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically. Return False without overwriting if `path` already exists."""
        temp_path = self._path(
            posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. `target` must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def delete(self, folder: str) -> None:
        """Delete a folder recursively. Use only on folders that the caller created."""
        self._system.delete(self._path(folder), True)

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time, which file stream sources use to order their input."""
        self._system.setTimes(self._path(path), epoch_millis, -1)
