"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        """Resolve `name` against this directory. Absolute paths and URIs are returned unchanged."""
        return name if name.startswith("/") or ":/" in name else f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._hadoop_path(self / pattern))
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the full path of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern))
        return matches[-1].getPath().toString() if matches else None

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory. Raises FileExistsError if the target exists."""
        target_path = self._hadoop_path(self / new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._hadoop_path(self / name), target_path
        ):
            raise FileExistsError(self / new_name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self / name)
