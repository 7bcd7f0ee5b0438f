"""Small-file and directory operations on any Hadoop-compatible file system.

All operations use the Hadoop FileSystem API, so HDFS and object stores work like local
directories. This module never reads or writes table data.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching a glob pattern, or None."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def made_for_a_block(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        try:
            yield
        finally:
            self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")
