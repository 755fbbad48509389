"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

_LONG_BYTES = 8


class Location:
    """A path or glob pattern, resolved as the session's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def matches(self) -> list[str]:
        """Return the existing paths that match this pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each matching file, keyed by path."""
        statuses = self._files.globStatus(self._path) or []
        return {status.getPath().toString(): status.getLen() for status in statuses}

    def rename_to(self, target: Location) -> None:
        """Rename this folder to `target`, which must not already exist."""
        if target.matches() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path, True).close()

    def write_number(self, number: int) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.writeLong(number)
        finally:
            stream.close()

    def read_number(self) -> int | None:
        """Return the value written by `write_number`, or None for a missing or incomplete file."""
        if (
            not self.is_file()
            or self._files.getFileStatus(self._path).getLen() != _LONG_BYTES
        ):
            return None
        stream = self._files.open(self._path)
        try:
            return stream.readLong()
        finally:
            stream.close()

    def remove_on_exit(self) -> None:
        """Mark a folder the caller just created for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
