"""File system operations not covered by the DataFrame API. They work on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from nextpick.runtime import get_shared_dir


class Folder:
    """A Hadoop file system path with helpers for listing entries and reading and writing small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Folder]:
        """Create a temporary directory under the shared directory and delete it on exit."""
        temp_dir = cls(
            spark, f"{get_shared_dir(spark)}/nextpick-scratch-{uuid.uuid4().hex}"
        )
        temp_dir._files.mkdirs(temp_dir._location)
        try:
            yield temp_dir
        finally:
            temp_dir._files.delete(temp_dir._location, True)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return paths matching a glob, escaped for Spark's readers. Skips entries that Spark treats as hidden."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        paths = (status.getPath() for status in statuses)
        visible_paths = (
            path.toString()
            for path in paths
            if not path.getName().startswith(("_", "."))
        )
        return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in visible_paths]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def modified(self) -> int:
        """Return the last modification time in milliseconds since the Unix epoch."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def write_note(self, text: str = "") -> None:
        """Write a small text file at this path, creating parent directories as needed."""
        stream = self._files.create(self._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str | None:
        """Read the text written by :meth:`write_note`, or return None if the file does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
