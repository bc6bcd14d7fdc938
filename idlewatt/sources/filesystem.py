"""Hadoop file system operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path on the local disk, HDFS or an object store, resolved as Spark would resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds_data(self) -> bool:
        """Return whether this is a file or a directory with any entry not hidden from Spark."""
        return self.is_file() or len(self._matches("[^_.]*")) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths under this directory that match ``pattern``."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def last(self, pattern: str) -> Location | None:
        """Return the last matching path in sort order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return (
            Location(self.spark, matches[-1].getPath().toString())
            if len(matches)
            else None
        )

    def stamp(self) -> str:
        """Return a fingerprint that changes when a file here is added, removed or replaced."""
        size = self._system.getContentSummary(self._path).getLength()
        return f"{self.path} {size} {self._system.getFileStatus(self._path).getModificationTime()}"

    def move_to(self, target: Location) -> None:
        """Rename this directory to ``target``, tolerating a concurrent move by another process."""
        self._system.mkdirs(target._path.getParent())
        with suppress(Py4JJavaError):
            self._system.rename(self._path, target._path)
        if self.exists():
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. Raise ``FileExistsError`` if it exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []
