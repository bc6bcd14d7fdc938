"""File I/O on shared storage for formats that Spark has no reader or writer for."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

BUFFER_BYTES = 1 << 20


def write_through_spark(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file using the session's Hadoop configuration. Call on the driver only."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path, False
    )
    try:
        stream.write(content)
    finally:
        stream.close()


def make_folder(path: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading without decompression."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=BUFFER_BYTES
    )


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read a byte range from a file in a single request."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as source:
        return source.read_at(length, offset)


@contextmanager
def created(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{posixpath.dirname(fs_path)}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    local_path = re.sub(r"^file:(//)?", "", path)
    if local_path.startswith("/"):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
