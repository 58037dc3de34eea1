"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ManagedDirectory(NamedTuple):
    """A directory created and owned by the current run. The library deletes no other directories."""

    name: str
    path: str
    discard: Callable[[], object]


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``. Handles paths and metadata, not rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a plain or compressed text file, or ``None`` if it is empty."""
        io = self._jvm.java.io
        codec = self._codecs.getCodec(self._path(path))
        with closing(self._system.open(self._path(path))) as stream:
            reader = io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            return io.BufferedReader(reader).readLine()

    @cached_property
    def _codecs(self) -> JavaObject:
        factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        return factory(self._system.getConf())

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite."""
        target = self._path(path)
        staging_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(staging_path, target):
            self._system.delete(staging_path, False)
            raise FileExistsError(path)

    def publish_folder(self, path: str, write: Callable[[str], object]) -> None:
        """Create a directory atomically by renaming a staging directory populated by ``write``."""
        staging_dir = self.reserve(path.rpartition("/")[0], ".draft-")
        write(staging_dir.path)
        if self.exists(path) or not self._system.rename(
            self._path(staging_dir.path), self._path(path)
        ):
            staging_dir.discard()
            raise FileExistsError(path)

    def reserve(self, parent: str, prefix: str) -> ManagedDirectory:
        """Generate a unique directory path under ``parent`` without creating it."""
        name = f"{prefix}{uuid.uuid4().hex[:16]}"
        path = f"{parent}/{name}"
        return ManagedDirectory(
            name, path, discard=lambda: self._system.delete(self._path(path), True)
        )
