"""File listing and marker file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


@dataclass(frozen=True)
class Location:
    """A file or folder path, for metadata and small marker files only. Spark handles data I/O."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, as required by non-Spark libraries."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def version(self) -> str:
        """Return a version string built from the file's size and modification time."""
        file_system, path = self._resolve()
        status = file_system.getFileStatus(path)
        return f"{status.getLen()}@{status.getModificationTime()}"

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def rename(self, target: Location) -> None:
        """Move this file or folder to ``target``. The target must not exist, but its parent must."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"{self.path} could not be renamed to {target.path}.")

    @contextmanager
    def temporary_child(self) -> Iterator[Location]:
        """Create a temporary subfolder and delete it on exit."""
        child = self / f"run-{uuid.uuid4().hex}"
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        try:
            yield child
        finally:
            file_system.delete(path, True)

    def glob(self, pattern: str) -> list[Location]:
        """Return the entries under this folder that match the pattern, sorted by path."""
        file_system, path = (
            Location(self.spark, escape_glob(self.path)) / pattern
        )._resolve()
        matches = sorted(
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return [Location(self.spark, entry) for entry in matches]

    def first_bytes(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of the file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        return self.first_bytes(file_system.getFileStatus(path).getLen()).decode()

    def write_text(self, text: str = "") -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` via Py4J, as PySpark has no API for them."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
