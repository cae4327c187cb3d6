"""Path utilities for any file system Spark can access, built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StoragePath:
    """A file or folder path. Intended only for listings and small marker or summary files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return StoragePath(self.spark, file_system.makeQualified(path).toString())

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return sorted glob matches under this folder as tuples of relative path components."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._glob(pattern))
        return sorted(tuple(path.split("/")[-depth:]) for path in paths)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or replaced."""
        file_system, path = self._resolve()
        return f"{self.path}@{file_system.getFileStatus(path).getModificationTime()}+{self.size()}"

    def claim(self, name: str, text: str) -> bool:
        """Atomically create this folder with one small file, and return whether this caller won.

        Exactly one concurrent caller succeeds, because a rename cannot replace a non-empty folder.
        """
        file_system, path = self._resolve()
        temp_folder = StoragePath(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        (temp_folder / name).create(text)
        file_system.rename(temp_folder._resolve()[1], path)
        return (self / name).read_text() == text

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this folder. Only used for staged data."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def read_folders(
    spark: SparkSession,
    folders: Sequence[StoragePath],
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read folders into one DataFrame. If there are none, Spark prunes downstream joins."""
    if not folders:
        return spark.range(0).limit(0).to(StructType.fromDDL(schema))
    return spark.read.load([folder.path for folder in folders], file_format, schema)
