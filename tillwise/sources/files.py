"""Utilities for folders and small files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def file_names(self) -> list[str]:
        """Return the sorted names of files directly in this folder, excluding hidden files and Hadoop markers."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses if status.isFile())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, failing if `target` already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target}")

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_temporary_child(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named temporary subfolder."""
        return TemporaryFolder(self._spark, f"{self}/{prefix}-{uuid4().hex}")


class TemporaryFolder(Location):
    """A temporary folder created by the current run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} exists already")
        self.create_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
