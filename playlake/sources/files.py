"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a Hadoop URI or a plain path. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of all paths matching a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        )

    def size(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._child("")).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.exists(name) and self._fs.rename(
            temp_path, self._child(name)
        )
        if not published and not self.exists(name):
            raise OSError(f"Could not create {self.path}/{name}")
        return published
