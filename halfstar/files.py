"""File utilities for any file system that Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write. Fail if it exists."""
        temp_path = self._hadoop.Path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was created by another writer"
            )

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous across machines and libraries."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
