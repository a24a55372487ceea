"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._locate(".").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._locate("."))

    def names(self, pattern: str) -> list[str]:
        """List the names of the folder's entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._locate(pattern))
        ]

    def uri(self) -> str:
        """Return the folder's fully qualified URI, falling back to the session's default file system."""
        return self._files.makeQualified(self._locate(".")).toUri().toASCIIString()

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or under the relative path ``name``."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def has(self, name: str) -> bool:
        """Return whether an entry exists at the relative path ``name``."""
        return self._files.exists(self._locate(name))

    def create_text(self, name: str, chunks: Iterable[str]) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            for chunk in chunks:
                stream.write(chunk.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
