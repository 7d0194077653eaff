"""File operations that Spark's writers do not provide, for any file system the cluster is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop `FileSystem` API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString().rstrip("/")

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, for non-Hadoop libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString().rstrip("/")

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created by the current process."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path_of(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was created by another writer."
            )
