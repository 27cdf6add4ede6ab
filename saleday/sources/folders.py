"""Folder operations on any Hadoop-compatible file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A minimal Hadoop FileSystem wrapper for publishing results."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or [])

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not already exist."""
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"cannot publish {self.path}/{name}: is another writer active?"
            )


class TemporaryFolder(Folder):
    """A new folder inside `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def remove(self) -> None:
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)
