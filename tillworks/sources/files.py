"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._make_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def _child(self, name: str):
        return self._make_path(self._root, name)

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern, in ascending order."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the matching file whose name sorts last, or None if none matches."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return None
        stream = self._files.open(statuses[-1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder. The target must not already exist."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)
