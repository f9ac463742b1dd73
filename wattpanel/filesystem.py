"""File utilities for whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"


class SharedPath:
    """A path on the cluster's storage: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match `pattern`."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def mark_complete(self, note: str = "") -> None:
        """Write a completion marker to this folder, since Spark's `_SUCCESS` can be disabled."""
        (self / COMPLETION_MARKER).write_text(note)

    def complete_folders(self, pattern: str) -> list[str]:
        """Return the names of the subfolders that match `pattern` and are marked complete."""
        return [
            marker.split("/")[0]
            for marker in self.glob(f"{pattern}/{COMPLETION_MARKER}")
        ]

    def move_into(self, folder: SharedPath) -> None:
        """Move this file or folder into `folder`, keeping its name."""
        self._files.mkdirs(folder._path)
        if not self._files.rename(self._path, (folder / self._path.getName())._path):
            raise OSError(f"Could not move {self} into {folder}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedPath(SharedPath):
    """A folder that the current run created and may therefore delete."""

    def discard(self) -> None:
        """Delete the folder recursively. Nothing that reads from it may run afterwards."""
        self._files.delete(self._path, True)
