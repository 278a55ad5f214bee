"""Directory operations on any Hadoop-compatible file system, using Spark's credentials."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    is_folder: bool


class HadoopFileSystem:
    """Wraps the Hadoop file system for a given path: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def executor_uri(self, path: str) -> str:
        """Convert an existing path to a percent-encoded URI for pyarrow, resolving mounts."""
        uri = self._system.resolvePath(self._path(path)).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", uri)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def count(self, folder: str) -> int:
        """Count the direct children of ``folder``."""
        return len(self._system.listStatus(self._path(folder)))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def entries(self, folder: str) -> list[FileEntry]:
        """Return the direct children of ``folder`` sorted by name, or ``[]`` if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(
            FileEntry(item.getPath().getName(), item.isDirectory()) for item in statuses
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def delete(self, work_dir: str) -> None:
        """Recursively delete a working directory. Only pass directories this process created."""
        self._system.delete(self._path(work_dir), True)

    def delete_on_exit(self, work_dir: str) -> None:
        """Like ``delete``, but deferred until Spark exits."""
        self._system.deleteOnExit(self._path(work_dir))
