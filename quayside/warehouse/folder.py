"""Manage directories and small metadata files on any file system Spark is configured for."""

import json
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but a local file system does not, so serialize renames across threads.
_RENAME_LOCK = Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, path: str = ".") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str = ".") -> tuple[int, int]:
        """Return the file count and total size in bytes under ``path``."""
        summary = self._files.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_json(self, path: str) -> Any:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, path: str, content: Any) -> bool:
        """Atomically create a JSON file by renaming a temporary file. Return False if ``path`` already exists."""
        temp_path = f"_{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        is_published = self.move(temp_path, path)
        if not is_published:
            self.remove(temp_path)
        return is_published

    def make(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, path: str, new_path: str) -> bool:
        """Rename a file or directory. Return False if the source is missing or the target already exists."""
        source = self._path(path)
        target = self._path(new_path)
        with _RENAME_LOCK:
            if not self._files.exists(source) or self._files.exists(target):
                return False
            self._files.mkdirs(target.getParent())
            is_moved = self._files.rename(source, target)
            if not is_moved and not self._files.exists(target):
                raise OSError(
                    f"Could not rename {path} to {new_path} in {self.location}"
                )
            return is_moved

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Only use this on paths generated by the current process."""
        self._files.delete(self._path(path), True)

    def _path(self, path: str) -> Any:
        return self._new_path(self.location, path)
