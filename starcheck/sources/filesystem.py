"""I/O for small control files on any file system accessible with the session's credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def full_path(self, path: str) -> str:
        """Return the path qualified with scheme and host, as Spark's file sources report it."""
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted names in `folder` matching a glob, or [] if the folder is missing."""
        return [entry.getPath().getName() for entry in self._glob(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        entries = self._glob(folder, pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.tmp"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _glob(self, folder: str, pattern: str):
        return self._files.globStatus(self._path(folder, pattern)) or []
