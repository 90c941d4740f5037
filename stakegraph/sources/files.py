"""Basic file operations on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

STREAM_OPTIONS = {
    # By default a file stream skips files that are a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Cap the micro-batch size so that an interruption while processing a backlog loses little work.
    "maxBytesPerTrigger": str(16 << 30),
}


@dataclass(frozen=True)
class FileEntry:
    name: str
    path: str
    is_folder: bool


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's entries, sorted by name. A file returns its own entry, and a missing path an empty list."""
        if not self.exists(path):
            return []
        statuses = self._system.listStatus(self._path(path))
        listing = sorted(
            (status.getPath().toString(), status.isDirectory()) for status in statuses
        )
        return [
            FileEntry(location.rpartition("/")[2], location, is_folder)
            for location, is_folder in listing
        ]

    def names(self, path: str) -> list[str]:
        """List the sorted names of a folder's entries, using a constant number of JVM calls."""
        if not self.exists(path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path(path))
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            location.rpartition("/")[2]
            for location in joined_paths.split("\0")
            if location
        )

    def size_and_time(self, path: str) -> tuple[int, int]:
        status = self._system.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_start(self, path: str, num_bytes: int) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if the file already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def move(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not move {path} to {new_path}")
