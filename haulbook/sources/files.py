"""Small text file I/O and directory listings on the file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import pairwise
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def normalize_hadoop_path(uri: str) -> str:
    """Normalize a file URI from Spark to match `Folder.uri`: decode percent escapes and drop an empty host."""
    scheme, host, path, _, _ = urlsplit(uri)
    return f"{scheme}:{host and '//'}{host}{unquote(path)}"


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files at or under this path, or the subpath `name`."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set ascending modification times on the files, one second apart."""

        def get_mtime(name: str) -> int:
            return self._files.getFileStatus(self._path(name)).getModificationTime()

        for previous_name, name in pairwise(names):
            self._files.setTimes(self._path(name), get_mtime(previous_name) + 1000, -1)
            if get_mtime(name) <= get_mtime(previous_name):
                raise OSError(
                    f"the file system of {self.uri} cannot set modification times"
                )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name}")
