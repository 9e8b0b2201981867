"""Basic file operations for any file system that Spark supports.

Delete is intentionally omitted: the library never removes existing data.
"""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

PARQUET_CODEC = "zstd"


class Entry(NamedTuple):
    name: str
    path: str
    size: int
    is_folder: bool


class Folder:
    """A path on the session's file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, safe to store for later runs that use a different working directory."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def entries(self, name: str = "") -> list[Entry]:
        """List the non-hidden entries in the folder ``name``. If it is a file, list only that file."""
        if not self.exists(name):
            return []
        visible_entries = []
        for status in self._fs.listStatus(self._child(name)):
            path = status.getPath().toString()
            entry = Entry(
                path.rsplit("/", 1)[1], path, status.getLen(), status.isDirectory()
            )
            if not entry.name.startswith(("_", ".")):
                visible_entries.append(entry)
        return sorted(visible_entries)

    def names(self, name: str = "") -> list[str]:
        """List the entry names in the folder ``name``, fetching them all from the JVM in a single call."""
        if not self.exists(name):
            return []
        jvm, child = self.spark._jvm, self._child(name)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(child)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path.rsplit("/", 1)[-1] for path in listing.splitlines()]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create the file ``name`` atomically by writing a temporary file and renaming it."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root
