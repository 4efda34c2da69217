"""Read and write small metadata files on Spark's configured file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        # Join the paths in the JVM to avoid a Py4J call per entry: long-running streams create thousands of versions.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def create_until_exit(self, directory: str) -> None:
        """Create a new directory that is deleted on application exit."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))

    def move(self, path: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"Could not move {path} to {target}")

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another run has already written {path}")
