"""Filesystem operations that Spark does not expose in its Python API.

They use the session's Hadoop configuration, so they work with any storage that Spark can read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def require_folder(self) -> StoragePath:
        if not self.is_folder():
            raise FileNotFoundError(f"No such folder: {self}")
        return self

    def make_folder(self) -> StoragePath:
        self._system.mkdirs(self._path)
        return self

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create this directory and delete it on exit. If the path already exists, raise without deleting it."""
        if self.exists():
            raise FileExistsError(f"{self} was made by someone else")
        try:
            yield str(self.make_folder())
        finally:
            self._system.delete(self._path, True)

    def names(self) -> list[str]:
        """List the entry names in a small directory, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``. Raise instead of overwriting if ``target`` exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by someone else")


def as_pattern(path: StoragePath | str) -> str:
    """Escape glob characters in a path, since Spark's readers would interpret them as wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def list_scanned_paths(scan_df: DataFrame) -> DataFrame:
    """Return the URL-encoded ``path`` of every input file of a scan, without transferring the list to Python."""
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("path")
