"""File system helpers for tables, backed by the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


class HadoopDirectory:
    """A directory on a Hadoop file system. An instance can delete only the subdirectories it wrote."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._root = _get_filesystem_and_path(spark, path)
        self.path = self._system.makeQualified(self._root).toString()
        self._written: set[str] = set()

    def _at(self, name: str):
        return self._root.suffix(f"/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def subfolders(self, name: str) -> list[str]:
        """List the names of the immediate subdirectories of ``name``."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
            if entry.isDirectory()
        ]

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists(name) and self._system.rename(temp_path, self._at(name)):
            return True
        self._system.delete(temp_path, False)
        return False

    def write_parquet(
        self, prefix: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        """Write ``df`` to a new subdirectory whose name starts with ``prefix``, and return that name."""
        name = prefix + uuid.uuid4().hex
        df.write.parquet(
            f"{self.path}/{name}", mode="errorifexists", partitionBy=partition_by
        )
        self._written.add(name)
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a subdirectory or partition written by this instance. Return False for any other path."""
        is_owned = name in self._written or name.rpartition("/")[0] in self._written
        if is_owned:
            self._system.delete(self._at(name), True)
        return is_owned
