"""Parquet writes and small-file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class WriteResult:
    """A written Parquet dataset and the metrics observed during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    @property
    def count(self) -> int:
        return self.metrics["rows"]


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> WriteResult:
    """Write Parquet to a new folder, collecting the row count and ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in metrics.items()]
    observed_df = rows.observe(
        observation, F.count(F.lit(1)).alias("rows"), *metric_columns
    )
    observed_df.write.partitionBy(*partition_by).parquet(path)
    return WriteResult(rows.sparkSession, path, rows.schema, observation.get)


class Folder:
    """A folder addressed by path or URI, for listing and for I/O on files of a few kilobytes."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The folder's absolute URI, with the scheme that Spark resolves it to."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The URI without percent-encoding, as it appears in the file paths that Spark reports."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._path, name))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        entries = self._files.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def count_numbered(self, pattern: str, known_count: int = 0) -> int:
        """Count the files ``pattern.format(0)``, ``pattern.format(1)``, ..., assuming no gaps.

        Uses exponential search from ``known_count`` instead of listing the folder. This takes one
        existence check if no files were added, and about 2 * log2(n) checks for n new files.
        """
        stride = 1
        while pattern.format(known_count + stride - 1) in self:
            known_count = known_count + stride
            stride = 2 * stride
        while stride := stride // 2:
            if pattern.format(known_count + stride - 1) in self:
                known_count += stride
        return known_count

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._make_path(self._path, f".pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._make_path(self._path, name)):
            raise OSError(f"could not create {name} in {self.uri}")
