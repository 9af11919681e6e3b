"""Versioned datasets in raw, cleansed and staging layers.

A layer is laid out as::

    <root>/<environment>/<domain>/<layer>/<dataset>/version=<stamp>/attempt=<n>/part-*.parquet
    <root>/<environment>/<domain>/<layer>/_published/<stamp>.<sequence>.<n>.json

Data is only ever written to new folders. All datasets that a job publishes become visible
atomically when its small JSON manifest is written, so readers never see a partial version.

Each publication has its own uniquely named manifest, and versions are resolved per dataset. Jobs
can therefore share a version stamp, whether they run concurrently or in any order. Republishing a
dataset under the same stamp replaces only that dataset.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import NoVersionError
from tallyhouse.session import run_concurrently
from tallyhouse.sources import split_files
from tallyhouse.sources.files import FileStore, estimate_task_count
from tallyhouse.sources.storage import Folder, WriteResult, write_parquet

DEFAULT_ENVIRONMENT = "develop"
VERSION_STAMP_FORMAT = "%Y%m%d_%H%M%S"
_FILE_LIST_TEMPLATE = "{}_files"


@dataclass
class Version:
    """The datasets, audit metrics and notes that one job published under a version stamp."""

    layer: "Layer" = field(repr=False)
    stamp: str
    attempt: str
    schemas: dict[str, Any] = field(default_factory=dict, repr=False)
    metrics: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    groups: dict[str, str] = field(default_factory=dict, repr=False)

    def __contains__(self, dataset: str) -> bool:
        return dataset in self.schemas

    def path(self, dataset: str) -> str:
        if dataset in self.groups:
            return f"{self.path(self.groups[dataset])}/dataset={dataset}"
        return f"{self.layer.location}/{dataset}/version={self.stamp}/attempt={self.attempt}"

    def schema(self, dataset: str) -> StructType:
        if dataset not in self:
            raise NoVersionError(
                f"version {self.stamp} of {self.layer.location} has no {dataset}"
            )
        return StructType.fromJson(self.schemas[dataset])

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset with the schema it was written with."""
        schema = self.schema(dataset)
        return (
            self.layer.spark.read.schema(schema)
            .parquet(self.path(dataset))
            .select(schema.names)
        )

    def write(
        self,
        dataset: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> WriteResult:
        """Write a dataset to a version that is being published."""
        result = write_parquet(rows, self.path(dataset), partition_by, **metrics)
        self.register(dataset, rows.schema, **result.metrics)
        return result

    def write_split(
        self,
        dataset: str,
        rows: DataFrame,
        partition_cols: Sequence[str],
        order_by: Sequence[str] = (),
        counts_df: DataFrame | None = None,
    ) -> None:
        """Write a dataset partitioned by the string columns ``partition_cols``, of any cardinality.

        Also writes a file index for ``read_folders``. If PyArrow cannot access the store, Spark
        writes the same partitions, much more slowly and without the index. The row counts in
        ``counts_df`` (see ``split_files.repartition_for_write``) are used to balance many small
        partitions across tasks.
        """
        sorted_df = split_files.repartition_for_write(
            rows, partition_cols, counts_df
        ).sortWithinPartitions(*partition_cols, *order_by)
        folder = Folder(self.layer.spark, self.path(dataset))
        if not FileStore.reaches(folder.uri):
            self.write(dataset, sorted_df, partition_by=partition_cols)
            return
        folder.create()
        files_df = split_files.write(sorted_df, folder.uri, partition_cols)
        totals = {"bytes": F.sum("size"), "listed_rows": F.sum("n_rows")}
        index_result = self.write(
            _FILE_LIST_TEMPLATE.format(dataset), files_df, **totals
        )
        self.register(
            dataset, rows.schema, rows=index_result.metrics["listed_rows"] or 0
        )

    def read_folders(self, dataset: str, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions of a ``write_split`` dataset that match a row of ``partitions_df``."""
        spark = self.layer.spark
        index_dataset = _FILE_LIST_TEMPLATE.format(dataset)
        join_condition = [
            F.col(f"own.{name}").eqNullSafe(F.col(f"wanted.{name}"))
            for name in partitions_df.columns
        ]

        def filter_partitions(rows: DataFrame) -> DataFrame:
            return rows.alias("own").join(
                partitions_df.alias("wanted"), join_condition, "semi"
            )

        if index_dataset not in self:
            return filter_partitions(self.read(dataset))
        index_metrics = self.metrics[index_dataset]
        uri = Folder(spark, self.path(dataset)).uri
        n_tasks = estimate_task_count(
            spark, index_metrics["rows"], index_metrics["bytes"] or 0
        )
        return split_files.read(
            filter_partitions(self.read(index_dataset)),
            uri,
            self.schema(dataset),
            n_tasks,
        )

    def write_group(
        self,
        group: str,
        rows: DataFrame,
        dataset_columns: Mapping[str, Sequence[str]],
        **metrics: Column,
    ) -> dict[str, Any]:
        """Write several datasets in one pass by partitioning ``rows`` on its ``dataset`` column.

        ``dataset_columns`` maps each dataset to its columns. The datasets are stored as subfolders
        of ``group``. Returns ``metrics`` computed over all rows.
        """
        row_counts = {
            f"rows_of_{name}": F.count_if(F.col("dataset") == name)
            for name in dataset_columns
        }
        observed = write_parquet(
            rows, self.path(group), ["dataset"], **row_counts, **metrics
        ).metrics
        for name, columns in dataset_columns.items():
            self.groups[name] = group
            self.schemas[name] = StructType(
                [rows.schema[column] for column in columns]
            ).jsonValue()
            self.metrics[name] = {"rows": observed[f"rows_of_{name}"]}
            Folder(self.layer.spark, self.path(name)).create()
        return {name: observed[name] for name in metrics}

    def write_all(
        self, datasets: Mapping[str, DataFrame], **metrics: Column
    ) -> dict[str, WriteResult]:
        """Write independent datasets concurrently."""
        writes = [
            partial(self.write, name, df, **metrics) for name, df in datasets.items()
        ]
        return dict(zip(datasets, run_concurrently(self.layer.spark, *writes)))

    def register(self, dataset: str, schema: StructType, **metrics: Any) -> None:
        """Register a dataset that the caller has already written to its ``path``, in any format."""
        self.schemas[dataset] = schema.jsonValue()
        self.metrics[dataset] = metrics

    def as_source(self) -> dict[str, str]:
        """Return lineage notes that identify this exact version as a downstream stage's source."""
        return {"source_version": self.stamp, "source_attempt": self.attempt}


class Layer:
    """A folder of versioned datasets. With ``as_of``, reads ignore versions with a later stamp."""

    def __init__(self, spark: SparkSession, location: str, as_of: str | None = None):
        self.spark = spark
        self.as_of = as_of
        self.location = str(location).rstrip("/")
        self._published = Folder(spark, f"{self.location}/_published")

    def _records(self, stamp: str | None = None) -> list[tuple[str, int, str]]:
        """List manifests as ``(stamp, sequence, name)``, oldest first, optionally for one stamp."""
        if stamp is not None and not re.fullmatch(r"[\w-]+", stamp, re.ASCII):
            raise ValueError(
                f"a version may hold only letters, digits, '_' and '-': {stamp!r}"
            )
        split_names = [
            name.split(".") for name in self._published.names(f"{stamp or '*'}.*.json")
        ]
        return sorted(
            (parts[0], int(parts[1]), ".".join(parts)) for parts in split_names
        )

    def stamps(self) -> list[str]:
        """Return all published version stamps, oldest first."""
        return sorted(
            {name.partition(".")[0] for name in self._published.names("*.json")}
        )

    def uses(self, stamp: str) -> bool:
        return bool(self._records(stamp))

    def publications(self, stamp: str | None = None) -> Iterator[Version]:
        """Lazily yield all publications, or only those under ``stamp``, newest first."""
        for manifest_stamp, _, name in reversed(self._records(stamp)):
            if self.as_of is None or manifest_stamp <= self.as_of:
                yield Version(
                    self, manifest_stamp, **json.loads(self._published.read_text(name))
                )

    def versions(self, dataset: str, stamp: str | None = None) -> Iterator[Version]:
        """Yield the dataset's latest publication for each stamp, newest first."""
        dataset_versions = (
            version for version in self.publications(stamp) if dataset in version
        )
        return (
            next(attempts)
            for _, attempts in groupby(dataset_versions, attrgetter("stamp"))
        )

    def find(self, dataset: str, stamp: str) -> Version | None:
        """Return the dataset's version for ``stamp``, if any, ignoring other datasets under it."""
        return next(self.versions(dataset, stamp), None)

    def find_built_from(self, dataset: str, source: Version) -> Version | None:
        """Return the dataset's version for the source's stamp, if built from that exact source."""
        version = self.find(dataset, source.stamp)
        return (
            version
            if version and source.as_source().items() <= version.notes.items()
            else None
        )

    def latest(self, dataset: str) -> Version:
        """Return the dataset's latest version, comparing stamps lexicographically."""
        if version := next(self.versions(dataset), None):
            return version
        raise NoVersionError(f"{self.location} has no version of {dataset}")

    def read_latest(self, dataset: str) -> DataFrame:
        return self.latest(dataset).read(dataset)

    def read_history(
        self, dataset: str, versions: Iterable[Version] | None = None
    ) -> DataFrame:
        """Read several versions (by default all) in one scan, with a ``version`` column."""
        dataset_versions = list(
            self.versions(dataset) if versions is None else versions
        )
        if not dataset_versions:
            raise NoVersionError(f"{self.location} has no version of {dataset}")
        schema = (
            dataset_versions[0]
            .schema(dataset)
            .add("version", "string")
            .add("attempt", "string")
        )
        base_path = (
            f"{self.location}/{dataset_versions[0].groups.get(dataset, dataset)}"
        )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        history_df = reader.parquet(
            *[version.path(dataset) for version in dataset_versions]
        )
        return history_df.select(schema.names).drop("attempt")

    @contextmanager
    def publish(self, stamp: str | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it only if the block completes."""
        stamp = stamp or next_version_stamp(self)
        version = Version(
            self, stamp, f"{len(self._records(stamp)):06d}-{uuid.uuid4().hex[:12]}"
        )
        yield version
        manifest_fields = ("attempt", "schemas", "metrics", "notes", "groups")
        manifest_json = json.dumps(
            {name: getattr(version, name) for name in manifest_fields}
        )
        sequence = len(self._records(stamp))
        self._published.write_text(
            f"{stamp}.{sequence}.{version.attempt}.json", manifest_json
        )


@dataclass(frozen=True)
class Lake:
    """One environment's layers under a root folder or URI, optionally ``as_of`` a past stamp."""

    spark: SparkSession
    root: str
    environment: str = DEFAULT_ENVIRONMENT
    as_of: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([str(self.root).rstrip("/"), self.environment, *parts])

    def layer(self, domain: str, name: str) -> Layer:
        return Layer(self.spark, self.path(domain, name), self.as_of)


def format_version_stamp(timestamp: datetime) -> str:
    return timestamp.strftime(VERSION_STAMP_FORMAT)


def next_version_stamp(*layers: Layer) -> str:
    """Return the current UTC time as a stamp, incremented until none of ``layers`` uses it."""
    timestamp = datetime.now(UTC)
    while any(layer.uses(format_version_stamp(timestamp)) for layer in layers):
        timestamp += timedelta(seconds=1)
    return format_version_stamp(timestamp)
