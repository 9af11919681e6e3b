"""Intermediate tables in the cluster's shared checkpoint directory.

A table written here survives executor loss, truncates the DataFrame's lineage, and can be scanned
repeatedly with column pruning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.sources.storage import Folder, WriteResult, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchFolder(Folder):
    """A randomly named temporary folder. This package never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, label: str):
        app_id = spark.sparkContext.applicationId
        self.location = (
            f"{_get_checkpoint_dir(spark)}/tallyhouse-{app_id}/{label}-{uuid4().hex}"
        )
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._files.delete(self._path, True)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise TallyhouseError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared checkpoint directory."""
    folder = _ScratchFolder(spark, label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.location


def materialize(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Compute ``rows`` once by writing it to a scratch table and reading it back."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "table"), **metrics)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use this around work that writes its results elsewhere. Scratch tables created outside any
    scope are kept, because the DataFrames returned to the caller still read from them.
    """
    tracked_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
