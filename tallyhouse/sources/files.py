"""List, read and write files on the executors.

Spark's file listing skips empty files and names that start with a dot or an underscore, and its
readers load a file either whole or line by line. Jobs that must account for every file and byte
use PyArrow instead, which needs its own access to the storage system.
"""

import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import NoVersionError
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import Folder

# Target input size per task, and the estimated cost of opening a file, both in bytes.
TASK_BYTES = 64 << 20
OPEN_COST_BYTES = 64 << 10
_MIN_TASK_BYTES = 8 << 20
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "file_name string, size bigint, is_folder boolean"

# A store is treated as high-latency if all probe requests reach the latency threshold.
_PROBE_REQUESTS = 4
_SLOW_REQUEST_SECONDS = 0.001
_MAX_CONCURRENT_REQUESTS = 16


class FileStore:
    """Executor-side access to the files under a root folder, addressed by relative path."""

    def __init__(self, uri: str):
        self._files, root = arrow_fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self._root = root.rstrip("/")

    @classmethod
    def reaches(cls, uri: str) -> bool:
        """Return whether PyArrow has a file system for the URI."""
        try:
            cls(uri)
        except (pa.ArrowException, OSError):
            return False
        return True

    def _path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.get_file_info(self._path(name)).is_file

    def entries(self, folder: str, recursive: bool) -> Iterator[tuple[str, int, bool]]:
        """Yield ``(relative path, size, is_folder)`` for each entry in a subfolder."""
        selector = arrow_fs.FileSelector(
            self._path(folder).rstrip("/"), recursive=recursive
        )
        for entry in self._files.get_file_info(selector):
            try:
                path = entry.path
            except UnicodeDecodeError as error:
                # The escaped path cannot be opened, but it lets the file be reported.
                path = error.object.decode(errors="backslashreplace")
            is_folder = entry.type == arrow_fs.FileType.Directory
            yield path[len(self._root) + 1 :], entry.size or 0, is_folder

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(self._path(name))

    def read(self, name: str) -> pa.Buffer:
        with self.open(name) as stream:
            return stream.read_buffer()

    @contextmanager
    def create(
        self, name: str, buffer_bytes: int | None = None
    ) -> Iterator[pa.NativeFile]:
        """Write a file atomically. It becomes visible only if the block completes."""
        folder = self._path(name).rpartition("/")[0]
        self._files.create_dir(folder)
        temp_path = f"{folder}/.pending-{uuid.uuid4().hex}"
        stream = self._files.open_output_stream(
            temp_path, compression=None, buffer_size=buffer_bytes
        )
        with stream:
            yield stream
        self._files.move(temp_path, self._path(name))

    def put(self, name: str, content: pa.Buffer | bytes) -> None:
        """Write a file that no reader references yet. It is complete once the call returns.

        On a mounted file system, a new file is written in place to avoid a rename. An existing
        file is never truncated, because another task attempt may already have reported it.
        """
        if isinstance(self._files, arrow_fs.LocalFileSystem):
            path = self._path(name)
            self._files.create_dir(path.rpartition("/")[0])
            with suppress(FileExistsError), open(path.encode(), "xb") as file:
                file.write(content)
                return
        with self.create(name) as stream:
            stream.write(content)


@dataclass(frozen=True)
class Listing:
    """The ``file_name`` and ``size`` of files under ``uri``, and the task count for reading them."""

    uri: str
    files: DataFrame
    n_tasks: int

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "Listing":
        """Take a snapshot of all files under the folder, including empty and hidden ones.

        The listing runs on the executors, with each subfolder listed independently.
        """
        root = Folder(spark, folder)
        if not root.exists():
            raise NoVersionError(f"there is no folder {folder}")
        list_root, list_subtrees = (
            partial(_expand_folders, uri=root.uri, recursive=flag)
            for flag in (False, True)
        )
        entries_df = (
            spark.sql("SELECT '' AS file_name, 0L AS size, true AS is_folder")
            .mapInArrow(list_root, _ENTRY_SCHEMA)
            .repartition(spark.sparkContext.defaultParallelism, "file_name")
            .mapInArrow(list_subtrees, _ENTRY_SCHEMA)
        )
        return cls.of_files(folder, entries_df.where(~F.col("is_folder")))

    @classmethod
    def of_files(cls, folder: str, files_df: DataFrame) -> "Listing":
        """Build a listing from a DataFrame of file names, relative to ``folder``, and sizes."""
        result = materialize(files_df.select("file_name", "size"), bytes=F.sum("size"))
        n_tasks = estimate_task_count(
            files_df.sparkSession, result.count, result.metrics["bytes"] or 0
        )
        return cls(Folder(files_df.sparkSession, folder).uri, result.rows, n_tasks)

    def where(self, condition: Column) -> "Listing":
        return replace(self, files=self.files.where(condition))


def estimate_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Estimate how many tasks to use for reading files, given their count and total size."""
    cost_bytes = n_bytes + n_files * OPEN_COST_BYTES
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(
        max(cost_bytes / TASK_BYTES, min(cost_bytes / _MIN_TASK_BYTES, cores), 2)
    )


def map_requests(request: Callable, items: Iterable) -> list:
    """Run a storage request for each item and return the results in input order.

    Requests to a high-latency store run concurrently to overlap I/O waits. Otherwise they run
    sequentially, because the threading overhead would exceed the cost of the requests.
    """
    remaining, results = iter(items), []
    for item in islice(remaining, _PROBE_REQUESTS):
        start_time = time.perf_counter()
        results.append(request(item))
        if time.perf_counter() - start_time < _SLOW_REQUEST_SECONDS:
            return [*results, *map(request, remaining)]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return [*results, *pool.map(request, remaining)]


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches into runs of equal ``keys``, yielding each run's key and non-key columns."""
    for batch in filter(len, batches):
        ends = np.unique(
            np.concatenate([pc.run_end_encode(batch[key]).run_ends for key in keys])
        )
        starts, value_batch = np.r_[0, ends[:-1]], batch.drop_columns(keys)
        key_values = zip(*[batch[key].take(starts).to_pylist() for key in keys])
        for key, start, end in zip(key_values, starts.tolist(), ends.tolist()):
            yield key, value_batch.slice(start, end - start)


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows, one per file or file split, into Arrow record batches to return to Spark."""
    while chunk := list(islice(rows, 256)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with the folder's entries, passing file rows through unchanged."""
    store = FileStore(uri)
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
        folders = batch["file_name"].filter(batch["is_folder"]).to_pylist()
        entries = (
            entry for folder in folders for entry in store.entries(folder, recursive)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), batch.schema)
