"""Read and write Parquet datasets with a very large number of small partitions.

Spark commits and lists every partition directory through the driver. Here, tasks write their files
directly to the final location and return a manifest, which readers filter to select the files to
open. The directory layout matches ``partitionBy``, so Spark's built-in reader can also read it.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import (
    TASK_BYTES,
    FileStore,
    to_record_batches,
    split_batches_by_key,
    map_requests,
    estimate_task_count,
)

_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 64 << 10
_BYTES_PER_VALUE = 8

# Small files are buffered in memory and transferred to or from the store in batches of this size.
_MAX_BUFFERED_FILES = 256
_SMALL_FILE_ROWS = 1_000


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], counts_df: DataFrame | None = None
) -> DataFrame:
    """Repartition so that each output partition is written by one task, unless it is too large.

    Spark sizes tasks by bytes, but the write time for small partitions depends on how many there
    are. That number comes from ``counts_df``, whose ``count`` column sums to the row count for each
    value of ``partition_by``.
    """
    if counts_df is not None:
        estimated_bytes = F.sum("count") * len(rows.columns) * _BYTES_PER_VALUE
        sizes_df = counts_df.groupBy(*partition_by).agg(estimated_bytes.alias("size"))
        n_partitions, total_bytes, max_bytes = sizes_df.agg(
            F.count("*"), F.sum("size"), F.max("size")
        ).first()
        if n_partitions and max_bytes <= TASK_BYTES:
            return rows.repartition(
                estimate_task_count(rows.sparkSession, n_partitions, total_bytes),
                *partition_by,
            )
    return rows.hint("rebalance", *partition_by)


def write(rows: DataFrame, uri: str, partition_by: Sequence[str]) -> DataFrame:
    """Return a lazy manifest that writes ``rows``, partitioned by ``partition_by``, when evaluated.

    Each input partition must be sorted by those columns. The manifest has one row per file, with its
    partition values, ``file_name``, ``size`` and ``n_rows``. A retried task overwrites its files.
    """
    manifest_schema = StructType([rows.schema[name] for name in partition_by])
    manifest_schema.add("file_name", "string").add("size", "long").add("n_rows", "long")
    arrow_schema = to_arrow_schema(manifest_schema)
    return rows.mapInArrow(
        lambda batches: to_record_batches(
            _write_files(batches, uri, list(partition_by)), arrow_schema
        ),
        manifest_schema,
    )


def read(
    manifest_df: DataFrame, uri: str, schema: StructType, n_tasks: int
) -> DataFrame:
    """Read the files in ``manifest_df``, which is all or part of a manifest returned by ``write``."""
    repartitioned_df = manifest_df.drop("n_rows").repartition(n_tasks, "file_name")
    return repartitioned_df.mapInArrow(
        partial(_read_files, uri=uri, names=schema.names), schema
    )


# ---------------------------------------------------------------------------------------------
# Executor-side helpers
# ---------------------------------------------------------------------------------------------


def _format_partition_dir(column: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
    )
    return f"{column}={escaped}"


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, partition_by: list[str]
) -> Iterator[dict]:
    store = FileStore(uri)
    part_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    buffered_files = []
    for key, group in groupby(
        split_batches_by_key(batches, partition_by), itemgetter(0)
    ):
        entry = dict(
            zip(partition_by, key),
            file_name="/".join(
                [*map(_format_partition_dir, partition_by, key), part_name]
            ),
        )
        chunks = map(itemgetter(1), group)
        first_chunk, *lookahead = islice(chunks, 2)
        if lookahead or len(first_chunk) > _SMALL_FILE_ROWS:
            yield _write_large_file(
                store,
                entry,
                first_chunk.schema,
                chain([first_chunk], lookahead, chunks),
            )
            continue
        content = _encode_small_file(first_chunk)
        buffered_files.append(
            (entry | {"size": len(content), "n_rows": len(first_chunk)}, content)
        )
        if len(buffered_files) == _MAX_BUFFERED_FILES:
            yield from _flush_files(store, buffered_files)
            buffered_files = []
    yield from _flush_files(store, buffered_files)


def _write_large_file(
    store: FileStore, entry: dict, schema: pa.Schema, chunks: Iterator[pa.RecordBatch]
) -> dict:
    string_columns = [field.name for field in schema if field.type == pa.string()]
    n_rows = 0
    with store.create(entry["file_name"], _BUFFER_BYTES) as stream:
        with pq.ParquetWriter(
            stream, schema, use_dictionary=string_columns, store_schema=False
        ) as writer:
            for chunk in chunks:
                writer.write_batch(chunk)
                n_rows += len(chunk)
        return entry | {"size": stream.tell(), "n_rows": n_rows}


def _encode_small_file(rows: pa.RecordBatch) -> pa.Buffer:
    """Encode as Parquet without dictionaries or statistics, which are a net cost for small files."""
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    with pq.ParquetWriter(sink, rows.schema, **options) as writer:
        writer.write_batch(rows)
    return sink.getvalue()


def _flush_files(
    store: FileStore, buffered_files: list[tuple[dict, pa.Buffer]]
) -> list[dict]:
    contents = {entry["file_name"]: content for entry, content in buffered_files}
    map_requests(lambda name: store.put(name, contents[name]), contents)
    return [entry for entry, _ in buffered_files]


def _open_files(store: FileStore, manifest: pa.RecordBatch) -> Iterator[pa.NativeFile]:
    """Open the files in order, prefetching small ones in full rather than column by column."""
    entries = zip(manifest["file_name"].to_pylist(), manifest["size"].to_pylist())
    while chunk := list(islice(entries, _MAX_BUFFERED_FILES)):
        small_files = [name for name, size in chunk if size <= _BUFFER_BYTES]
        prefetched = dict(zip(small_files, map_requests(store.read, small_files)))
        for name, _ in chunk:
            yield (
                pa.BufferReader(prefetched[name])
                if name in prefetched
                else store.open(name)
            )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, names: list[str]
) -> Iterator[pa.RecordBatch]:
    store = FileStore(uri)
    for manifest in batches:
        row_groups, n_rows = [], 0
        for file_index, stream in enumerate(_open_files(store, manifest)):
            with stream:
                parquet_file = pq.ParquetFile(stream, pre_buffer=False)
                for group_index in range(parquet_file.num_row_groups):
                    row_group = parquet_file.read_row_group(
                        group_index, use_threads=False
                    )
                    row_groups.append((file_index, row_group))
                    if (n_rows := n_rows + len(row_group)) >= _ROWS_PER_BATCH:
                        yield from _with_partition_columns(row_groups, manifest, names)
                        row_groups, n_rows = [], 0
        if row_groups:
            yield from _with_partition_columns(row_groups, manifest, names)


def _with_partition_columns(
    row_groups: list[tuple[int, pa.Table]], manifest: pa.RecordBatch, names: list[str]
) -> list[pa.RecordBatch]:
    """Concatenate row groups, each paired with its manifest index, and add the partition columns."""
    file_indices, tables = zip(*row_groups)
    combined = pa.concat_tables(tables).combine_chunks()
    partitions = manifest.drop_columns(["file_name", "size"])
    partition_values = partitions.take(np.repeat(file_indices, list(map(len, tables))))
    for field, column in zip(partition_values.schema, partition_values.columns):
        combined = combined.append_column(field, column)
    return combined.select(names).to_batches()
