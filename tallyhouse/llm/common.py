"""Shared helpers for corpus jobs: word splitting, sampling, skewed joins and memory cleanup."""

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

MAX_SLICE_BYTES = 4 << 20
MAX_SLICE_ROWS = 4096
BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 1000


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch into slices of whole texts to keep intermediate arrays small.

    Yields each row slice and its texts, with nulls replaced by empty strings. A text longer than
    ``max_bytes`` gets its own slice; texts are never split.
    """
    offsets = np.r_[
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    ]
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        row_slice = slice(start, min(max(max_stop, start + 1), start + MAX_SLICE_ROWS))
        yield row_slice, pa.concat_arrays([texts[row_slice]]).fill_null("").cast(
            pa.string()
        )
        start = row_slice.stop


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, element_offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array, split at ``element_offsets``.

    Spark copies binary values in bulk, whereas it converts arrays element by element.
    """
    byte_offsets = (np.asarray(element_offsets, np.int64) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary``, returning the elements and their offsets."""
    data, byte_offsets = get_bytes_and_offsets(values.cast(pa.binary()))
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def count_distinct(rows: np.ndarray, ids: np.ndarray, n_rows: int) -> np.ndarray:
    """Count the distinct 32-bit ``ids`` in each row."""
    keys = np.sort(rows.astype(np.int64) << 32 | ids)
    return np.bincount(keys[np.diff(keys, prepend=-1) > 0] >> 32, minlength=n_rows)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as indices into ``spellings``."""

    spellings: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        rows = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[non_empty], rows, len(texts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def count(self, mask: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``mask``."""
        return np.bincount(self.rows[mask], minlength=self.n_texts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per distinct word, over each text's words."""
        weights = np.asarray(vocab_values, np.float64)[self.ids]
        return np.bincount(self.rows, weights, self.n_texts).astype(np.float64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the n-gram starting at each word, and a mask of complete n-grams.

        Each n-gram spans ``width`` words and is truncated at the end of its text.
        """
        hashes = self.hashes.copy()
        remaining = np.cumsum(self.count())[self.rows] - np.arange(len(hashes))
        for offset in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes[:-offset] += self.hashes[offset:] * (remaining[:-offset] > offset)
        return splitmix64_mix(hashes), remaining >= width

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word n-gram that repeats within its text."""
        hashes, is_complete = self.windows(width)
        starts = np.flatnonzero(is_complete)
        keys = hashes[starts] ^ splitmix64_mix(self.rows[starts].astype(np.uint64))
        starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
        mask = np.zeros(len(hashes), bool)
        for offset in range(width):
            mask[starts + offset] = True
        return mask


def sample_by_hash(
    rows: DataFrame, n_rows: int, size: int, hash_col: Column
) -> DataFrame:
    """Return the ``size`` rows, out of ``n_rows``, with the lowest 64-bit hash, in hash order.

    A plain sort and limit would send ``size`` rows from every partition to a single task. Because
    the hashes are uniform, a pre-filter can drop all but a small surplus before the shuffle.
    """
    fraction = (1.1 * size + 1000) / max(n_rows, 1)
    return rows.where(hash_col / 2.0**64 + 0.5 < fraction).orderBy(hash_col).limit(size)


def collect_sample(
    rows: DataFrame, n_rows: int, size: int, hash_col: Column
) -> pa.Table:
    """Collect the result of ``sample_by_hash`` to the driver as an Arrow table."""
    return sample_by_hash(rows, n_rows, size, hash_col).toArrow()


def resolve_majority_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return the majority-vote ``label`` (0 or 1) for each ``doc_id``, dropping ties."""
    return (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(column).cast("double")).alias("vote"))
        .where(F.col("vote") != 0.5)
        .select("doc_id", (F.col("vote") > 0.5).cast("int").alias("label"))
    )


def join_skewed_group_stats(
    rows: DataFrame, group_stats: DataFrame, key: str, group_size_col: str
) -> DataFrame:
    """Left-join per-group statistics to ``rows``, handling skew in the join key.

    ``group_stats`` has one row per ``key``, with the group's row count in ``group_size_col``. It is
    materialized to estimate its size and broadcast in full if it fits in ``BROADCAST_BYTES``.
    Otherwise, only the statistics for hot keys (at most ``MAX_HOT_KEYS``) are broadcast, and the
    remaining rows use a shuffle join. Unmatched rows get nulls.
    """
    materialized = materialize(
        group_stats,
        bytes=F.sum(F.octet_length(F.to_json(F.struct(*group_stats.columns)))),
        members=F.sum(group_size_col),
    )
    if (materialized.metrics["bytes"] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(materialized.rows), key, "left")

    hot_key_stats = materialized.rows.where(
        F.col(group_size_col) * MAX_HOT_KEYS > materialized.metrics["members"]
    )
    hot_key_rows = rows.join(F.broadcast(hot_key_stats), key)
    remaining_rows = rows.join(F.broadcast(hot_key_stats.select(key)), key, "left_anti")
    return remaining_rows.join(materialized.rows, key, "left").unionByName(hot_key_rows)


def release_memory(spark: SparkSession, clear_caches: Callable[[], None]) -> None:
    """Release memory still held from earlier stages of a long-running application.

    Spark cleans up a broadcast or shuffle only after both Python and the JVM have garbage-collected
    it. Each process also retains its peak allocation unless told to return it to the OS, so peaks
    from different stages would otherwise accumulate. ``clear_caches`` runs in the Python workers.
    """
    _release_driver_memory(spark)
    n_slots = spark.sparkContext.defaultParallelism
    jvm_gc = F.reflect(F.lit("java.lang.System"), F.lit("gc")).alias("collected")
    gc_tasks = spark.range(n_slots, numPartitions=n_slots).select(jvm_gc)
    gc_tasks.mapInArrow(
        partial(_release_worker_memory, clear_caches=clear_caches), "nothing int"
    ).collect()


def _release_worker_memory(
    batches: Iterator[pa.RecordBatch], clear_caches: Callable[[], None]
) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        clear_caches()
        gc.collect()
        pa.default_memory_pool().release_unused()
        # malloc_trim is only available in glibc.
        with suppress(AttributeError):
            ctypes.CDLL(None).malloc_trim(0)
    return iter(())


def _release_driver_memory(spark: SparkSession) -> None:
    jvm = spark.sparkContext._jvm
    gc.collect()
    jvm.System.gc()
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0], arguments[1] = mbean_name, "systemTrimNativeHeap"
    # Py4J cannot access the server's implementation class, so invoke it through the interface.
    interface = jvm.Class.forName("javax.management.MBeanServer")
    invoke = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    # Return native memory freed by the JIT compiler to the OS. Not every JVM supports this command.
    with suppress(Py4JJavaError):
        invoke.invoke(mbean_server, arguments)
