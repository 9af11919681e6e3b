"""Tests for datasets with many small partition directories. All test data is synthetic."""

import threading
import time
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.pensions.cleansing import create_pension_platforms
from tallyhouse.plans.pension_job import PAST_RUNS, PensionJob
from tallyhouse.sources import split_files
from tallyhouse.sources.files import FileStore
from tallyhouse.sources.tables import PENSION_CASHFLOWS_SCHEMA
from tests.support import get_physical_plan, table, to_sorted_tuples


@pytest.fixture
def write_in_task(tmp_path, monkeypatch):
    """Provide a single-task writer that writes one partition per row count and returns the rows and files."""
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 0))

    def write_partitions(row_counts):
        keys = [
            f"{index:04d}"
            for index, num_rows in enumerate(row_counts)
            for _ in range(num_rows)
        ]
        rows = pa.table({"key": keys, "number": range(len(keys))})
        files = split_files._write_files(
            iter(rows.to_batches(5_000)), tmp_path.as_uri(), ["key"]
        )
        return rows, pa.RecordBatch.from_pylist(list(files))

    return write_partitions


def read_in_task(folder: Path, files: pa.RecordBatch) -> pa.Table:
    file_batches = iter([files.drop_columns("n_rows")])
    batches = split_files._read_files(file_batches, folder.as_uri(), ["key", "number"])
    return pa.Table.from_batches(batches)


@pytest.fixture
def slow_store(monkeypatch):
    """Add latency to every FileStore request and collect the IDs of the calling threads."""
    thread_ids, original_path = set(), FileStore._path

    def delayed_path(store, name):
        thread_ids.add(threading.get_ident())
        time.sleep(0.005)
        return original_path(store, name)

    monkeypatch.setattr(FileStore, "_path", delayed_path)
    return thread_ids


def test_backfill_writes_many_small_partitions_with_multiple_tasks(spark, lake):
    rows = [(i, i, f"{i:04d}", "Alpha Fund", "1/1/2025", str(i)) for i in range(600)]
    sheet_df = table(spark, PENSION_CASHFLOWS_SCHEMA, rows)
    job = PensionJob(lake, create_pension_platforms(spark, ["Alpha Fund"]))
    files = list(Path(job.backfill(sheet_df, sheet_df).path(PAST_RUNS)).glob("*/*/*"))
    assert sorted(file.parts[-3] for file in files) == [
        f"run={i:04d}" for i in range(600)
    ]
    assert len({file.name for file in files}) > 1
    assert to_sorted_tuples(
        job.latest_backfilled(), "holder_id", "version", "pension_value"
    ) == [(i, f"{i:04d}", i) for i in range(600)]


def test_rebalances_only_when_a_partition_is_too_large_for_one_task(spark):
    df = table(spark, "key string, number bigint", [("hot", 1), ("cold", 2)])
    counts_df = table(
        spark, "key string, count bigint", [("hot", 10**6)] * 100 + [("cold", 1)]
    )
    assert "REBALANCE" in get_physical_plan(
        split_files.repartition_for_write(df, ["key"], counts_df)
    )
    cold_counts_df = counts_df.where(F.col("key") == "cold")
    assert "REBALANCE" not in get_physical_plan(
        split_files.repartition_for_write(df, ["key"], cold_counts_df)
    )


def test_slow_store_requests_run_concurrently(tmp_path, write_in_task, slow_store):
    rows, files = write_in_task([3] * 40)
    assert len(slow_store) > 2
    slow_store.clear()
    assert read_in_task(tmp_path, files) == rows
    assert len(slow_store) > 2


def test_slow_store_request_error_fails_the_task(tmp_path, write_in_task, slow_store):
    (tmp_path / "key=0030").write_text("a file where the folder belongs")
    with pytest.raises(OSError):
        write_in_task([3] * 40)


def test_small_and_large_files_are_listed_and_round_trip(tmp_path, write_in_task):
    row_counts = [2] * 300 + [1_000, 1_001, 30_000] + [20] * 300
    rows, files = write_in_task(row_counts)
    files = files.sort_by("key")
    paths = [tmp_path / name for name in files["file_name"].to_pylist()]
    assert sorted(tmp_path.glob("*/*")) == paths
    assert files["n_rows"].to_pylist() == row_counts
    assert files["size"].to_pylist() == [path.stat().st_size for path in paths]
    assert read_in_task(tmp_path, files) == rows
    small_chunk, large_chunk = (
        pq.read_metadata(path).row_group(0).column(0) for path in paths[300:302]
    )
    assert large_chunk.is_stats_set and not small_chunk.is_stats_set


def test_retried_task_replaces_file_still_open_in_earlier_attempt(
    tmp_path, write_in_task
):
    (tmp_path / "key=0000").mkdir()
    with open(tmp_path / "key=0000/part-00000.parquet", "wb") as earlier_attempt:
        rows, files = write_in_task([3])
        earlier_attempt.write(b"the first half of a file")
    assert read_in_task(tmp_path, files) == rows
