"""Tests for versioned layers, keyed tables, scratch space and file I/O. All test data is synthetic."""

import json
from collections import Counter
from datetime import datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import NoVersionError, TallyhouseError
from tallyhouse.ledger.uploads import get_file_outcomes
from tallyhouse.sources import statement_files, workbooks
from tallyhouse.sources.csv_files import PIECE_BYTES_SETTING
from tallyhouse.sources.csv_tables import read_csv, write_csv
from tallyhouse.sources.dialects import Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.inventory import build_inventory
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.layers import Lake, next_version_stamp
from tallyhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from tallyhouse.sources.storage import Folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_input,
    settings,
    table,
    to_sorted_tuples,
)


@pytest.fixture
def layer(lake):
    return lake.layer("domain", "staging")


def publish(layer, stamp: str | None, num_rows: int, dataset: str = "numbers"):
    with layer.publish(stamp) as version:
        version.write(dataset, layer.spark.range(num_rows), total=F.sum("id"))
    return version


def test_latest_returns_version_with_highest_stamp(layer):
    publish(layer, "20250102_090000", 2)
    publish(layer, "20250101_090000", 1)
    publish(layer, "20250103_090000", 9, dataset="numbers_too")
    assert layer.latest("numbers").metrics == {"numbers": {"rows": 2, "total": 1}}
    assert all("20250102" in file for file in layer.read_latest("numbers").inputFiles())


def test_republishing_overwrites_only_that_version(layer):
    for stamp, num_rows in (("1", 1), ("2", 5), ("2", 2)):
        publish(layer, stamp, num_rows)
    assert to_sorted_tuples(layer.read_history("numbers")) == [
        (0, "1"),
        (0, "2"),
        (1, "2"),
    ]


def test_datasets_sharing_a_stamp_are_resolved_independently(layer):
    for dataset, stamp, num_rows in (
        ("a", "1", 1),
        ("a", "2", 2),
        ("b", "2", 3),
        ("a", "2", 4),
    ):
        publish(layer, stamp, num_rows, dataset)
    assert [layer.read_latest(dataset).count() for dataset in "ab"] == [4, 3]
    assert [version.stamp for version in layer.versions("a")] == ["2", "1"]
    assert layer.find("b", "1") is None


def test_concurrent_publishes_both_succeed_and_last_commit_wins(layer, monkeypatch):
    with layer.publish("1") as slow_writer:
        slow_writer.write("numbers", layer.spark.range(1))
        publish(layer, "1", 2)
    assert layer.read_latest("numbers").count() == 1

    # Simulate simultaneous commits: both jobs see the same existing commit records.
    with monkeypatch.context() as patched:
        patched.setattr(layer, "_records", lambda stamp: [])
        for dataset in "ab":
            publish(layer, "2", 3, dataset)
    assert [layer.read_latest(dataset).count() for dataset in "ab"] == [3, 3]


def test_uncommitted_version_is_not_visible_to_readers(layer):
    publish(layer, "1", 1)
    for stamp in ("1", "2"):
        with pytest.raises(InterruptedError), layer.publish(stamp) as version:
            version.write("numbers", layer.spark.range(7))
            raise InterruptedError
    assert layer.stamps() == ["1"]
    assert layer.read_latest("numbers").count() == 1


def test_as_of_reads_earlier_version(spark, lake, layer):
    for stamp, num_rows in (("1", 1), ("3", 3)):
        publish(layer, stamp, num_rows)
    as_of_layer = Lake(spark, lake.root, as_of="2").layer("domain", "staging")
    assert as_of_layer.read_latest("numbers").count() == 1


def test_inventory_lists_every_write_attempt(layer):
    for stamp, num_rows in (("1", 1), ("2", 5), ("2", 2)):
        publish(layer, stamp, num_rows)
    with pytest.raises(InterruptedError), layer.publish("3") as version:
        version.write("numbers", layer.spark.range(7))
        raise InterruptedError
    with layer.publish("3") as version:
        tagged_df = layer.spark.range(4).withColumn("dataset", F.lit("all"))
        version.write_group("group", tagged_df, {"all": ["id"], "none": ["id"]})
        version.register("lost", tagged_df.schema, rows=9)
    inventory_df = build_inventory(layer).withColumn("stored", F.col("bytes") > 0)
    assert to_sorted_tuples(
        inventory_df, "dataset", "version", "state", "rows", "stored"
    ) == [
        ("all", "3", "latest", 4, True),
        ("lost", "3", "missing", 9, False),
        ("none", "3", "latest", 0, False),
        ("numbers", "1", "older", 1, True),
        ("numbers", "2", "latest", 2, True),
        ("numbers", "2", "replaced", 5, True),
        ("numbers", "3", "unfinished", None, True),
    ]


def test_read_latest_raises_when_no_version_exists(layer):
    with pytest.raises(NoVersionError):
        layer.read_latest("numbers")


def test_rejects_path_traversal_in_stamp(layer):
    with pytest.raises(ValueError, match="may hold only"):
        publish(layer, "../elsewhere", 1)


def test_default_stamps_are_unique_increasing_timestamps(layer):
    stamps = [publish(layer, None, 1).stamp for _ in range(4)] + [
        next_version_stamp(layer)
    ]
    assert stamps == sorted(set(stamps))
    datetime.strptime(stamps[0], "%Y%m%d_%H%M%S")


def test_environments_are_isolated(spark, lake, layer):
    publish(layer, "1", 1)
    assert (
        Lake(spark, lake.root, "production").layer("domain", "staging").stamps() == []
    )


def test_keyed_table_preserves_snapshots_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_parts=2)
    snapshots = [
        {"a": 1, None: 2},
        {"a": 1, None: None, "b": 3},
        {"b": 3},
        {"a": 4, "b": 3},
        {},
        {"b": 5},
    ]
    for step, snapshot in enumerate(snapshots):
        keyed_table.merge(
            step, table(spark, schema, snapshot.items()), delete_missing=True
        )
    for step, snapshot in enumerate(snapshots):
        actual = to_sorted_tuples(keyed_table.read(through=step))
        assert (len(actual), dict(actual)) == (len(snapshot), snapshot)
    assert to_sorted_tuples(
        keyed_table.changes(1), "key", "change", "previous.value"
    ) == [
        ("b", "inserted", None),
        (None, "updated", 2),
    ]


def test_large_table_read_is_correct_and_shuffles_only_changed_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.keyed_table.MIN_SIFTED_ROWS", 20_000)
    schema = "id bigint, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_parts=2)
    keyed_table.merge(0, spark.range(20_000).withColumn("value", F.lit(0)))
    # Key 1 is deleted and reinserted, and the two changes are compacted into one.
    for step, snapshot in enumerate([{0: 1}, {0: 1, 1: 2}], 1):
        scoped_df = keyed_table.read(lambda df: df.where(F.col("id") < 3))
        keyed_table.merge(
            step, table(spark, schema, snapshot.items()), scoped_df, delete_missing=True
        )
        expected = snapshot | dict.fromkeys(range(3, 20_000), 0)
        assert to_sorted_tuples(keyed_table.read()) == list(expected.items())
    plan = get_physical_plan(keyed_table.read())
    assert plan.index("FileScan") < plan.index("Exchange")


def test_compaction_does_not_rewrite_larger_older_part(spark, tmp_path):
    schema = "id bigint, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_parts=2)
    keyed_table.merge(0, spark.range(100).withColumn("value", F.lit(0)))
    initial_files = set(keyed_table.read().inputFiles())
    for step, snapshot in enumerate([{0: 1}, {0: 1, 1: 2}, {1: 3}], 1):
        scoped_df = keyed_table.read(lambda df: df.where(F.col("id") < 3))
        keyed_table.merge(
            step, table(spark, schema, snapshot.items()), scoped_df, delete_missing=True
        )
    files = keyed_table.read().inputFiles()
    assert (
        initial_files < set(files) and len({Path(file).parent for file in files}) == 2
    )
    assert dict(to_sorted_tuples(keyed_table.read())) == {1: 3} | dict.fromkeys(
        range(3, 100), 0
    )


def test_merge_storage_calls_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    calls = Counter()
    for name in ("names", "read_text", "write_text", "__contains__"):

        def counting_wrapper(*args, name=name, original=getattr(Folder, name)):
            calls[name] += 1
            return original(*args)

        monkeypatch.setattr(Folder, name, counting_wrapper)

    def count_storage_calls(step: int) -> Counter:
        keyed_table = KeyedTable(
            spark, str(tmp_path / str(step)), "id bigint, value int", ["id"]
        )
        keyed_table.merge(0, spark.range(2).withColumn("value", F.lit(0)))
        # The intermediate steps are no-ops, so their commit records differ only in step number.
        commit_dir = tmp_path / str(step) / "_published"
        first_commit = json.loads((commit_dir / f"{0:012d}.json").read_text())
        for noop_step in range(1, step):
            (commit_dir / f"{noop_step:012d}.json").write_text(
                json.dumps(first_commit | {"step": noop_step})
            )
        assert keyed_table.next_step() == step
        calls.clear()
        assert (
            keyed_table.merge(step, spark.range(2).withColumn("value", F.lit(1)))[
                "updated"
            ]
            == 2
        )
        keyed_table.changes(step)
        return calls.copy()

    assert (
        count_storage_calls(10) == count_storage_calls(10_000) and "names" not in calls
    )


def test_keyed_table_merge_is_idempotent_per_step(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    first_result = keyed_table.merge(3, spark.range(2).withColumn("value", F.lit(1)))
    assert (
        keyed_table.merge(3, spark.range(9).withColumn("value", F.lit(2)))
        == first_result
    )
    assert to_sorted_tuples(keyed_table.read()) == [(0, 1), (1, 1)]
    with pytest.raises(ValueError, match="already past"):
        keyed_table.merge(2, keyed_table.read())


def test_read_filter_is_pushed_down_to_parquet_scan(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    for step in range(2):
        keyed_table.merge(step, spark.range(2).withColumn("value", F.lit(step)))
    assert "EqualTo(id,1)" in get_physical_plan(
        keyed_table.read(lambda df: df.where(F.col("id") == 1))
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_data_dir(materialize(spark.range(1)).rows)
    with scratch_scope():
        inner_dir = get_data_dir(materialize(spark.range(1)).rows)
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
    assert (
        new_scratch_path(spark, "x").rpartition("/")[0].endswith(str(outer_dir.parent))
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    cluster_session = Mock(
        sparkContext=spark_context, **{"conf.get.return_value": None}
    )
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "table")


def test_malformed_quoting_does_not_affect_other_files(spark):
    header = ",".join(statement_files.REQUIRED_HEADERS)
    csv_texts = [
        f'{header}\n,1,"never closed\n,2,x"y"z',
        f'"{header}',
        f"{header}\n,3,GBP,fine,4",
    ]
    schema = "file_id bigint, csv_text string, account_id bigint"
    parsed_df = statement_files.parse_uploads(
        table(spark, schema, enumerate(csv_texts))
    )
    last_record = to_sorted_tuples(statement_files.filter_data_records(parsed_df))[-1]
    assert last_record == (2, 1, None, None, "3", "GBP", "fine", "4")


def test_landing_is_idempotent(spark, awkward_dir, tmp_path):
    uploads_df = spark.read.parquet(f"{awkward_dir}/statement_files.parquet")
    folder = tmp_path / "raw folder"
    assert statement_files.land(uploads_df, str(folder)) == uploads_df.count()
    assert statement_files.land(uploads_df, str(folder)) == 0
    assert sum(file.is_file() for file in folder.rglob("*")) == uploads_df.count()


def test_parsing_is_independent_of_file_size(spark, tmp_path):
    header = ",".join([*statement_files.REQUIRED_HEADERS, "Memo"])
    endings = [',1,GBP,"never closed,2\n,2,GBP,x,4\n', ',1,GBP,12" pizza,9\r']
    csv_texts = [
        f"{header}\n,,,,,{'x' * size}\n{end}"
        for size in (1, 33 << 20)
        for end in endings
    ]
    for file_id, text in enumerate(csv_texts):
        (tmp_path / f"account_1_file_{file_id}.csv").write_bytes(text.encode())
    parsed_df = materialize(
        statement_files.read_landed_files(spark, str(tmp_path))
    ).rows
    outcomes = to_sorted_tuples(
        get_file_outcomes(parsed_df), "file_id", "status", "records_loaded"
    )
    assert [outcome[1:] for outcome in outcomes] == [
        ("unclosed_quote", 0),
        ("loaded", 2),
    ] * 2
    assert (
        to_sorted_tuples(parsed_df.where(F.col("record_no") == 2), "running_balance")
        == [("9\r",)] * 2
    )


def test_parsing_is_independent_of_split_size(spark, awkward_dir, tmp_path):
    uploads_df = spark.read.parquet(f"{awkward_dir}/statement_files.parquet")
    statement_files.land(uploads_df, str(tmp_path))
    small_split_conf = {
        PIECE_BYTES_SETTING: "37",
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with settings(spark, small_split_conf):
        parsed_df = materialize(
            statement_files.read_landed_files(spark, str(tmp_path))
        ).rows
    records_df = statement_files.filter_data_records(parsed_df).drop("file_name")
    assert_same_rows(records_df, brute_force.expected_file_records(awkward_dir))
    headers_df = parsed_df.where(F.col("record_no") == 0)
    assert headers_df.count() == len(read_input(awkward_dir, "statement_files"))


def test_bank_exports_are_ordered_by_end_date(spark, tmp_path):
    (tmp_path / "statement_42_GBP_2025-01-01_2025-07-25.csv").write_text("later")
    (tmp_path / "statement_42_GBP_2025-01-01_2025-02-01.csv").write_text("earlier")
    (tmp_path / "statement_notes.csv").write_text("not a statement")
    (tmp_path / "statement_42_GBP_2025-01-01_2025-03-01 (1).csv").write_text(
        "a second download"
    )
    (tmp_path / "statement_42_GBP_march.csv").write_text("undated")
    exports = Listing.of_folder(spark, str(tmp_path))
    raw_dir = tmp_path / "raw"
    landed_count, skipped_df = statement_files.land_exports(exports, str(raw_dir))
    assert (landed_count, statement_files.land_exports(exports, str(raw_dir))[0]) == (
        4,
        0,
    )
    landed_df = statement_files.numbered(Listing.of_folder(spark, str(raw_dir)).files)
    sorted_files = to_sorted_tuples(landed_df, "file_id", "account_id", "file_name")
    actual = [
        (account_id, (raw_dir / name).read_text())
        for _, account_id, name in sorted_files
    ]
    assert actual == [
        (42, text) for text in ("undated", "earlier", "a second download", "later")
    ]
    assert [Path(path).name for path, _ in to_sorted_tuples(skipped_df)] == [
        "statement_notes.csv"
    ]


def test_reads_exported_workbooks_as_worksheet_rows(spark, tmp_path):
    (tmp_path / "7").mkdir()
    sheet_path = tmp_path / "7" / "Balance Sheet.csv"
    sheet_path.write_text('Platform,Value\r\n\r\nA,"£1,000"\r\n', "utf-8-sig")
    assert to_sorted_tuples(
        workbooks.read_exported_workbooks(spark, str(tmp_path))[0]
    ) == [
        (7, "Balance Sheet", 1, ["Platform", "Value"]),
        (7, "Balance Sheet", 2, [""]),
        (7, "Balance Sheet", 3, ["A", "£1,000"]),
    ]


def test_csv_round_trip_is_lossless_with_custom_separator(spark, tmp_path):
    schema = "note string, at timestamp_ntz"
    notes = [" padded\t", "#hash", '""', 'a;"b"', "\\", "x\r\ny\rz", "食堂", " "]
    notes += map("".join, product('a";\\\r\n\0 ', repeat=4))
    df = table(
        spark, schema, [(note, datetime(2024, 3, 31, 1, 30, 0, 1)) for note in notes]
    )
    write_csv(df, str(tmp_path / "out"), sep=";")
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), schema, sep=";")
    ) == to_sorted_tuples(df)
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), schema, Dialect(";"))
    ) == to_sorted_tuples(df)
