"""Tests for the ledger job, using a synthetic statement with hand-calculated results."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedDataError, MissingColumnsError, NoVersionError
from tallyhouse.functions.rules import Rule
from tallyhouse.ledger import balances
from tallyhouse.ledger.transactions import cleanse
from tallyhouse.plans import exports, ledger_job
from tallyhouse.plans.ledger_job import (
    DAILY_BALANCES,
    REFUSED_FILES,
    TRANSACTIONS,
    LedgerJob,
)
from tallyhouse.plans.merges import DailyBalanceStore, TransactionStore
from tallyhouse.sources.storage import Folder
from tallyhouse.sources.tables import STATEMENT_LINES_SCHEMA
from tests.support import fail_once, table, to_sorted_tuples

HEADER = "Date Time,Amount,Currency,Description,Running Balance,Extra\n"
STATEMENT = (
    HEADER
    + '''03-01-2025 18:00:00.000,30.00,GBP,Card transaction refund,893.50,out of order
02-01-2025 09:00:00.000,1000.00,GBP,Received money from Employer,1100.00,
02-01-2025 12:30:00.250125,-25.50,GBP,"Card transaction at Cafe, ""Blue""",1074.50,quoting
02-01-2025 12:30:00.250125,-25.5,GBP,"Card transaction at Cafe, ""Blue""",1049.00,duplicate
02-01-2025 15:00:00.000,-200.00,GBP,Sent money to Landlord,874.50,tie
02-01-2025 15:00:00.000,-1.00,GBP,Bank Charges for transfer 1,873.50,tie
03-01-2025 08:00:00.000,-10.00,GBP,Card transaction at Shop,863.50,
03-01-2025 20:00:00.000,-0.50,GBP,"  GBP Assets service fee ",893.00,padded
06-01-2025 10:00:00.000,oops,GBP,Sent money to Gym,880.00,bad amount
06-01-2025 11:00:00.000,5.00,GBP,,885.00,null description
01-02-2025 00:00:00.000,-900.00,GBP,sent money in lower case,-15.00,overdrawn
,1.00,GBP,Received money undated,-14.00,null time
'''
)
EXPECTED_DAILY_BALANCES = [
    (1, date(2025, 1, 2), 100.0, 873.5, 773.5, 4, 1000.0, 225.5, 1.0),
    (1, date(2025, 1, 3), 873.5, 893.0, 19.5, 3, 0.0, 20.0, 0.5),
    (1, date(2025, 1, 6), None, 885.0, None, 2, 0.0, 0.0, 0.0),
    (1, date(2025, 2, 1), 885.0, -15.0, -900.0, 1, 0.0, 0.0, 0.0),
]
EXPECTED_REJECTIONS = [
    (1, "missing columns: Amount, Currency"),
    (2, "malformed time in record 2: soon"),
]


@pytest.fixture
def uploads(spark):
    csv_texts = [
        STATEMENT,
        "Date Time,Description,Running Balance\n",
        HEADER + "04-01-2025 09:00:00.0,1,GBP,x,1\nsoon,1,GBP,x,1\n",
    ]
    rows = [(file_id, 1, text) for file_id, text in enumerate(csv_texts)]
    return table(spark, "file_id bigint, account_id bigint, csv_text string", rows)


@pytest.fixture
def lines(spark):
    base_row = {
        "account_id": 1,
        "amount": "-10",
        "description": "Card transaction at Shop",
    }
    times = ["03-01-2025 08:00:00.000", "3-1-2025 8:00:00.0", "soon"]
    rows = [
        base_row | {"line_id": line_id, "date_time": time}
        for line_id, time in enumerate(times)
    ]
    return table(spark, STATEMENT_LINES_SCHEMA, rows)


def test_refresh_stages_balances_and_reports_audit_metrics(
    spark, lake, uploads, caplog
):
    run = ledger_job.refresh(spark, lake.root, new_uploads=uploads)
    daily_df = LedgerJob(lake).latest_balances()
    assert to_sorted_tuples(daily_df) == EXPECTED_DAILY_BALANCES
    assert to_sorted_tuples(balances.kpis(daily_df)) == [
        (1, -15.0, 1000.0, 245.5, 1.5, "£-15.00", "£1,000.00", "£245.50", "£1.50")
    ]
    assert (
        to_sorted_tuples(run.cleansed.read(REFUSED_FILES), "file_id", "reason")
        == EXPECTED_REJECTIONS
    )
    assert (run.cleansed.notes["rows_in"], run.staged.notes["rows_in"]) == (12, 11)
    assert run.cleansed.metrics[TRANSACTIONS] == {
        "rows": 11,
        "null_datetimes": 1,
        "null_amounts": 1,
        "null_balances": 0,
        "type_card": 3,
        "type_fee": 2,
        "type_other": 2,
        "type_transfer_in": 2,
        "type_transfer_out": 2,
    }
    assert "1 days closed with a negative balance" in caplog.text


def test_rerun_adds_version_with_identical_balances(spark, lake, uploads):
    first_run = ledger_job.refresh(spark, lake.root, new_uploads=uploads)
    duplicate_uploads = uploads.withColumn("file_id", uploads.file_id + 10)
    second_run = ledger_job.refresh(spark, lake.root, new_uploads=duplicate_uploads)
    assert LedgerJob(lake).staging.stamps() == [
        first_run.staged.stamp,
        second_run.staged.stamp,
    ]
    assert (
        to_sorted_tuples(first_run.staged.read(DAILY_BALANCES))
        == EXPECTED_DAILY_BALANCES
    )
    assert (
        to_sorted_tuples(second_run.staged.read(DAILY_BALANCES))
        == EXPECTED_DAILY_BALANCES
    )


@pytest.mark.parametrize("stopped_in", ["cleansed", "staging"])
def test_restart_completes_interrupted_run(
    spark, lake, uploads, monkeypatch, stopped_in
):
    job = LedgerJob(lake)
    fail_once(
        monkeypatch,
        Folder,
        "write_text",
        lambda folder, *_: f"/{stopped_in}/" in folder.uri,
    )
    with pytest.raises(InterruptedError):
        ledger_job.refresh(spark, lake.root, new_uploads=uploads, stamp="run")
    committed_version = job.cleansed.find(TRANSACTIONS, "run")
    assert job.staging.stamps() == [] and bool(committed_version) == (
        stopped_in == "staging"
    )

    run = ledger_job.refresh(spark, lake.root, new_uploads=uploads, stamp="run")
    assert to_sorted_tuples(job.latest_balances()) == EXPECTED_DAILY_BALANCES
    assert not committed_version or run.cleansed.attempt == committed_version.attempt


def test_malformed_timestamps_are_quarantined_or_raise_in_strict_mode(lake, lines):
    job = LedgerJob(lake)
    with pytest.raises(MalformedDataError):
        job.cleanse_lines(lines, strict=True)
    assert job.cleansed.stamps() == []
    version = job.cleanse_lines(lines)
    quarantined_df = version.read(ledger_job.QUARANTINE)
    assert to_sorted_tuples(quarantined_df, "line_id", "unparsed.*") == [
        (2, "soon", "-10", None)
    ]
    assert (version.notes["rows_in"], version.metrics[TRANSACTIONS]["rows"]) == (3, 1)


def test_both_stages_raise_on_missing_columns(lake, lines):
    job = LedgerJob(lake)
    with pytest.raises(MissingColumnsError, match="amount, currency"):
        job.cleanse_lines(lines.drop("amount", "currency"))
    with job.cleansed.publish() as version:
        version.write(TRANSACTIONS, cleanse(lines).drop("running_balance"))
    with pytest.raises(MissingColumnsError, match="running_balance"):
        job.stage_balances()


def test_stages_raise_and_dashboards_warn_without_input(spark, lake, caplog):
    job = LedgerJob(lake)
    for stage in (job.cleanse_files, job.stage_balances):
        with pytest.raises(NoVersionError):
            stage()
    assert balances.kpis(job.latest_balances()).isEmpty()
    assert "run the bank job first" in caplog.text


def test_empty_result_is_staged_with_warning(lake, lines, caplog):
    job = LedgerJob(lake)
    job.cleanse_lines(lines.limit(0))
    assert job.stage_balances().read(DAILY_BALANCES).isEmpty()
    assert "holds no daily balances" in caplog.text


def test_classification_rules_can_be_overridden(lake, lines):
    version = LedgerJob(lake, [Rule("contains", "Shop", "shopping")]).cleanse_lines(
        lines
    )
    assert version.metrics[TRANSACTIONS]["type_shopping"] == 1


def test_files_missing_required_columns_are_reported(lake, uploads):
    job = LedgerJob(lake)
    job.land(uploads)
    assert to_sorted_tuples(job.read_raw().incomplete_files) == [
        (
            1,
            1,
            "01/account_1_file_1.csv",
            "missing_columns",
            "missing columns: Amount, Currency",
        )
    ]


def test_merge_is_atomic_and_idempotent(lake, lines, uploads, monkeypatch):
    store = TransactionStore(lake)
    store.start_from(lines)
    fail_once(monkeypatch, Folder, "write_text")
    with pytest.raises(InterruptedError):
        store.merge(uploads)
    assert store.read().count() == 1

    reports = [store.merge(uploads), store.merge(uploads)]
    assert [
        (report.notes["inserted"], report.notes["known"]) for report in reports
    ] == [(10, 1), (0, 11)]
    assert (
        to_sorted_tuples(reports[0].read(REFUSED_FILES), "file_id", "reason")
        == EXPECTED_REJECTIONS
    )
    assert store.read().count() == 11


def test_upsert_is_retryable_and_idempotent(lake, lines, monkeypatch):
    store = DailyBalanceStore(lake)
    assert store.upsert(lines.where(F.col("line_id") > 0))["inserted"] == 1
    restated_df = lines.where(F.col("line_id") == 0).fillna("90", ["running_balance"])
    fail_once(
        monkeypatch,
        Folder,
        "write_text",
        lambda folder, *_: DAILY_BALANCES in folder.uri,
    )
    with pytest.raises(InterruptedError):
        store.upsert(restated_df)
    for change in ("updated", "unchanged"):
        store.upsert(restated_df)
        assert to_sorted_tuples(
            store.read(), "closing_balance", "withdrawals", "change"
        ) == [(90, 10, change)]


@pytest.mark.parametrize(
    "stopped_in", [ledger_job.QUARANTINE, TRANSACTIONS, DAILY_BALANCES]
)
def test_interrupted_upsert_loses_no_data_across_later_batches(
    spark, lake, monkeypatch, stopped_in
):
    def make_batch(*days: int):
        rows = [
            {"line_id": day, "account_id": 1, "date_time": f"{day}-01-2025 8:00:00.0"}
            for day in days
        ]
        return table(spark, STATEMENT_LINES_SCHEMA, rows)

    def run_interrupted_upsert(batch_df) -> None:
        fail_once(
            monkeypatch,
            Folder,
            "write_text",
            lambda folder, *_: f"/{stopped_in}/" in folder.uri,
        )
        with pytest.raises(InterruptedError):
            store.upsert(batch_df)

    def get_stored_days() -> list[int]:
        counts = to_sorted_tuples(store.read(), "date", "transaction_count")
        return [day.day for day, count in counts for _ in range(count)]

    store = DailyBalanceStore(lake)
    run_interrupted_upsert(make_batch(1))
    store.upsert(make_batch(1, 2))
    assert get_stored_days() == [1, 2]
    run_interrupted_upsert(make_batch(3))
    store.upsert(make_batch(4))
    assert get_stored_days() == (
        [1, 2, 3, 4] if stopped_in == DAILY_BALANCES else [1, 2, 4]
    )
    store.upsert(make_batch(3))
    assert get_stored_days() == [1, 2, 3, 4]


def test_missing_values_are_imputed_from_nearest_stated_balance(spark, lake):
    amounts_and_balances = [
        ("5", None),
        ("1", "10"),
        ("2", None),
        (None, None),
        ("4", "20"),
        (None, None),
    ]
    base_row = {"account_id": 1, "date_time": "1-1-2025 8:00:00.0"}
    rows = [
        base_row
        | {
            "line_id": i,
            "description": str(i),
            "amount": amount,
            "running_balance": balance,
        }
        for i, (amount, balance) in enumerate(amounts_and_balances)
    ]
    version = LedgerJob(lake).stage_repaired(
        cleanse(table(spark, STATEMENT_LINES_SCHEMA, rows))
    )
    assert [
        row[3:] for row in to_sorted_tuples(version.read(ledger_job.REPAIRED_LEDGER))
    ] == [
        (5, 9, "stated", "backward"),
        (1, 10, "stated", "stated"),
        (2, 12, "stated", "forward"),
        (4, 16, "derived", "backward"),
        (4, 20, "stated", "stated"),
        (None, None, "missing", "missing"),
    ]


def test_export_writes_sorted_standard_csv(spark, awkward_dir, tmp_path, small_slices):
    transactions = cleanse(spark.read.parquet(f"{awkward_dir}/statement_lines.parquet"))
    exports.export_transactions(transactions, str(tmp_path / "out"))
    descriptions = set()
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows = list(csv.DictReader(csv_file))
        sort_keys = [(int(row["account_id"]), int(row["position"])) for row in rows]
        assert sort_keys == sorted(sort_keys)
        descriptions |= {row["description"] for row in rows}
    assert {' a, "b" \\ ', "two\r\nlines"} <= descriptions
