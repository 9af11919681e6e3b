"""Tests for ingesting files placed directly in the raw folder. All test data is synthetic."""

from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import DialectError
from tallyhouse.pensions.cleansing import create_pension_platforms
from tallyhouse.plans import conversion, exports, intake, ledger_job
from tallyhouse.plans.ledger_job import DAILY_BALANCES, LedgerJob
from tallyhouse.sources import statement_files
from tallyhouse.sources.dialects import Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.streaming.files import StatementInbox
from tests.support import save_files, to_sorted_tuples
from tests.test_ledger_job import HEADER

SALARY_LINE = "01-03-2025 09:00:00.0,10,GBP,Received money,10\n"
COFFEE_LINE = "02-03-2025 09:00:00.0,-2.5,GBP,Card transaction at Café,7.5\n"


def make_bank_file_name(account_number: str, month: int, currency: str = "GBP") -> str:
    return f"statement_{account_number}_{currency}_2025-01-01_2025-{month:02d}-28.csv"


FILES = {
    make_bank_file_name("7", 3): HEADER + SALARY_LINE,
    make_bank_file_name("7", 4): HEADER + SALARY_LINE + COFFEE_LINE,
    make_bank_file_name("7", 4, "EUR"): HEADER + SALARY_LINE,
    make_bank_file_name("007", 4): HEADER + SALARY_LINE,
    make_bank_file_name("7", 5): "",
    make_bank_file_name("7", 6): (HEADER + COFFEE_LINE).encode("cp1252"),
    make_bank_file_name("7", 7): "Date Time,Amount\n",
    make_bank_file_name("7", 8): HEADER + SALARY_LINE + "soon,1,GBP,x,1\n",
    "_march.csv": HEADER + SALARY_LINE,
    "old/notes 100%.txt": "not a statement",
}


@pytest.fixture
def raw(lake) -> Path:
    return Path(save_files(Path(LedgerJob(lake).raw_folder), FILES))


def read_folder_contents(folder: Path) -> dict:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def test_ingest_reports_every_file_and_leaves_raw_files_unchanged(spark, lake, raw):
    original_contents = read_folder_contents(raw)
    run = intake.ingest_raw_folder(spark, lake.root)
    report_df = intake.build_file_report(run.cleansed)
    assert to_sorted_tuples(report_df.drop("reason")) == [
        ("_march.csv", None, None, "misnamed", 0, 0, 0),
        ("old/notes 100%.txt", None, None, "misnamed", 0, 0, 0),
        (make_bank_file_name("007", 4), "007", "GBP", "loaded", 1, 1, 10),
        (make_bank_file_name("7", 4, "EUR"), "7", "EUR", "loaded", 1, 1, 10),
        (make_bank_file_name("7", 3), "7", "GBP", "loaded", 1, 1, 10),
        (make_bank_file_name("7", 4), "7", "GBP", "loaded", 2, 1, -2.5),
        (make_bank_file_name("7", 5), "7", "GBP", "empty", 0, 0, 0),
        (make_bank_file_name("7", 6), "7", "GBP", "undecodable", 0, 0, 0),
        (make_bank_file_name("7", 7), "7", "GBP", "missing_columns", 0, 0, 0),
        (make_bank_file_name("7", 8), "7", "GBP", "malformed_time", 0, 0, 0),
    ]
    for status, reason in to_sorted_tuples(report_df, "status", "reason"):
        assert bool(reason) == (status != "loaded")
    staged_df = run.staged.read(DAILY_BALANCES)
    assert to_sorted_tuples(staged_df, "account_id", "currency", "closing_balance") == [
        ("007", "GBP", 10),
        ("7", "EUR", 10),
        ("7", "GBP", 7.5),
        ("7", "GBP", 10),
    ]
    assert read_folder_contents(raw) == original_contents

    updated_files = {name: text for name, text in FILES.items() if name != "_march.csv"}
    updated_files |= {
        make_bank_file_name("7", 5): HEADER,
        make_bank_file_name("7", 9): HEADER,
    }
    changes_df = intake.changes_since(
        run.cleansed, save_files(raw.with_name("later"), updated_files)
    )
    assert to_sorted_tuples(changes_df, "file_name", "change") == [
        ("_march.csv", "gone"),
        (make_bank_file_name("7", 5), "resized"),
        (make_bank_file_name("7", 9), "new"),
    ]


def test_detects_records_with_wrong_field_count(spark, tmp_path):
    text = f'{HEADER}a,b,c,"d,d",e,f\na,b,c\n\na,b,c,d,d,e,f\n'
    listing = Listing.of_folder(
        spark, save_files(tmp_path, {"account_7_file_1.csv": text})
    )
    assert to_sorted_tuples(statement_files.find_ragged_records(listing)) == [
        (1, 7, 2, 6, 3, "Description, Running Balance"),
        (1, 7, 3, 6, 7, None),
    ]


def test_landing_uploads_rejects_incompatible_dialect(spark, lake):
    with pytest.raises(DialectError):
        LedgerJob(lake, dialect=Dialect(",", "windows-1252")).land(spark.range(0))


def test_workbook_ingest_reports_every_exported_sheet(spark, lake, tmp_path):
    sheet_csv = (
        "Platform;Timestamp;Value\r\nAlpha;1/1/2025;£1,500.00\r\nCash;soon;1\r\n"
    )
    balances_file = "Balance Sheet.csv"
    cashflows_file = "Pension Cashflows.csv"
    files = {
        f"1/{balances_file}": sheet_csv.encode("cp1252"),
        f"1/{cashflows_file}": sheet_csv,
        "1/Budget.csv": "a",
        f"2/{balances_file}": b"\x81",
        f"2/{cashflows_file}": sheet_csv,
        f"3/{balances_file}": sheet_csv,
        f"3/{cashflows_file}": sheet_csv.replace("Cash", "Alpha"),
        f"backup/1/{cashflows_file}": sheet_csv,
    }
    options = {
        "platforms": create_pension_platforms(spark, ["Alpha"]),
        "dialect": Dialect(";", ("UTF-8", "windows-1252")),
        "stamp": "run",
    }
    folder = save_files(tmp_path / "in", files)
    run = intake.ingest_workbooks(spark, lake.root, folder=folder, **options)
    report_df = intake.build_sheet_report(run).drop("holder_id", "sheet_name", "reason")
    assert to_sorted_tuples(report_df) == [
        (f"1/{balances_file}", "windows-1252", "loaded", 2, 1, 1500),
        ("1/Budget.csv", "UTF-8", "other_sheet", 0, 0, 0),
        (f"1/{cashflows_file}", "UTF-8", "loaded", 2, 1, 1500),
        (f"2/{balances_file}", None, "undecodable", 0, 0, 0),
        (f"2/{cashflows_file}", "UTF-8", "incomplete_workbook", 0, 0, 0),
        (f"3/{balances_file}", "UTF-8", "failed_workbook", 2, 0, 0),
        (f"3/{cashflows_file}", "UTF-8", "failed_workbook", 2, 0, 0),
        (f"backup/1/{cashflows_file}", None, "misnamed", 0, 0, 0),
    ]
    assert to_sorted_tuples(run.failed_workbooks(), "holder_id", "reason") == [
        (2, "byte 0 is not valid UTF-8; byte 0 is not valid windows-1252"),
        (3, "malformed time in row 3: soon"),
    ]
    rerun = intake.ingest_workbooks(
        spark, lake.root, folder=f"{tmp_path}/gone", **options
    )
    assert rerun.staging.version.attempt == run.staging.version.attempt


def test_ledger_job_ingests_both_bank_exports_and_uploads(spark, lake, raw):
    save_files(raw, {"03/account_9_file_3.csv": HEADER + SALARY_LINE})
    run = ledger_job.refresh(
        spark, lake.root, dialect=Dialect(",", ("UTF-8", "windows-1252"))
    )
    assert (run.cleansed.notes["files"], run.cleansed.notes["files_refused"]) == (11, 5)
    staged_df = run.staged.read(DAILY_BALANCES)
    assert to_sorted_tuples(staged_df, "account_id", "transaction_count") == [
        (7, 1),
        (7, 1),
        (9, 1),
    ]


def test_stream_logs_processed_files_and_reports_skipped_files(lake, raw):
    inbox = StatementInbox(lake)
    inbox.follow().awaitTermination()
    statuses = dict(to_sorted_tuples(inbox.outcomes(), "file_name", "status"))
    skip_reasons = dict(to_sorted_tuples(inbox.outstanding(), "file_name", "reason"))
    assert sorted([*statuses, *skip_reasons]) == sorted(FILES)
    assert skip_reasons.keys() == {"_march.csv", make_bank_file_name("7", 5)}
    assert (statuses["old/notes 100%.txt"], statuses[make_bank_file_name("7", 6)]) == (
        "misnamed",
        "undecodable",
    )
    assert inbox.records().count() == 5


def test_cli_supports_csv_dialect_options(spark, lake, tmp_path, capsys):
    content = (HEADER + COFFEE_LINE).replace(",", ";").encode("cp1252")
    raw_dir = save_files(
        Path(LedgerJob(lake).raw_folder), {make_bank_file_name("7", 3): content}
    )
    common_args = [
        "--root",
        lake.root,
        "--separator",
        ";",
        "--encoding",
        "windows-1252",
    ]
    assert main(["take-up", *common_args]) == 0
    assert (
        main(["export", "transactions", "--output", f"{tmp_path}/out", *common_args])
        == 0
    )
    exported_df = exports.read_exported_transactions(
        spark, f"{tmp_path}/out", by_currency=True, dialect=Dialect(";", "windows-1252")
    )
    assert to_sorted_tuples(exported_df, "account_id", "description") == [
        (7, "Card transaction at Café")
    ]

    assert (
        main(
            [
                "convert",
                "statements",
                "--input",
                raw_dir,
                "--to-separator",
                "tab",
                *common_args,
            ]
        )
        == 0
    )
    version = lake.layer(ledger_job.DOMAIN, "exports").latest(
        conversion.CONVERTED_FILES
    )
    (converted,) = read_folder_contents(
        Path(version.path(conversion.CONVERTED_FILES))
    ).values()
    assert converted.decode() == (HEADER + COFFEE_LINE).replace(",", "\t")

    save_files(Path(raw_dir), {"latecomer.csv": ""})
    assert main(["raw-changes", "--root", lake.root]) == 0
    assert main(["versions", ledger_job.DOMAIN, "exports", "--root", lake.root]) == 0
    assert {"latecomer.csv", "converted_files"} <= set(
        capsys.readouterr().out.split("|")
    )
    as_of_args = ["--as-of", "20200101_000000", "--output", f"{tmp_path}/then"]
    assert main(["export", "transactions", *as_of_args, *common_args]) == 1
