"""End-to-end CLI tests, from CSV files on disk to dashboards and exports."""

import csv
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import exports
from tests.support import table, to_sorted_tuples
from tests.test_ledger_job import EXPECTED_DAILY_BALANCES, HEADER, STATEMENT
from tests.test_pension_job import CASHFLOWS, EXPECTED_SERIES, SNAPSHOTS


@pytest.fixture
def run(lake):
    return lambda *args: main([*map(str, args), "--root", lake.root])


def test_statements_to_dashboard_and_export(spark, run, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "statement_1_GBP_2025-01-01_2025-02-28.csv").write_text(
        STATEMENT
    )
    assert run("ledger", "--statements", tmp_path / "in") == 0
    assert run("dashboard", "ledger_kpis") == 0
    assert "£245.50" in capsys.readouterr().out
    for dataset in ("daily_balances", "transactions"):
        assert run("export", dataset, "--output", tmp_path / dataset) == 0
    daily_df = exports.read_exported_daily_balances(
        spark, f"{tmp_path}/daily_balances", True
    )
    assert to_sorted_tuples(daily_df) == [
        (1, "GBP", *row[1:]) for row in EXPECTED_DAILY_BALANCES
    ]
    assert (
        exports.read_exported_transactions(
            spark, f"{tmp_path}/transactions", True
        ).count()
        == 11
    )


def test_ledger_handles_currencies_rules_booking_order_and_invalid_file_names(
    spark, lake, run, tmp_path, caplog
):
    # Synthetic statements. The EUR file is newest first, and its two latest lines share a timestamp.
    shared_line = "01-03-2025 09:00:00.0,10,,Received money,10\n"
    tied_lines = "02-03-2025 09:00:00.0,-1,,Acme levy,5\n02-03-2025 09:00:00.0,-4,,Sent money,6\n"
    files = {
        "statement_5_GBP_march.csv": HEADER + shared_line,
        "statement_5_EUR_2025-03-01_2025-03-31 (1).csv": HEADER
        + tied_lines
        + shared_line,
        "march.csv": HEADER + shared_line,
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    schema = "rule_no bigint, match_kind string, match_text string, category string"
    rules = [(1, "prefix", "Acme", "shopping"), (2, "contains", "levy", "fee")]
    table(spark, schema, rules).write.parquet(str(tmp_path / "rules"))

    def read_staged_balances() -> list[tuple]:
        daily_df = lake.layer("bank-statements", "staging").read_latest(
            "daily_balances"
        )
        return to_sorted_tuples(daily_df, "currency", "closing_balance", "fees")

    assert run("ledger", "--statements", tmp_path / "in") == 0
    assert read_staged_balances() == [("EUR", 6, 0), ("EUR", 10, 0), ("GBP", 10, 0)]
    assert "/march.csv: the name is not statement_" in caplog.text
    assert run("ledger", "--booking-order", "--rules", tmp_path / "rules") == 0
    assert read_staged_balances() == [("EUR", 5, 1), ("EUR", 10, 0), ("GBP", 10, 0)]


def test_workbooks_to_export(spark, lake, run, tmp_path):
    workbook_dir = tmp_path / "in" / "1"
    workbook_dir.mkdir(parents=True)
    for sheet, rows in (("Balance Sheet", SNAPSHOTS), ("Pension Cashflows", CASHFLOWS)):
        with open(
            workbook_dir / f"{sheet}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(rows)
    (workbook_dir / "Budget.xlsx").write_text("not a sheet")
    (tmp_path / "in" / "Balance Sheet.csv").write_text("not in a holder's folder")
    platform_args = ["--platform", "Alpha Fund", "--platform", "Beta Life"]
    assert run("pensions", "--workbooks", tmp_path / "in", *platform_args) == 0
    assert (
        run("export", "performance", "--output", tmp_path / "out", *platform_args) == 0
    )
    assert (
        to_sorted_tuples(
            exports.read_exported_performance(spark, str(tmp_path / "out"))
        )
        == EXPECTED_SERIES
    )
    assert to_sorted_tuples(
        lake.layer("pensions", "reports").read_latest("skipped_files"), "reason"
    ) == [
        ("the folder's name is not a holder's number",),
        ("the name does not end in .csv",),
    ]

    for dataset, expected_count in (("pension_snapshots", 6), ("pension_cashflows", 8)):
        assert run("export", dataset, "--output", tmp_path / dataset) == 0
        csv_texts = [
            file.read_text("utf-8")
            for file in sorted((tmp_path / dataset).glob("*.csv"))
        ]
        exported_rows = [
            row for text in csv_texts for row in csv.DictReader(text.splitlines())
        ]
        assert len(exported_rows) == expected_count
    assert exported_rows[0]["other_columns"] == '{"entry_note":"between snapshots"}'


@pytest.mark.parametrize(
    "command, published",
    [
        ("ledger-lines --lines {statement_lines}", "bank-statements/staging"),
        ("repair-ledger --lines {statement_lines}", "bank-statements/staging"),
        (
            "upsert-balances --lines {statement_lines}",
            "bank-statements/upserted/daily_balances",
        ),
        (
            "merge-statements --uploads {statement_files}",
            "bank-statements/merged_transactions",
        ),
        (
            "valuation-history --snapshots {asset_snapshots} --platforms {platforms}",
            "pensions/valuation_history",
        ),
        (
            "pension-copies --snapshots {asset_snapshots} --cashflows {pension_cashflows}"
            " --platforms {platforms}",
            "pensions/staging",
        ),
    ],
)
def test_jobs_with_table_inputs_publish_one_version(
    lake, run, small_dir, command, published
):
    table_paths = {file.stem: file for file in Path(small_dir).glob("*.parquet")}
    assert run(*[arg.format(**table_paths) for arg in command.split()]) == 0
    assert len(lake.layer(*published.split("/", 1)).stamps()) == 1


def test_failed_job_returns_nonzero_exit_code(run, caplog):
    assert run("ledger") == 1
    assert "no statements have landed" in caplog.text


def test_queries_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "stale_layers" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        main(["query", "stale_layers", "--tables", small_dir, "--output", output_path])
        == 0
    )
    assert "status" in spark.read.parquet(output_path).columns
