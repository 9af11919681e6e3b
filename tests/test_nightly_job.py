"""Tests for jobs that share a data lake and a version stamp. All test data is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedDataError
from tallyhouse.pensions.cleansing import create_pension_platforms
from tallyhouse.plans import nightly_job
from tallyhouse.plans.ledger_job import (
    DAILY_BALANCES,
    REPAIRED_LEDGER,
    TRANSACTIONS,
    LedgerJob,
)
from tallyhouse.plans.pension_job import PAST_RUNS, PERFORMANCE, PensionJob
from tallyhouse.sources.storage import Folder
from tallyhouse.sources.tables import PENSION_CASHFLOWS_SCHEMA, STATEMENT_LINES_SCHEMA
from tests.support import fail_once, table, to_sorted_tuples

VERSION_STAMP = "20250801_000000"
JANUARY_1, JANUARY_2, JANUARY_3 = (date(2025, 1, day) for day in (1, 2, 3))
EXPECTED_TOTALS = [
    ("backfill", 7, 3, JANUARY_1, JANUARY_3, 350),
    ("cashflows", 7, 2, JANUARY_1, JANUARY_3, 150),
    ("daily_balances", 1, 2, JANUARY_1, JANUARY_2, 10),
    ("performance", 7, 3, JANUARY_1, JANUARY_3, 350),
    ("repaired_ledger", 1, 2, JANUARY_1, JANUARY_2, 6.5),
    ("snapshots", 7, 2, JANUARY_2, JANUARY_2, 111),
    ("transactions", 1, 2, JANUARY_1, JANUARY_2, 10),
    ("transactions", 2, 1, None, None, 0),
]


@pytest.fixture
def inputs(spark):
    columns = "line_id", "account_id", "date_time", "amount", "running_balance"
    lines = [
        (1, 1, "1-1-2025 8:00:00.0", "10", "10"),
        (2, 1, "1-1-2025 8:00:00.0", "10.00", "10"),
        (3, 1, "2-1-2025 8:00:00.0", "held", "6.5"),
        (4, 1, "soon", "1", "1"),
        (5, 2, None, None, None),
    ]

    def make_sheet_df(*rows):
        numbered_rows = [
            (row_id, 7, "1", "Alpha Fund", *row) for row_id, row in enumerate(rows)
        ]
        return table(spark, PENSION_CASHFLOWS_SCHEMA, numbered_rows)

    return {
        "lines": table(
            spark, STATEMENT_LINES_SCHEMA, [dict(zip(columns, line)) for line in lines]
        ),
        "snapshots": make_sheet_df(("2/1/2025", "110"), (None, "1")),
        "cashflows": make_sheet_df(("1/1/2025", "100"), ("3/1/2025", "50")),
        "platforms": create_pension_platforms(spark, ["Alpha Fund"]),
    }


@pytest.mark.parametrize("direction", [1, -1])
def test_jobs_sharing_version_stamp_do_not_shadow_each_other(lake, inputs, direction):
    ledger = LedgerJob(lake)
    pensions = PensionJob(lake, inputs["platforms"])
    raw_dfs = inputs["snapshots"], inputs["cashflows"]
    transactions = ledger.cleanse_lines(inputs["lines"], VERSION_STAMP).read(
        TRANSACTIONS
    )
    pensions.cleanse_copies(*raw_dfs, VERSION_STAMP)
    stages = [
        lambda: ledger.stage_balances(VERSION_STAMP),
        lambda: ledger.stage_repaired(transactions, VERSION_STAMP),
        lambda: pensions.stage_performance(VERSION_STAMP),
        lambda: pensions.backfill(*raw_dfs, VERSION_STAMP),
    ]
    for stage in stages[::direction]:
        stage()
    assert (
        to_sorted_tuples(nightly_job.compute_control_totals(lake, inputs["platforms"]))
        == EXPECTED_TOTALS
    )


def test_failure_skips_downstream_stages_and_restart_resumes(
    spark, lake, inputs, monkeypatch
):
    ledger = LedgerJob(lake)
    pensions = PensionJob(lake, inputs["platforms"])
    with pytest.raises(MalformedDataError):
        nightly_job.refresh(
            spark, lake.root, stamp=VERSION_STAMP, strict=True, **inputs
        )
    assert ledger.cleansed.stamps() == ledger.staging.stamps() == []
    committed_attempts = [
        pensions.staging.find(dataset, VERSION_STAMP).attempt
        for dataset in (PERFORMANCE, PAST_RUNS)
    ]

    fail_once(
        monkeypatch,
        Folder,
        "write_text",
        lambda _, __, record: DAILY_BALANCES in record,
    )
    with pytest.raises(InterruptedError):
        nightly_job.refresh(spark, lake.root, stamp=VERSION_STAMP, **inputs)
    assert ledger.staging.find(DAILY_BALANCES, VERSION_STAMP) is None
    committed_attempts.append(
        ledger.staging.find(REPAIRED_LEDGER, VERSION_STAMP).attempt
    )

    run = nightly_job.refresh(spark, lake.root, stamp=VERSION_STAMP, **inputs)
    assert [
        run.performance.attempt,
        run.backfill.attempt,
        run.repaired_ledger.attempt,
    ] == committed_attempts
    assert (
        to_sorted_tuples(nightly_job.compute_control_totals(lake, inputs["platforms"]))
        == EXPECTED_TOTALS
    )

    # Republishing transactions invalidates only the datasets staged from them.
    ledger.cleanse_lines(inputs["lines"].where(F.col("line_id") == 1), VERSION_STAMP)
    ledger.cleanse_lines(inputs["lines"].limit(0), "20250802_000000")
    rerun = nightly_job.refresh(spark, lake.root, stamp=VERSION_STAMP, **inputs)
    assert rerun.daily_balances.metrics[DAILY_BALANCES]["rows"] == 1
    assert rerun.repaired_ledger.metrics[REPAIRED_LEDGER]["rows"] == 1
    assert rerun.performance.attempt == run.performance.attempt


def test_backfill_partitions_bypass_spark_commit_and_file_listing(spark, lake, inputs):
    backfill = nightly_job.refresh(
        spark, lake.root, stamp=VERSION_STAMP, **inputs
    ).backfill
    assert [entry.name for entry in Path(backfill.path(PAST_RUNS)).iterdir()] == [
        "run=1"
    ]
    assert backfill.metrics[PAST_RUNS] == {"rows": 3}
    totals_df = nightly_job.compute_control_totals(lake, inputs["platforms"])
    assert not [file for file in totals_df.inputFiles() if "/run=" in file]
    assert to_sorted_tuples(totals_df) == EXPECTED_TOTALS
