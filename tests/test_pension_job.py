"""Tests for the pension job, using a synthetic workbook with hand-calculated results."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedDataError, NoVersionError
from tallyhouse.pensions import performance
from tallyhouse.pensions.cleansing import create_pension_platforms
from tallyhouse.plans import pension_job
from tallyhouse.plans.merges import ValuationHistory
from tallyhouse.plans.pension_job import PensionJob
from tallyhouse.sources.files import FileStore
from tallyhouse.sources.storage import Folder
from tallyhouse.sources.tables import PENSION_CASHFLOWS_SCHEMA
from tests.support import fail_once, settings, table, to_sorted_tuples

SNAPSHOTS = [
    ["Platform", "Timestamp", "Value", "Token Amount"],
    ["Alpha Fund", "01/01/2025", "£900.00"],
    ["Alpha Fund", "21/01/2025", "£1,500.00"],
    ["Alpha Fund", "21/01/2025", "£1,700.00"],
    ["Alpha Fund", "21/01/2025", "tbc"],
    ["Beta Life", "11/02/2025", "£110.00"],
    ["Beta Life", "21/02/2025", "£5.00"],
    ["Gamma", "01/01/2025", "£50.00", "1"],
    ["Coin Wallet", "not a date", "£10.00", "0.5"],
]
CASHFLOWS = [
    ["Platform", "Timestamp", "Value", "Entry Note"],
    ["Alpha Fund", "06/01/2025", "£1,000.00", "between snapshots"],
    ["Alpha Fund", "21/01/2025", "£300.00", "same time as a snapshot"],
    ["Alpha Fund", "21/01/2025", "£200.00", "same time again"],
    ["Alpha Fund", "31/01/2025", "£500.00", "after the last snapshot"],
    ["Alpha Fund", "", "£999.00", "undated so never counted"],
    ["Beta Life", "01/02/2025", "£100.00", "before the first snapshot"],
    ["Beta Life", "16/02/2025", "tbc", "null value but still an event"],
    ["Beta Life", "21/02/2025", "-£100.00", "cash invested falls to zero"],
]
EXPECTED_SERIES = [
    (1, "Alpha Fund", datetime(2025, 1, 6), 1000, None, 1100, None, None, 100, 10),
    (1, "Alpha Fund", datetime(2025, 1, 21), 1500, 1700, 1700, 200, 13.33, 200, 13.33),
    (1, "Alpha Fund", datetime(2025, 1, 31), 2000, None, 1700, None, None, -300, -15),
    (1, "Beta Life", datetime(2025, 2, 1), 100, None, 100, None, None, 0, 0),
    (1, "Beta Life", datetime(2025, 2, 11), 100, 110, 110, 10, 10, 10, 10),
    (1, "Beta Life", datetime(2025, 2, 16), 100, None, 57.5, None, None, -42.5, -42.5),
    (1, "Beta Life", datetime(2025, 2, 21), 0, 5, 5, 5, None, 5, None),
]


@pytest.fixture
def platforms(spark):
    return create_pension_platforms(spark, ["Alpha Fund", "Beta Life", "Gamma"])


@pytest.fixture
def refresh(spark, lake, platforms):
    """Return a function that runs the job on one (snapshots, cashflows) sheet pair per holder."""

    def run_job(*workbooks, stamp=None):
        rows = [
            (holder_id, name, row_no, cells)
            for holder_id, sheets in enumerate(workbooks, 1)
            for name, sheet in zip(["Balance Sheet", "Pension Cashflows"], sheets)
            for row_no, cells in enumerate(sheet, 1)
        ]
        schema = (
            "holder_id bigint, sheet_name string, row_no bigint, cells array<string>"
        )
        worksheet_df = table(spark, schema, rows)
        return pension_job.refresh(
            spark,
            lake.root,
            worksheet_rows=worksheet_df,
            platforms=platforms,
            stamp=stamp,
        )

    return run_job


def copies(spark, *rows: tuple[str, str, str]):
    """Build a raw DataFrame for one pension pot from (version stamp, time, value) tuples."""
    numbered_rows = [
        (row_id, 1, row[0], "Alpha Fund", *row[1:]) for row_id, row in enumerate(rows)
    ]
    return table(spark, PENSION_CASHFLOWS_SCHEMA, numbered_rows)


def test_refresh_stages_performance_and_reports_skipped_inputs(
    lake, platforms, refresh, caplog
):
    run = refresh(
        (SNAPSHOTS, CASHFLOWS),
        (SNAPSHOTS, []),
        (SNAPSHOTS, [["platform", "Value"]]),
        (SNAPSHOTS, [["Platform", "Timestamp", "Value", "VALUE"]]),
        (SNAPSHOTS, [*CASHFLOWS, ["Gamma", "soon", "1"]]),
    )
    staged_df = PensionJob(lake, platforms).latest_performance()
    assert to_sorted_tuples(staged_df) == EXPECTED_SERIES
    assert to_sorted_tuples(
        performance.kpis(staged_df), "value_label", "invested_label", "gain_label"
    ) == [
        ("£5.00", "£0.00", "£5.00"),
        (None, "£2,000.00", None),
    ]
    assert to_sorted_tuples(run.failed_workbooks()) == [
        (2, "Pension Cashflows", "missing sheet"),
        (3, "Pension Cashflows", "missing columns: Platform, timestamp"),
        (4, "Pension Cashflows", "colliding columns: value"),
        (5, "Pension Cashflows", "malformed time in row 10: soon"),
    ]
    assert to_sorted_tuples(run.staging.skipped_pots) == [
        (1, "Gamma", 1, 0, "no_cashflows")
    ]
    assert "platform Gamma has no staged performance" in caplog.text
    assert run.raw.metrics["asset_snapshots_raw"]["records"] == 32

    partition_dirs = Path(run.staging.version.path("performance")).glob("slug_folder=*")
    assert sorted(folder.name.split("=")[1] for folder in partition_dirs) == [
        "alpha_fund",
        "beta_life",
    ]
    cashflow = (
        run.cleansed.read("pension_cashflows").where(F.col("row_id") == 2).first()
    )
    assert cashflow.other_columns == {"entry_note": "between snapshots"}
    snapshot = (
        run.cleansed.read("pension_snapshots").where(F.col("row_id") == 8).first()
    )
    assert snapshot.other_columns == {}


def test_reads_latest_version_per_pot(spark, lake, platforms, refresh):
    refresh((SNAPSHOTS, CASHFLOWS), (SNAPSHOTS, CASHFLOWS))
    refresh((SNAPSHOTS[:2], CASHFLOWS[:2]), (SNAPSHOTS, []))
    latest_alpha_row = (
        1,
        "Alpha Fund",
        datetime(2025, 1, 6),
        1000,
        None,
        900,
        None,
        None,
        -100,
        -10,
    )
    expected = [
        latest_alpha_row,
        *EXPECTED_SERIES[3:],
        *[(2, *row[1:]) for row in EXPECTED_SERIES],
    ]
    assert (
        to_sorted_tuples(PensionJob(lake, platforms).latest_performance()) == expected
    )

    beta_df = PensionJob(
        lake, create_pension_platforms(spark, ["Beta Life"])
    ).latest_performance()
    assert to_sorted_tuples(beta_df) == [
        row for row in expected if row[1] == "Beta Life"
    ]


def test_skips_staging_when_no_pot_has_both_snapshots_and_cashflows(lake, refresh):
    run = refresh((SNAPSHOTS, CASHFLOWS[:1]))
    assert run.staging.version is None and run.staging.skipped_pots.count() == 3
    assert not Path(lake.path("pensions", "staging")).exists()


def test_restart_completes_interrupted_run(lake, platforms, refresh, monkeypatch):
    job = PensionJob(lake, platforms)
    for layer in ("/raw/", "/cleansed/", "/staging/"):
        fail_once(
            monkeypatch,
            Folder,
            "write_text",
            lambda folder, *_, segment=layer: segment in folder.uri,
        )
        with pytest.raises(InterruptedError):
            refresh((SNAPSHOTS, CASHFLOWS), stamp="run")
        assert job.staging.stamps() == []
    committed_version = refresh((SNAPSHOTS, CASHFLOWS), stamp="run").staging.version
    assert to_sorted_tuples(job.latest_performance()) == EXPECTED_SERIES
    assert (
        refresh((SNAPSHOTS, CASHFLOWS), stamp="run").staging.version.attempt
        == committed_version.attempt
    )


def test_stages_raise_without_input_version(spark, lake, platforms):
    job = PensionJob(lake, platforms)
    for stage in (job.cleanse_workbooks, job.stage_performance):
        with pytest.raises(NoVersionError):
            stage()
    with pytest.raises(NoVersionError, match="cashflows_raw"):
        job.cleanse_copies(copies(spark, ("1", "1/1/2025", "5")), copies(spark))


def test_malformed_timestamps_are_quarantined_or_raise_in_strict_mode(
    spark, lake, platforms
):
    job = PensionJob(lake, platforms)
    cashflows = copies(spark, ("1", "superseded junk", "5"), ("2", "1/1/2025", "5"))
    raw_dfs = copies(spark, ("1", "soon", "5")), cashflows
    with pytest.raises(MalformedDataError):
        job.cleanse_copies(*raw_dfs, strict=True)
    assert job.cleansed.stamps() == []
    version = job.cleanse_copies(*raw_dfs)
    assert to_sorted_tuples(version.read("quarantine"), "side", "time_text") == [
        ("snapshot", "soon")
    ]
    assert version.metrics["pension_cashflows"] == {"rows": 1}


def test_backfill_writes_one_partition_per_run(spark, lake):
    stamps = [f"2025{i:04d}_090000" for i in range(210)]
    snapshots = copies(
        spark, *[(stamp, "1/1/2025", str(i)) for i, stamp in enumerate(stamps)]
    )
    cashflows = copies(spark, (stamps[1], "1/1/2025", "4"))
    job = PensionJob(lake, create_pension_platforms(spark, ["Éclat Fund"]))
    renamed_dfs = [
        df.replace("Alpha Fund", "Éclat Fund") for df in (snapshots, cashflows)
    ]
    version = job.backfill(*renamed_dfs)
    runs_df = version.read(pension_job.PAST_RUNS)
    assert to_sorted_tuples(runs_df, "pension_value", "run", "platform_slug") == [
        (i, stamp, "éclat_fund") for i, stamp in enumerate(stamps) if i
    ]
    assert sorted(file.split("/")[-3] for file in runs_df.inputFiles()) == [
        f"run={stamp}" for stamp in stamps[1:]
    ]


def test_latest_backfilled_does_not_read_older_partitions(spark, lake, platforms):
    job = PensionJob(lake, platforms)
    snapshots = copies(spark, ("1", "1/1/2025", "5"), ("2", "1/1/2025", "6"))
    version = job.backfill(snapshots, copies(spark, ("1", "1/1/2025", "4")))
    (older_file,) = Path(version.path(pension_job.PAST_RUNS)).glob("run=1/*/*.parquet")
    # Deliberately corrupt the older run's file so that reading it would fail.
    older_file.write_bytes(b"not a Parquet file")
    latest_df = job.latest_backfilled()
    assert not [file for file in latest_df.inputFiles() if "/run=" in file]
    assert to_sorted_tuples(latest_df, "version", "pension_value") == [("2", 6)]


@pytest.mark.parametrize("reachable", [True, False])
def test_backfill_handles_special_characters_in_partition_values(
    spark, lake, monkeypatch, reachable
):
    assert not FileStore.reaches("unheard-of://lake")
    monkeypatch.setattr(FileStore, "reaches", lambda uri: reachable)
    names = ["A/B & É", "a/b & é", "50%=x"]
    stamps = ["1:a b", "2/%41"]
    rows = [
        (day, 7, stamp, name, f"{day}/1/2025", "1")
        for stamp, run_platforms in zip(stamps, (names, names[1:]))
        for name in run_platforms
        for day in (1, 2, 3)
    ]
    sheet_df = table(spark, PENSION_CASHFLOWS_SCHEMA, rows)
    job = PensionJob(lake, create_pension_platforms(spark, names))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        runs_df = job.backfill(sheet_df, sheet_df).read(pension_job.PAST_RUNS)
    expected = sorted((stamp, name, day) for day, _, stamp, name, *_ in rows)
    assert to_sorted_tuples(runs_df, "run", "platform", "cash_invested") == expected
    assert to_sorted_tuples(
        job.latest_backfilled(), "version", "platform", "cash_invested"
    ) == [row for row in expected if row[0] == stamps[1] or row[1] == names[0]]
    job.backfill(sheet_df, sheet_df.limit(0))
    assert to_sorted_tuples(job.latest_backfilled()) == []


def test_valuation_history_updates_incrementally(spark, lake, platforms, monkeypatch):
    history = ValuationHistory(lake, platforms)
    valuations = [
        ("1", "1/1/2025", "5"),
        ("2", "2025-01-01", "£5.00"),
        ("3", "1/1/2025", "6"),
    ]
    history.add(copies(spark, *valuations[:1]))
    assert history.add(copies(spark, *valuations[:2]))["rows"] == 0

    fail_once(
        monkeypatch, Folder, "write_text", lambda folder, *_: "history/" in folder.uri
    )
    with pytest.raises(InterruptedError):
        history.add(copies(spark, valuations[2]))
    counts = history.add(copies(spark, valuations[2]))
    assert (counts["updated"], counts["inserted"]) == (1, 1)

    assert history.add(copies(spark, *valuations))["rows"] == 0
    intervals = to_sorted_tuples(history.read(), "valid_from", "valid_to", "value")
    assert intervals == [("1", "3", 5), ("3", None, 6)]


@pytest.mark.parametrize("stopped_in", ["/valuation_copies/", "/valuation_history/"])
def test_interrupted_history_update_loses_no_data(
    spark, lake, platforms, monkeypatch, stopped_in
):
    history = ValuationHistory(lake, platforms)
    valuations_df = copies(
        spark, *[(stamp, "1/1/2025", value) for stamp, value in zip("1234", "5565")]
    )
    # The first failed batch is followed by a superset of it. The second is followed by a different batch, then retried.
    for failed_stamp, added_stamps in (("1", "12"), ("3", "4"), ("", "3")):
        if failed_stamp:
            fail_once(
                monkeypatch,
                Folder,
                "write_text",
                lambda folder, *_: stopped_in in folder.uri,
            )
            with pytest.raises(InterruptedError):
                history.add(
                    valuations_df.where(valuations_df.version_stamp == failed_stamp)
                )
        history.add(
            valuations_df.where(valuations_df.version_stamp.isin(*added_stamps))
        )
    intervals = to_sorted_tuples(history.read(), "valid_from", "valid_to", "value")
    assert intervals == [("1", "3", 5), ("3", "4", 6), ("4", None, 5)]
