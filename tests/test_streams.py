"""Tests for streaming queries under mid-batch failures, restarts and late-arriving data."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.plans.merges import run_daily_balances_upsert
from tallyhouse.sources import statement_files, tables
from tallyhouse.sources.storage import Folder
from tallyhouse.streaming import views
from tallyhouse.streaming.files import StatementInbox
from tallyhouse.streaming.ledger import StreamingLedger
from tallyhouse.streaming.runner import read_parquet_stream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    fail_once,
    get_physical_plan,
    settings,
    to_sorted_tuples,
    watching_writes,
)

REFERENCE_QUERY_BY_VIEW = {
    views.DailyBalances: "daily_balances",
    views.CurrentBalances: "current_balances",
    views.OverdraftAlerts: "overdraft_alerts",
    views.CardBursts: "card_bursts",
    views.TransferConfirmations: "transfer_confirmations",
    views.FlowWindows: "flow_windows",
}


def interrupt_and_resume(monkeypatch, start_query, while_publishing: str) -> None:
    fail_once(
        monkeypatch,
        Folder,
        "write_text",
        lambda folder, *_: while_publishing in folder.uri,
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_ledger_views_recover_from_failure_between_table_commits(
    spark, lake, awkward_dir, monkeypatch
):
    lines_df = spark.read.parquet(f"{awkward_dir}/statement_lines.parquet")
    inbox_dir = lake.path("inbox")
    ledger = StreamingLedger(lake, views.ALL_VIEWS)

    def start_query():
        return ledger.follow(
            read_parquet_stream(spark, inbox_dir, tables.STATEMENT_LINES_SCHEMA, 100)
        )

    # The lowest IDs arrive last, so they replace stored duplicates; some lines are also delivered twice.
    lines_df.where(F.col("line_id") >= 700).write.parquet(f"{inbox_dir}/first")
    start_query().awaitTermination()
    lines_df.where(F.col("line_id") < 800).write.parquet(f"{inbox_dir}/second")
    interrupt_and_resume(monkeypatch, start_query, while_publishing="/flow_windows/")

    assert_same_rows(ledger.read(), run_reference_sql("statement_cleanse", awkward_dir))
    for view_cls, view in ledger.views.items():
        assert_same_rows(
            view.read(),
            run_reference_sql(REFERENCE_QUERY_BY_VIEW[view_cls], awkward_dir),
        )
    malformed = [
        row for row in run_reference_sql("typed_lines", awkward_dir) if row["malformed"]
    ]
    assert set(to_sorted_tuples(ledger.quarantined(), "line_id")) == {
        (row["line_id"],) for row in malformed
    }


def test_small_late_batch_updates_all_views(spark, lake, awkward_dir, monkeypatch):
    # With this limit, the first batch is too large to broadcast but the second is not.
    monkeypatch.setattr("tallyhouse.streaming.ledger.MAX_BROADCAST_KEYS", 500)
    lines_df = spark.read.parquet(f"{awkward_dir}/statement_lines.parquet")
    ledger = StreamingLedger(lake, views.ALL_VIEWS)
    is_late = (F.col("line_id") < 300) & F.coalesce("date_time", F.lit("")).startswith(
        "27-10-2024"
    )
    ledger.apply(0, lines_df.where(~is_late))
    counts = ledger.apply(1, lines_df.where(is_late))
    assert 0 < counts["daily_balances"]["rows"] <= 10
    for view_cls, view in ledger.views.items():
        assert_same_rows(
            view.read(),
            run_reference_sql(REFERENCE_QUERY_BY_VIEW[view_cls], awkward_dir),
        )


@pytest.fixture
def plans_at_scale(spark, monkeypatch):
    """Capture the physical plan of every write, with thresholds lowered to simulate large inputs."""
    monkeypatch.setattr("tallyhouse.streaming.ledger.MAX_BROADCAST_KEYS", 100)
    monkeypatch.setattr("tallyhouse.sources.keyed_table.MIN_SIFTED_ROWS", 0)
    plans = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with watching_writes(lambda df: plans.append(get_physical_plan(df))):
            yield plans


def check_view_with_late_duplicates(lake, data_dir: str, view_cls) -> None:
    """Apply three batches whose late duplicates replace stored rows, then check the view against reference SQL."""
    lines_df = lake.spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    ledger = StreamingLedger(lake, [view_cls])
    line_id = F.col("line_id")
    for step, batch_filter in enumerate(
        [line_id >= 700, line_id.between(300, 800), line_id < 300]
    ):
        ledger.apply(step, lines_df.where(batch_filter))
    assert_same_rows(
        ledger.views[view_cls].read(),
        run_reference_sql(REFERENCE_QUERY_BY_VIEW[view_cls], data_dir),
    )


def get_shuffle_join_types(plans: list[str]) -> set[str]:
    """Return the join types of all sort-merge and shuffled hash joins in the plans."""
    return set(
        re.findall(r"(?:SortMerge|ShuffledHash)Join .*\], (\w+)", "".join(plans))
    )


def test_large_batches_find_affected_days_without_shuffling_stored_rows(
    lake, awkward_dir, plans_at_scale
):
    check_view_with_late_duplicates(lake, awkward_dir, views.DailyBalances)
    assert get_shuffle_join_types(plans_at_scale) == {"LeftOuter"}
    assert not re.search(r"SortMergeJoin .*description", "".join(plans_at_scale))


def test_large_batches_find_overdrafts_without_shuffling_stored_rows(
    lake, awkward_dir, plans_at_scale
):
    check_view_with_late_duplicates(lake, awkward_dir, views.OverdraftAlerts)
    assert get_shuffle_join_types(plans_at_scale) == {"FullOuter"}


def test_large_upsert_flags_affected_days_without_shuffle_join(
    spark, awkward_dir, plans_at_scale
):
    balances_df = run_daily_balances_upsert(spark, awkward_dir)
    assert get_shuffle_join_types(plans_at_scale) == {"LeftOuter"}
    assert get_shuffle_join_types([get_physical_plan(balances_df)]) == set()
    assert_same_rows(balances_df, brute_force.expected_upserted_balances(awkward_dir))


@pytest.mark.parametrize(
    "limit, joins", [(100, {"LeftOuter"}), (0, {"LeftOuter", "LeftSemi"})]
)
def test_current_balances_prefilter_stored_rows_for_any_account_count(
    lake, awkward_dir, plans_at_scale, monkeypatch, limit, joins
):
    monkeypatch.setattr("tallyhouse.streaming.ledger.MAX_BROADCAST_KEYS", limit)
    check_view_with_late_duplicates(lake, awkward_dir, views.CurrentBalances)
    assert get_shuffle_join_types(plans_at_scale) == joins
    assert all(
        "bit_or" in plan
        for plan in plans_at_scale
        if "LeftSemi" in get_shuffle_join_types([plan])
    )


def test_rejects_view_that_missed_earlier_batches(spark, lake, small_dir):
    lines_df = spark.read.parquet(f"{small_dir}/statement_lines.parquet")
    StreamingLedger(lake).apply(0, lines_df)
    with pytest.raises(ValueError, match="missed earlier batches"):
        StreamingLedger(lake, [views.DailyBalances]).apply(1, lines_df)


def test_each_file_is_ingested_exactly_once(spark, lake, awkward_dir, monkeypatch):
    inbox = StatementInbox(lake)
    uploads_df = spark.read.parquet(f"{awkward_dir}/statement_files.parquet")
    statement_files.land(uploads_df.where(F.col("file_id") >= 20), inbox.folder)
    inbox.follow().awaitTermination()
    statement_files.land(uploads_df, inbox.folder)
    interrupt_and_resume(monkeypatch, inbox.follow, while_publishing="/loaded/")

    expected_outcomes = brute_force.expected_file_outcomes(awkward_dir)
    assert_same_rows(inbox.outcomes().drop("file_name", "reason"), expected_outcomes)
    assert inbox.refused().count() == sum(
        row["status"] != "loaded" for row in expected_outcomes
    )
    loaded_df = inbox.records()
    accepted_lines = brute_force.get_accepted_lines(awkward_dir)
    assert_same_rows(
        loaded_df,
        [brute_force.select_columns(row, *loaded_df.columns) for row in accepted_lines],
    )
