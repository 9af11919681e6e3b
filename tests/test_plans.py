"""Tests for the physical plans of the highest-volume queries."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES
from tallyhouse.pensions.performance import performance
from tallyhouse.sources.scratch import materialize
from tests import inputs
from tests.support import get_physical_plan, watching_writes


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_daily_balances_prune_columns_and_preaggregate_before_both_shuffles(
    spark, small_dir
):
    plan = get_physical_plan(inputs.load_daily_balances(spark, small_dir))
    assert count_shuffles(plan) == 2
    assert "row_number(), 1, Partial" in plan and "partial_min_by" in plan
    assert plan.count("as timestamp_ntz") == 1
    for unused_column in ("memo", "counterparty", "currency", "txn_ref"):
        assert unused_column not in plan


def test_transfer_filter_is_pushed_below_shuffle(spark, small_dir):
    is_transfer = F.col("transaction_type") == "transfer_in"
    transfers_df = inputs.load_transactions(spark, small_dir).where(is_transfer)
    _, pre_shuffle_plan = get_physical_plan(transfers_df).split("Exchange ")
    assert re.search(r"Filter \(transaction_type#\d+ = transfer_in\)", pre_shuffle_plan)


def test_performance_uses_one_aggregation_shuffle_and_one_window_shuffle(
    spark, small_dir
):
    cleansed_df = materialize(inputs.load_pension_rows(spark, small_dir)).rows
    written_dfs = []
    with watching_writes(written_dfs.append):
        plan = get_physical_plan(performance(cleansed_df))
    assert [count_shuffles(get_physical_plan(df)) for df in written_dfs] == [1]
    assert (count_shuffles(plan), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "name, parser, writes",
    [
        ("statement_cleanse", "date_time#", 1),
        ("daily_balances", "date_time#", 2),
        ("transactions_csv_export", "date_time#", 2),
        ("performance_series", "trim(time_text#", 6),
        ("pension_refresh", "trim(time_text#", 12),
    ],
)
def test_job_parses_input_once_with_expected_write_count(
    spark, small_dir, name, parser, writes
):
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        QUERIES[name](spark, small_dir)
    assert (sum(parser in plan for plan in plans), len(plans)) == (1, writes)


@pytest.mark.parametrize("name", ["statement_parse_errors", "statement_header_check"])
def test_row_level_checks_do_not_shuffle(spark, small_dir, name):
    assert count_shuffles(get_physical_plan(QUERIES[name](spark, small_dir))) == 0
