"""Invariants that daily balances and pension performance must satisfy for any input."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.ledger.balances import daily_balances
from tallyhouse.ledger.transactions import cleanse, filter_dated
from tallyhouse.pensions.cleansing import POT_KEY
from tallyhouse.pensions.performance import performance
from tests import inputs
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/statement_lines.parquet")


@pytest.fixture(scope="module")
def pension_rows(spark, awkward_dir):
    return inputs.load_pension_rows(spark, awkward_dir)


def test_daily_balances_are_invariant_to_duplicates_and_row_order(lines):
    duplicates_df = lines.withColumns(
        {"line_id": lines.line_id + 10**6, "running_balance": F.lit("0")}
    )
    shuffled_df = duplicates_df.union(lines).repartition(5, "statement_id")
    assert to_sorted_tuples(daily_balances(cleanse(shuffled_df))) == to_sorted_tuples(
        daily_balances(cleanse(lines))
    )


def test_daily_counts_sum_to_dated_transaction_count(lines):
    transactions = cleanse(lines)
    total = daily_balances(transactions).agg(F.sum("transaction_count")).first()[0]
    assert total == filter_dated(transactions).count()


def test_pot_performance_is_independent_of_other_holders(pension_rows):
    single_holder_df = performance(
        pension_rows.where(F.col("holder_id") == 2).repartition(3)
    )
    assert to_sorted_tuples(single_holder_df) == [
        row for row in to_sorted_tuples(performance(pension_rows)) if row[0] == 2
    ]


def test_final_cash_invested_equals_sum_of_dated_cashflows(pension_rows):
    final_df = (
        performance(pension_rows)
        .groupBy(*POT_KEY)
        .agg(F.max_by("cash_invested", "timestamp"))
    )
    cashflows = pension_rows.where(
        (F.col("side") == "cashflow") & F.isnotnull("timestamp")
    )
    totals_df = cashflows.groupBy(*POT_KEY).agg(F.bround(F.sum("value"), 2))
    assert set() < set(to_sorted_tuples(final_df)) <= set(to_sorted_tuples(totals_df))
