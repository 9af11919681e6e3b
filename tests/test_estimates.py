"""Tests that validate sketches against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES
from tallyhouse.ledger.balances import aggregate_monthly_balances
from tallyhouse.models import forecasts, spending
from tallyhouse.models.spending import predict_categories
from tallyhouse.sources.scratch import materialize
from tests import inputs
from tests.brute_force import group_rows
from tests.support import run_reference_sql, read_input, records, to_sorted_tuples


@pytest.fixture(scope="module")
def transactions(spark, medium_dir):
    return materialize(inputs.load_transactions(spark, medium_dir)).rows


@pytest.fixture(scope="module")
def daily(spark, medium_dir):
    return materialize(inputs.load_daily_balances(spark, medium_dir)).rows


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(records(df))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_approx_spend_quantiles_are_within_rank_tolerance(spark, medium_dir):
    payments = [
        {
            "currency": (
                row["currency"].upper() if row["currency"] is not None else "unknown"
            )
        }
        | {"month": month, "spend": float(row["spend"])}
        for row in run_reference_sql("card_payments", medium_dir)
        if row["datetime"]
        for month in (f"{row['datetime']:%Y-%m}", "(all)")
    ]
    groups = group_rows(payments, "currency", "month")
    estimates = records(QUERIES["approx_spend_quantiles"](spark, medium_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        spends = sorted(
            payment["spend"] for payment in groups[row["currency"], row["month"]]
        )
        assert row["payment_count"] == len(spends)
        tolerance = 0.005 * len(spends) + 1
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(spends, row[column]) + 1
            max_rank = bisect_right(spends, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(spends)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_active_accounts_are_close_to_exact_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [
        row for row in run_reference_sql("transactions", data_dir) if row["datetime"]
    ]
    estimates = records(QUERIES["approx_active_accounts"](spark, data_dir))
    assert {row["date"] for row in estimates} == {
        row["datetime"].date() for row in rows
    }
    for estimate in estimates:
        window_start = estimate["date"] - timedelta(days=29)
        window_rows = [
            row
            for row in rows
            if window_start <= row["datetime"].date() <= estimate["date"]
        ]
        assert estimate["transactions_30d"] == len(window_rows)
        for metric, column in (
            ("accounts_30d", "account_id"),
            ("merchants_30d", "merchant"),
        ):
            exact_count = len({row[column] for row in window_rows} - {None})
            assert abs(estimate[metric] - exact_count) <= max(2, 0.05 * exact_count)


def test_category_model_generalises_without_test_label_leakage(
    spark, medium_dir, transactions
):
    labels_df = spark.read.parquet(f"{medium_dir}/spend_labels.parquet")
    predictions_df = predict_categories(transactions, labels_df)
    held_out = to_pandas(predictions_df.where(F.col("role") == "test"))
    assert (held_out.tag == held_out.predicted_category).mean() > 0.85

    train_labels_df = labels_df.join(
        predictions_df.where(F.col("role") == "train"), "line_id", "semi"
    )
    rerun_df = predict_categories(transactions.repartition(3), train_labels_df)
    columns = ("line_id", "predicted_category")
    assert to_sorted_tuples(rerun_df, *columns) == to_sorted_tuples(
        predictions_df, *columns
    )


def test_category_model_uses_latest_tag_per_line(spark, awkward_dir):
    labels_by_line = group_rows(read_input(awkward_dir, "spend_labels"), "line_id")
    predictions = records(QUERIES["spend_category_model"](spark, awkward_dir))
    assert len(predictions) == len(run_reference_sql("card_payments", awkward_dir))
    for row in predictions:
        _, latest_labels = max(
            group_rows(labels_by_line[row["line_id"],], "tagged_at").items(),
            default=(None, []),
        )
        tags = {label["spend_category"] for label in latest_labels} - {None}
        assert row["tag"] == min(tags, default=None)
        assert row["predicted_category"] in ("food", "fuel", "Zoo")


def test_single_class_labels_give_constant_prediction(spark, medium_dir, transactions):
    labels_df = spark.read.parquet(f"{medium_dir}/spend_labels.parquet")
    labels_df = labels_df.withColumn("spend_category", F.lit("x"))
    categories_df = (
        predict_categories(transactions, labels_df)
        .select("predicted_category")
        .distinct()
    )
    assert to_sorted_tuples(categories_df) == [("x",)]


def test_forecasts_beat_naive_baseline_without_lookahead(daily):
    monthly_df = aggregate_monthly_balances(daily)
    backtest = forecasts.forecast_withdrawals(monthly_df)
    forecast_df = backtest.rows
    log_values = np.log1p(
        to_pandas(forecast_df)[["withdrawals", "next_withdrawals", "forecast"]].dropna()
    )
    mae = log_values.sub(log_values.next_withdrawals, axis=0).abs().mean()
    assert mae.forecast < 0.8 * mae.withdrawals
    assert backtest.error == pytest.approx(mae.forecast)
    assert backtest.baseline_error == pytest.approx(mae.withdrawals)

    within_cutoff = F.col("month") <= "2025-02"
    columns = ("account_id", "month", "forecast")
    point_in_time_df = forecasts.forecast_withdrawals(
        monthly_df.where(within_cutoff)
    ).rows
    assert to_sorted_tuples(point_in_time_df, *columns) == to_sorted_tuples(
        forecast_df.where(within_cutoff), *columns
    )


def test_overdraft_risk_has_high_holdout_auc_without_lookahead(daily):
    risk_df = forecasts.predict_risk(daily)
    held_out = to_pandas(risk_df.where(F.col("role") == "test"))
    assert held_out.risk.between(0, 1).all()
    assert roc_auc(held_out.risk, held_out.overdrawn_next) > 0.85

    point_in_time_df = forecasts.predict_risk(daily.where(F.col("date") < "2025-01-01"))
    columns = ("account_id", "month", "risk")
    assert to_sorted_tuples(point_in_time_df, *columns) == to_sorted_tuples(
        risk_df.where(F.col("month") <= "2024-12"), *columns
    )


def test_overdraft_risk_without_any_overdraft_is_a_small_constant(daily):
    no_overdraft_df = daily.withColumn("closing_balance", F.abs("closing_balance"))
    risk_df = forecasts.predict_risk(no_overdraft_df)
    [(risk,)] = to_sorted_tuples(risk_df.select("risk").distinct())
    assert 0 < risk < 0.01


def test_segments_are_compact_and_deterministic(transactions):
    segments_df = spending.segment_accounts(transactions)
    accounts = to_pandas(segments_df)
    shares = accounts[spending.SHARE_COLUMNS]
    centroids = shares.groupby(accounts.segment).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    assert to_sorted_tuples(
        spending.segment_accounts(transactions.repartition(5))
    ) == to_sorted_tuples(segments_df)


@pytest.mark.parametrize("count", [1, 2])
def test_fewer_accounts_than_segments(transactions, count):
    few_accounts_df = transactions.withColumn("account_id", F.col("account_id") % count)
    assert to_sorted_tuples(spending.segment_accounts(few_accounts_df), "segment") == [
        (segment,) for segment in range(count)
    ]


@pytest.mark.parametrize("reason", spending.ANOMALY_COMPONENTS)
def test_injected_anomalies_score_high(transactions, reason):
    # Inject synthetic anomalies into a few otherwise normal card payments.
    is_injected = (F.col("line_id") % 199 == 0) & (F.col("transaction_type") == "card")
    column, anomalous_value = {
        "amount": ("amount", F.col("amount") * 300),
        "time": ("datetime", F.expr("TIMESTAMP_NTZ '2025-01-01 03:30:00'")),
        "counterparty": ("counterparty", F.concat(F.lit("Unheard-of "), "line_id")),
    }[reason]
    modified_df = transactions.withColumn(
        column, F.when(is_injected, anomalous_value).otherwise(F.col(column))
    )
    labels_df = transactions.select("line_id", is_injected.alias("planted"))
    scores = to_pandas(
        spending.score_transactions(modified_df).join(labels_df, "line_id")
    )
    assert len(scores) == transactions.count() and np.isfinite(scores.score).all()
    assert roc_auc(scores[f"{reason}_surprise"], scores.planted) > 0.85
    assert roc_auc(scores.score, scores.planted) > 0.7


def test_disputed_payments_have_higher_anomaly_scores(spark, medium_dir, transactions):
    reviews_df = spark.read.parquet(f"{medium_dir}/line_reviews.parquet").dropna()
    scores = to_pandas(
        spending.score_transactions(transactions).join(reviews_df, "line_id")
    )
    assert roc_auc(scores.amount_surprise, scores.verdict == "wrong_amount") > 0.7
    assert roc_auc(scores.score, scores.verdict != "genuine") > 0.6
