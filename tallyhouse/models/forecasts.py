"""Forecasting models for withdrawals, balances, overdraft risk and pension values."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.money import zero_if_null, ratio
from tallyhouse.ledger.audits import negative_day_count_expr
from tallyhouse.ledger.balances import (
    account_month_window,
    daily_balances,
    next_month_value,
    aggregate_monthly_balances,
)
from tallyhouse.ledger.transactions import cleanse
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import POT_KEY
from tallyhouse.pensions.returns import period_returns
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Predictions with the model and no-change baseline errors, which are None without actuals."""

    rows: DataFrame
    error: float | None
    baseline_error: float | None


# ---------------------------------------------------------------------------------------------
# Withdrawal forecasts and balance trends per account
# ---------------------------------------------------------------------------------------------

LOOKBACK_MONTHS = 12

# Candidate weights for the latest month, relative to the account's rolling median.
RECENCY_WEIGHTS = [0.0, 0.15, 0.3, 0.5, 0.75, 1.0]


def forecast_withdrawals(
    monthly_df: DataFrame, first_month: str = "2024-12"
) -> Backtest:
    """Forecast each account's next-month withdrawals for every month from ``first_month`` on.

    The forecast is a log-scale weighted average of the latest month and the account's rolling
    median. Each month uses the weight with the lowest cumulative error over prior months, across
    all accounts. The mean error is reported alongside a baseline that repeats the latest month.
    """
    log_withdrawals = F.log1p("withdrawals")
    lookback_window = account_month_window().rowsBetween(
        1 - LOOKBACK_MONTHS, Window.currentRow
    )
    rolling_median = F.percentile(
        F.when(log_withdrawals > 0, log_withdrawals), 0.5
    ).over(lookback_window)
    history_df = materialize(
        monthly_df.select(
            "account_id",
            "month",
            "withdrawals",
            next_month_value(F.col("withdrawals")).alias("next_withdrawals"),
            zero_if_null(rolling_median).alias("usual"),
        )
    ).rows

    weight = F.col("weight")
    log_forecast = weight * log_withdrawals + (1 - weight) * F.col("usual")
    prior_months_window = (
        Window.partitionBy(weight)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best_weights_df = (
        history_df.withColumn("weight", F.explode(F.lit(RECENCY_WEIGHTS)))
        .groupBy("month", weight)
        .agg(
            F.sum(_absolute_log_error(log_forecast).cast("decimal(18,9)")).alias(
                "error"
            )
        )
        .withColumn(
            "past_error", zero_if_null(F.sum("error").over(prior_months_window))
        )
        .groupBy("month")
        .agg(F.min_by(weight, F.struct("past_error", weight)).alias("weight"))
    )
    forecasts = materialize(
        history_df.where(F.col("month") >= first_month)
        .join(best_weights_df, "month", "left")
        .select(*history_df.columns, F.expm1(log_forecast).alias("forecast"))
        .drop("usual"),
        model=F.avg(_absolute_log_error(F.log1p("forecast"))),
        repeating=F.avg(_absolute_log_error(log_withdrawals)),
    )
    errors = forecasts.metrics["model"], forecasts.metrics["repeating"]
    log.info(
        "the mean log error is %s, against %s by repeating the last month", *errors
    )
    return Backtest(forecasts.rows, *errors)


def _absolute_log_error(log_forecast: Column) -> Column:
    return F.abs(log_forecast - F.log1p("next_withdrawals"))


def fit_balance_trends(daily_df: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Fit a least-squares line to each account's closing balances and project it ``days_ahead``."""
    balance = F.col("closing_balance").cast("double")
    day = F.unix_date("date")
    slope = F.regr_slope(balance, day)
    projected_balance = F.avg(balance) + slope * (F.max(day) + days_ahead - F.avg(day))
    return (
        daily_df.where(F.isnotnull("closing_balance"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("day_count"),
            F.max("date").alias("last_date"),
            slope.alias("slope_per_day"),
            projected_balance.alias("projected_balance"),
        )
        .where(F.col("day_count") >= 2)
    )


# ---------------------------------------------------------------------------------------------
# Overdraft risk: probability that an account in credit has a negative daily close next month
# ---------------------------------------------------------------------------------------------

_RECENT_MONTHS = 3
_REGULARIZATION = 0.02

# Round fitted coefficients so that results do not depend on the order of distributed summation.
_WEIGHT_DECIMALS = 4


def predict_risk(daily_df: DataFrame, test_from: str = "2024-12") -> DataFrame:
    """Predict next-month overdraft ``risk`` for each account and month that closed in credit.

    A logistic regression is trained on the labeled months before ``test_from`` (``role`` train).
    Features use only the current and earlier months. If the training set lacks either class, every
    row gets the Laplace-smoothed training overdraft rate.
    """
    features = _build_features()
    label = F.col("overdrawn_next")
    is_train = F.col("role") == "train"
    role = F.when(label.isNull(), "open").when(F.col("month") < test_from, "train")
    account_months = materialize(
        _aggregate_account_months(daily_df)
        .withColumns(
            {"overdrawn_next": next_month_value(F.col("negative_days") > 0), **features}
        )
        .where(F.col("closing") >= 0)
        .select(
            "account_id",
            "month",
            label,
            role.otherwise("test").alias("role"),
            *features,
        ),
        train=F.count_if(is_train),
        overdrawn=F.count_if(is_train & label),
    )
    train_count = account_months.metrics["train"]
    overdrawn_count = account_months.metrics["overdrawn"]
    if 0 < overdrawn_count < train_count:
        risk = _fit_logistic_regression(
            account_months.rows.where(is_train), list(features)
        )
    else:
        risk = F.lit((overdrawn_count + 1) / (train_count + 2))
    return account_months.rows.select(
        "account_id", "month", label, "role", risk.alias("risk")
    )


def _aggregate_account_months(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy("account_id", format_month("date").alias("month")).agg(
        F.max_by("closing_balance", "date").alias("closing"),
        F.min("closing_balance").alias("lowest"),
        F.max("closing_balance").alias("highest"),
        negative_day_count_expr().alias("negative_days"),
        F.sum("withdrawals").alias("withdrawals"),
        F.sum("deposits").alias("deposits"),
    )


def _build_features() -> dict[str, Column]:
    """Build the features, mostly asinh-scaled ratios of balance to average monthly spending."""
    cumulative_window = account_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    recent_window = account_month_window().rowsBetween(
        1 - _RECENT_MONTHS, Window.currentRow
    )
    avg_spending = F.avg("withdrawals").over(cumulative_window).cast("double") + 1
    avg_balance_range = (
        F.avg(F.col("highest") - F.col("lowest")).over(recent_window).cast("double") + 1
    )
    avg_net_flow = F.avg(F.col("deposits") - F.col("withdrawals")).over(recent_window)
    was_overdrawn = (F.col("negative_days") > 0).cast("double")
    features = {
        "cushion": F.asinh(F.col("closing") / avg_spending),
        "lowest_cushion": F.asinh(F.col("lowest") / avg_spending),
        "recent_lowest_cushion": F.asinh(
            F.min("lowest").over(recent_window) / avg_spending
        ),
        "swings_covered": F.asinh(F.col("closing") / avg_balance_range),
        "saving_rate": F.asinh(avg_net_flow / avg_spending),
        "overdrawn_now": was_overdrawn,
        "overdrawn_share": F.avg(was_overdrawn).over(cumulative_window),
    }
    return {name: zero_if_null(feature) for name, feature in features.items()}


def _fit_logistic_regression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df.withColumn("label", F.col("overdrawn_next").cast("double")))
    model = LogisticRegression(regParam=_REGULARIZATION, maxIter=30).fit(assembled_df)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)), intercept
    )
    return 1 / (1 + F.exp(-log_odds))


# ---------------------------------------------------------------------------------------------
# Pension nowcast: estimate a pot's current value from the returns of pots on the same platform
# ---------------------------------------------------------------------------------------------

# Periods whose absolute log return exceeds this value * sqrt(days) are treated as data entry errors.
MAX_DAILY_MOVE = 0.05

# Sum weights and rates as decimals so that they cancel exactly and results are deterministic.
_DECIMAL_TYPE = "decimal(28,18)"


def nowcast(periods_df: DataFrame) -> Backtest:
    """Estimate each pot's latest valuation, holding out the latest valuation of every pot.

    The previous valuation is grown by a platform index built from all earlier periods, and the
    cashflows since then receive half of that log growth. The median error is reported alongside a
    baseline that carries the previous valuation forward.
    """
    periods_df = materialize(periods_df).rows
    last_end_df = periods_df.groupBy(*POT_KEY).agg(F.max("end_at").alias("last_end"))
    is_last = F.col("end_at") == F.col("last_end")
    # A null-safe join key forces a reshuffle of the aggregate, so Spark can split skewed partitions.
    join_condition = [
        F.col(f"period.{key}").eqNullSafe(F.col(f"pot.{key}")) for key in POT_KEY
    ]
    flagged_df = (
        periods_df.alias("period")
        .join(last_end_df.alias("pot"), join_condition, "left")
        .select("period.*", "last_end", is_last.alias("hidden"))
    )
    index_df = materialize(_build_platform_index(flagged_df)).rows

    holdout_df = flagged_df.where(F.col("hidden"))
    for boundary in ("start", "end"):
        holdout_df = holdout_df.withColumn("day", F.to_date(f"{boundary}_at"))
        levels_df = index_df.toDF("platform", "day", f"{boundary}_level")
        holdout_df = holdout_df.join(levels_df, ["platform", "day"], "left")
    growth = F.exp(F.col("end_level") - F.col("start_level"))
    estimate = F.col("start_value") * growth + F.col("net_flow") * F.sqrt(growth)
    estimates = materialize(
        holdout_df.select(
            *POT_KEY,
            F.col("end_at").alias("valued_at"),
            F.col("start_value").alias("previous_value"),
            F.col("end_value").alias("actual_value"),
            estimate.alias("estimated_value"),
        ),
        model=_median_error("estimated_value"),
        holding=_median_error("previous_value"),
    )
    errors = estimates.metrics["model"], estimates.metrics["holding"]
    log.info(
        "the median error is %s, against %s by holding the last valuation", *errors
    )
    return Backtest(estimates.rows, *errors)


def _median_error(estimate_col: str) -> Column:
    actual = F.col("actual_value")
    relative_error = ratio(F.abs(actual - F.col(estimate_col)), actual)
    return F.percentile_approx(F.when(actual > 0, relative_error), 0.5)


def _build_platform_index(periods_df: DataFrame) -> DataFrame:
    """Compute each platform's cumulative log return on every day that a period starts or ends.

    The daily rate is the weighted mean rate of the training periods that span the day, with shorter
    periods weighted higher. Running sums add each period's weight on its start date and subtract it
    on its end date.
    """
    days = F.datediff("end_at", "start_at")
    log_return = F.log1p("period_return")
    is_train = (
        ~F.col("hidden")
        & (days > 0)
        & (F.abs(log_return) <= MAX_DAILY_MOVE * F.sqrt(days))
    )
    boundaries = F.stack(
        F.lit(2), F.to_date("start_at"), F.lit(1), F.to_date("end_at"), F.lit(-1)
    )
    signed_weight = F.when(is_train, F.col("sign") * F.pow(days, -1.5))
    platform_window = Window.partitionBy("platform").orderBy("day")
    rate = ratio(
        F.sum("weighted_rate").over(platform_window),
        F.sum("weight").over(platform_window),
    )
    prior_days_window = platform_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        periods_df.select("*", boundaries.alias("day", "sign"))
        .groupBy("platform", "day")
        .agg(
            F.sum(signed_weight.cast(_DECIMAL_TYPE)).alias("weight"),
            F.sum(ratio(signed_weight * log_return, days).cast(_DECIMAL_TYPE)).alias(
                "weighted_rate"
            ),
        )
        .withColumn(
            "step", rate * F.datediff(F.lead("day").over(platform_window), "day")
        )
        .select(
            "platform",
            "day",
            zero_if_null(F.sum("step").over(prior_days_window)).alias("level"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_withdrawals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's next-month withdrawal forecast alongside the actual value."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily_df = daily_balances(cleanse(lines_df))
    monthly_df = aggregate_monthly_balances(daily_df)
    report_df = forecast_withdrawals(monthly_df).rows
    money_cols = ("withdrawals", "next_withdrawals")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_cols}
    )


def run_balance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each account's closing balance and project it 30 days ahead."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily_df = daily_balances(cleanse(lines_df))
    return fit_balance_trends(daily_df)


def run_overdraft_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an account in credit at month end is overdrawn next month."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily_df = daily_balances(cleanse(lines_df))
    return predict_risk(daily_df)


def run_pension_value_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pot's latest value, with the actual valuation held out."""
    snapshots_df = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows_df = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_platforms = cleansing.get_pension_platforms(platforms_df)
    cleansed = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots_df, cashflows_df),
        allowed_platforms,
    )
    periods_df = period_returns(cleansed)
    report_df = nowcast(periods_df).rows
    money_cols = ("previous_value", "actual_value")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_cols}
    )
