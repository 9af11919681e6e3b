"""Daily balances and the tables derived from them.

``daily_balances`` uses partial aggregation to reduce each account to one row per day, regardless of
transaction volume. Downstream functions can therefore use plain windows partitioned by account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_range, format_month, weekday_name
from tallyhouse.functions.money import money_label, classify_sign, sum_where, to_pence
from tallyhouse.functions.text import normalize_currency_code
from tallyhouse.ledger.transactions import LINE_ORDER, cleanse, filter_dated, is_type
from tallyhouse.operators.columns import require_columns
from tallyhouse.operators.ordered import (
    OrderedRows,
    next_non_null,
    previous_non_null,
    running_sum,
)

DAILY_SCHEMA = (
    "account_id bigint, date date, opening_balance decimal(28,2), closing_balance decimal(28,2), "
    "net_change decimal(28,2), transaction_count bigint, deposits decimal(28,2), "
    "withdrawals decimal(28,2), fees decimal(28,2)"
)
FLOW_COLUMNS = ("deposits", "withdrawals", "fees")
DAILY_MONEY_COLUMNS = (
    "opening_balance",
    "closing_balance",
    "net_change",
    *FLOW_COLUMNS,
)


def account_date_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by date."""
    return Window.partitionBy("account_id").orderBy("date")


def account_month_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by month."""
    return Window.partitionBy("account_id").orderBy("month")


def next_month_value(value: Column) -> Column:
    """Return ``value`` for the account's next calendar month, or null if that month has no row."""
    next_month = format_month(F.add_months(F.col("month").cast("date"), 1))
    return F.when(
        F.lead("month").over(account_month_window()) == next_month,
        F.lead(value).over(account_month_window()),
    )


def daily_balances(
    transactions: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    keys: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Aggregate transactions into balances, counts and flows per account and active day.

    Balances are derived from the bank's running balance on the day's first and last transactions,
    and are null if a required value is missing. Refunds offset withdrawals. Currency is ignored
    unless it is included in ``keys``.
    """
    required_columns = (
        *keys,
        *order,
        "datetime",
        "amount",
        "running_balance",
        "transaction_type",
    )
    amount = F.col("amount")
    balance = F.col("running_balance")
    sort_key = F.struct("datetime", *order)
    daily_totals = (
        filter_dated(
            require_columns(transactions, required_columns, "cleansed transactions")
        )
        .groupBy(*keys, F.to_date("datetime").alias("date"))
        .agg(
            F.min_by(balance - amount, sort_key).alias("opening"),
            F.max_by(balance, sort_key).alias("closing"),
            F.count("*").alias("transaction_count"),
            sum_where(is_type("transfer_in"), amount).alias("deposits"),
            F.abs(sum_where(is_type("transfer_out", "card"), amount)).alias(
                "withdrawals"
            ),
            F.abs(sum_where(is_type("fee"), amount)).alias("fees"),
        )
    )
    opening = F.col("opening")
    closing = F.col("closing")
    return daily_totals.select(
        *keys,
        "date",
        to_pence(opening).alias("opening_balance"),
        to_pence(closing).alias("closing_balance"),
        to_pence(closing - opening).alias("net_change"),
        "transaction_count",
        *[to_pence(F.col(flow)).alias(flow) for flow in FLOW_COLUMNS],
    )


def get_daily_key_columns(daily: DataFrame) -> list[str]:
    """Return the key columns of a daily series: ``account_id``, plus ``currency`` if present."""
    return ["account_id", *{"currency"}.intersection(daily.columns)]


def impute_balances_and_amounts(transactions: DataFrame) -> DataFrame:
    """Impute the null balances and amounts of dated transactions from neighbouring rows.

    A balance is derived from the nearest preceding non-null balance, or else the nearest following
    one, provided no amount in between is null. An amount is then derived as the difference from the
    previous balance. Existing values are never overwritten, and ``amount_source`` and
    ``balance_source`` record where each value came from.
    """
    amount = F.col("amount")
    balance = F.col("running_balance")
    running_total = F.col("total")
    null_count = F.col("gaps")
    # Between null amounts, the balance has a constant offset from the running total of amounts.
    anchor = F.when(
        balance.isNotNull(),
        F.struct((balance - running_total).alias("offset"), null_count),
    )
    forward_balance, backward_balance = (
        F.when(
            F.col(anchor_name)["gaps"] == null_count,
            F.col(anchor_name)["offset"] + running_total,
        )
        for anchor_name in ("before", "after")
    )
    imputed_balance = F.coalesce(balance, forward_balance, backward_balance)
    balance_delta = imputed_balance - F.col("previous.balance")
    rows = filter_dated(transactions).select(
        "line_id", "account_id", "datetime", amount, balance
    )
    return (
        OrderedRows.of(rows, ["account_id"], ["datetime", "line_id"])
        .scan(
            total=running_sum(F.coalesce(amount, F.lit(0))),
            gaps=running_sum(amount.isNull().cast("int")),
        )
        .scan(before=previous_non_null(anchor), after=next_non_null(anchor))
        .scan(previous=previous_non_null(F.struct(imputed_balance.alias("balance"))))
        .rows.select(
            "line_id",
            "account_id",
            "datetime",
            F.coalesce(amount, balance_delta).alias("amount"),
            imputed_balance.alias("running_balance"),
            F.when(amount.isNotNull(), "stated")
            .when(balance_delta.isNotNull(), "derived")
            .otherwise("missing")
            .alias("amount_source"),
            F.when(balance.isNotNull(), "stated")
            .when(forward_balance.isNotNull(), "forward")
            .when(backward_balance.isNotNull(), "backward")
            .otherwise("missing")
            .alias("balance_source"),
        )
    )


def by_currency(
    transactions: DataFrame, order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Compute daily balances per account and currency; a missing currency becomes ``unknown``."""
    normalized = transactions.withColumn(
        "currency", normalize_currency_code(F.col("currency"))
    )
    return daily_balances(normalized, order, keys=["account_id", "currency"])


def aggregate_monthly_balances(daily: DataFrame) -> DataFrame:
    """Roll daily rows up into calendar months."""
    opening = F.min_by("opening_balance", "date")
    closing = F.max_by("closing_balance", "date")
    return daily.groupBy("account_id", format_month("date").alias("month")).agg(
        opening.alias("opening_balance"),
        closing.alias("closing_balance"),
        (closing - opening).alias("net_change"),
        F.count("*").alias("active_days"),
        *[F.sum(name).alias(name) for name in ("transaction_count", *FLOW_COLUMNS)],
    )


def _build_balance_intervals(daily: DataFrame) -> DataFrame:
    """Return each active day's last non-null balance and its inclusive end date, ``until``."""
    cumulative_window = account_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance_date = F.when(F.isnotnull("closing_balance"), F.col("date"))
    return daily.select(
        "account_id",
        "date",
        "transaction_count",
        F.last("closing_balance", ignorenulls=True)
        .over(cumulative_window)
        .alias("balance"),
        F.last(balance_date, ignorenulls=True)
        .over(cumulative_window)
        .alias("balance_date"),
        F.lead("date").over(account_date_window()).alias("next_date"),
    ).withColumn("until", F.coalesce(F.date_sub("next_date", 1), "date"))


def forward_fill_daily_balances(daily: DataFrame) -> DataFrame:
    """Forward-fill balances for every date from an account's first active day to its last."""
    calendar_days = _build_balance_intervals(daily).withColumn(
        "day", F.explode(date_range(F.col("date"), F.col("until")))
    )
    transaction_count = F.when(
        F.col("day") == F.col("date"), F.col("transaction_count")
    ).otherwise(0)
    return calendar_days.select(
        "account_id",
        F.col("day").alias("date"),
        "balance",
        "balance_date",
        transaction_count.alias("transaction_count"),
    )


def find_overdraft_periods(daily: DataFrame) -> DataFrame:
    """Return each period of consecutive calendar days on which an account was overdrawn."""
    balance = F.col("balance")
    return (
        _build_balance_intervals(daily)
        .withColumn(
            "days_in_credit", F.count_if(balance >= 0).over(account_date_window())
        )
        .where(balance < 0)
        .groupBy("account_id", "days_in_credit")
        .agg(
            F.min("date").alias("start_date"),
            F.max("until").alias("end_date"),
            (F.datediff(F.max("until"), F.min("date")) + 1).alias("days"),
            F.min(balance).alias("lowest_balance"),
            F.bool_or(F.isnull("next_date")).alias("ongoing"),
        )
        .drop("days_in_credit")
    )


def overdraft_alerts(transactions: DataFrame) -> DataFrame:
    """Return transactions that start an overdraft, with the time the balance recovered."""
    balance = F.col("running_balance")
    rows = transactions.dropna(subset=["datetime", "running_balance"]).select(
        "line_id", "account_id", "datetime", balance
    )
    return (
        OrderedRows.of(rows, ["account_id"], ["datetime", "line_id"])
        .scan(
            was_overdrawn=previous_non_null(balance < 0),
            recovered_at=next_non_null(F.when(balance >= 0, F.col("datetime"))),
        )
        .rows.where((balance < 0) & ~F.col("was_overdrawn").eqNullSafe(True))
        .drop("was_overdrawn")
    )


def compute_rolling_flows(daily: DataFrame) -> DataFrame:
    """Sum flows over the trailing 7 and 30 calendar days ending on each active day."""
    day_window = Window.partitionBy("account_id").orderBy("day_number")
    window_7d = day_window.rangeBetween(-6, 0)
    window_30d = day_window.rangeBetween(-29, 0)
    return daily.withColumn("day_number", F.unix_date("date")).select(
        "account_id",
        "date",
        F.sum("withdrawals").over(window_7d).alias("withdrawals_7d"),
        F.sum("withdrawals").over(window_30d).alias("withdrawals_30d"),
        F.sum("deposits").over(window_30d).alias("deposits_30d"),
        F.sum("fees").over(window_30d).alias("fees_30d"),
        F.count("*").over(window_30d).alias("active_days_30d"),
    )


# ---------------------------------------------------------------------------------------------
# KPIs and chart tables for the bank dashboard, all derived from daily balances.
#
# If the daily balances have a currency column, every metric is computed per currency.
# ---------------------------------------------------------------------------------------------


def kpis(daily: DataFrame) -> DataFrame:
    """Return each account's latest closing balance and total flows, with display labels."""
    totals = daily.groupBy(*get_daily_key_columns(daily)).agg(
        F.max_by("closing_balance", "date").alias("current_balance"),
        *[F.sum(flow).alias(f"total_{flow}") for flow in FLOW_COLUMNS],
    )
    return totals.select(
        "*",
        money_label(F.col("current_balance")).alias("balance_label"),
        *[
            money_label(F.col(f"total_{flow}")).alias(f"{flow}_label")
            for flow in FLOW_COLUMNS
        ],
    )


def balance_series(daily: DataFrame) -> DataFrame:
    """Return data points for the closing balance line chart and signed net change bar chart."""
    date_window = Window.partitionBy(*get_daily_key_columns(daily)).orderBy("date")
    return daily.select(
        *get_daily_key_columns(daily),
        "date",
        F.row_number().over(date_window).cast("long").alias("position"),
        "closing_balance",
        "net_change",
        classify_sign(F.col("net_change")).alias("change_sign"),
    )


def calendar_heatmap(daily: DataFrame) -> DataFrame:
    """Return month-by-day net change cells, with a zero-centred colour range per account."""
    max_abs_change = F.max(F.abs("net_change")).over(
        Window.partitionBy(*get_daily_key_columns(daily))
    )
    return daily.withColumn("range_high", max_abs_change).select(
        *get_daily_key_columns(daily),
        "date",
        format_month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_name("date").alias("weekday"),
        "net_change",
        "closing_balance",
        (-F.col("range_high")).alias("range_low"),
        "range_high",
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from data_dir
# ---------------------------------------------------------------------------------------------


def run_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's balances and flows by calendar month."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily = daily_balances(cleanse(lines))
    report = aggregate_monthly_balances(daily)
    return report.withColumns(
        {name: F.col(name).cast("double") for name in DAILY_MONEY_COLUMNS}
    )


def run_calendar_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's balance on every calendar day, forward-filling inactive days."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily = daily_balances(cleanse(lines))
    report = forward_fill_daily_balances(daily)
    return report.withColumn("balance", F.col("balance").cast("double"))


def run_overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's continuous overdraft periods."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily = daily_balances(cleanse(lines))
    report = find_overdraft_periods(daily)
    return report.withColumn("lowest_balance", F.col("lowest_balance").cast("double"))


def run_rolling_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's trailing 7-day and 30-day flows."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily = daily_balances(cleanse(lines))
    report = compute_rolling_flows(daily)
    money_columns = ("withdrawals_7d", "withdrawals_30d", "deposits_30d", "fees_30d")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )
