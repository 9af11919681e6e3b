"""Net worth, cash flow and reconciliation across each holder's bank accounts and pensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.money import ratio, sum_where
from tallyhouse.ledger.activity import convert_to_gbp, with_exchange_rate
from tallyhouse.ledger.balances import daily_balances
from tallyhouse.ledger.transactions import cleanse, filter_dated, is_type
from tallyhouse.operators.selection import first_per_key
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import CASHFLOW, POT_KEY, SNAPSHOT, is_side
from tallyhouse.pensions.performance import get_latest_valuations
from tallyhouse.sources.scratch import materialize


def compute_asset_allocation(assets: DataFrame, platforms: DataFrame) -> DataFrame:
    """Aggregate each holder's latest valuations by asset class.

    ``assets`` must contain cleansed sheet rows.
    """
    total_value = F.col("total_value")
    return (
        get_latest_valuations(assets)
        .join(platforms, "platform")
        .groupBy("holder_id", "asset_class")
        .agg(
            F.count("*").alias("platform_count"),
            F.sum("pension_value").alias("total_value"),
            F.min("valued_at").alias("oldest_valuation_at"),
        )
        .select(
            "holder_id",
            "asset_class",
            "platform_count",
            total_value,
            ratio(
                total_value, F.sum(total_value).over(Window.partitionBy("holder_id"))
            ).alias("share"),
            "oldest_valuation_at",
        )
    )


def compute_monthly_net_worth(
    balances: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    assets: DataFrame,
    platforms: DataFrame,
) -> DataFrame:
    """Compute each holder's month-end bank, pension and other asset values in GBP.

    ``balances`` contains daily balances. The last known value of each account or platform is
    forward-filled through the holder's last observed month.
    """
    observations_df = materialize(
        _get_month_end_balances(balances, accounts).unionByName(
            _get_month_end_valuations(assets, platforms), allowMissingColumns=True
        )
    ).rows
    last_months_df = observations_df.groupBy("holder_id").agg(
        F.max("month").alias("last_month")
    )
    holding_window = Window.partitionBy("holder_id", "account_id", "platform").orderBy(
        "month"
    )
    end_month_exclusive = F.coalesce(
        F.lead("month").over(holding_window), F.add_months("last_month", 1)
    )
    forward_filled_df = (
        observations_df.join(last_months_df, "holder_id", "left")
        .withColumn(
            "months", F.months_between(end_month_exclusive, "month").cast("int")
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .withColumn("month_end", F.last_day(F.add_months("month", F.col("age"))))
    )
    value = F.col("value")
    fx_rate = F.col("gbp_per_unit")
    is_bank_account = F.isnotnull("account_id")
    asset_class = F.col("asset_class")
    bank_value = sum_where(is_bank_account, value * fx_rate)
    pension_value = sum_where(asset_class == "pension", value)
    other_value = sum_where(asset_class != "pension", value)
    return (
        with_exchange_rate(forward_filled_df, fx_rates, F.col("month_end"))
        .groupBy("holder_id", "month_end")
        .agg(
            bank_value.alias("bank_value"),
            pension_value.alias("pension_value"),
            other_value.alias("other_value"),
            (bank_value + pension_value + other_value).alias("net_worth"),
            F.count_if(is_bank_account & fx_rate.isNull()).alias(
                "unconverted_accounts"
            ),
        )
    )


def _get_month_end_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        balances.where(F.isnotnull("closing_balance"))
        .groupBy("account_id", F.trunc("date", "month").alias("month"))
        .agg(F.max_by("closing_balance", "date").alias("value"))
        .join(accounts.select("account_id", "holder_id", "currency"), "account_id")
    )


def _get_month_end_valuations(assets: DataFrame, platforms: DataFrame) -> DataFrame:
    return (
        assets.where(is_side(SNAPSHOT))
        .dropna(subset=["timestamp", "value"])
        .groupBy(*POT_KEY, F.trunc(F.to_date("timestamp"), "month").alias("month"))
        .agg(F.max_by("value", F.struct("timestamp", "row_id")).alias("value"))
        .join(platforms, "platform")
    )


# ---------------------------------------------------------------------------------------------
# Income, spending and savings per holder, across all accounts
# ---------------------------------------------------------------------------------------------


def compute_monthly_cash_flow(
    transactions: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    allowed_platforms: DataFrame,
) -> DataFrame:
    """Compute each holder's monthly income, spending and pension payments in GBP.

    Transfers between a holder's own accounts are excluded, and card refunds reduce spending.
    Payments to ``allowed_platforms`` count as savings rather than spending. ``savings_rate`` is the
    share of income that was not spent. ``unconverted`` counts transactions with no GBP amount.
    """
    amount_gbp = F.col("amount_gbp")
    is_pension_payment = (
        is_type("transfer_out") & (amount_gbp < 0) & F.isnotnull("platform")
    )
    is_income = (amount_gbp > 0) & ~is_type("card")
    platform_lookup_df = allowed_platforms.select(
        "platform", F.col("platform").alias("counterparty")
    )
    aggregations = {
        "income": sum_where(is_income, amount_gbp),
        "spending": sum_where(~is_income & ~is_pension_payment, -amount_gbp),
        "pension_payments": sum_where(is_pension_payment, -amount_gbp),
        "unconverted": F.count_if(amount_gbp.isNull()),
    }
    peer_totals_df = (
        convert_to_gbp(filter_dated(transactions), fx_rates)
        .join(platform_lookup_df, "counterparty", "left")
        .groupBy(
            "account_id", "peer_account_id", format_month("datetime").alias("month")
        )
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )
    account_holders_df = accounts.select("account_id", "holder_id")
    return (
        peer_totals_df.join(account_holders_df, "account_id")
        .join(
            account_holders_df.toDF("peer_account_id", "peer_holder_id"),
            "peer_account_id",
            "left",
        )
        .where(~F.col("holder_id").eqNullSafe(F.col("peer_holder_id")))
        .groupBy("holder_id", "month")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .withColumn("savings_rate", 1 - ratio(F.col("spending"), F.col("income")))
    )


# ---------------------------------------------------------------------------------------------
# Reconciliation of bank payments to pension platforms against cashflow sheets
# ---------------------------------------------------------------------------------------------


def reconcile_contributions(
    transactions: DataFrame,
    accounts: DataFrame,
    cleansed_cashflows: DataFrame,
    allowed_platforms: DataFrame,
    max_lag_days: int = 5,
) -> DataFrame:
    """Match each payment to an allowed platform with the earliest cashflow of the same amount.

    The cashflow must be dated on the payment date or up to ``max_lag_days`` later. Cashflows are
    exploded into their possible payment dates and deduplicated by join key, so each payment has at
    most one match. Unmatched payments are kept.
    """
    join_keys = [*POT_KEY, "paid_on", "amount"]
    payments_df = (
        filter_dated(transactions)
        .where(is_type("transfer_out") & (F.col("amount") < 0))
        .select(
            "line_id",
            "account_id",
            F.col("counterparty").alias("platform"),
            F.to_date("datetime").alias("paid_on"),
            (-F.col("amount")).alias("amount"),
        )
    )
    account_holders_df = accounts.select("account_id", "holder_id")
    contributions_df = payments_df.join(allowed_platforms, "platform", "semi").join(
        account_holders_df, "account_id"
    )
    candidates_df = (
        cleansed_cashflows.where(is_side(CASHFLOW) & F.isnotnull("timestamp"))
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .withColumn("paid_on", F.date_sub(F.to_date("timestamp"), F.col("lag_days")))
        .withColumnsRenamed({"value": "amount", "row_id": "cashflow_row_id"})
    )
    earliest_candidates_df = first_per_key(
        candidates_df, join_keys, ["timestamp", "cashflow_row_id"]
    )
    return contributions_df.join(earliest_candidates_df, join_keys, "left").select(
        "line_id", *join_keys, "cashflow_row_id", "lag_days"
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read from a directory of input tables
# ---------------------------------------------------------------------------------------------


def run_net_worth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's month-end net worth in GBP."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    snapshots_df = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    accounts_df = spark.read.parquet(f"{data_dir}/accounts.parquet")
    fx_rates_df = spark.read.parquet(f"{data_dir}/fx_rates.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    balances_df = daily_balances(cleanse(lines_df))
    assets_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots_df), platforms_df
    )
    net_worth_df = compute_monthly_net_worth(
        balances_df, accounts_df, fx_rates_df, assets_df, platforms_df
    )
    money_columns = ("pension_value", "other_value")
    return net_worth_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_holder_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's monthly income, spending and savings rate, excluding self-transfers."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    accounts_df = spark.read.parquet(f"{data_dir}/accounts.parquet")
    fx_rates_df = spark.read.parquet(f"{data_dir}/fx_rates.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    pension_platforms_df = cleansing.get_pension_platforms(platforms_df)
    return compute_monthly_cash_flow(
        cleanse(lines_df), accounts_df, fx_rates_df, pension_platforms_df
    )


def run_asset_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's latest valuations, totalled by asset class."""
    snapshots_df = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    assets_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots_df), platforms_df
    )
    allocation_df = compute_asset_allocation(assets_df, platforms_df)
    return allocation_df.withColumn("total_value", F.col("total_value").cast("double"))


def run_contribution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank payment to a pension platform with its matching cashflow row, if any."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    cashflows_df = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    accounts_df = spark.read.parquet(f"{data_dir}/accounts.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    pension_platforms_df = cleansing.get_pension_platforms(platforms_df)
    cleansed_cashflows_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(cashflows=cashflows_df),
        pension_platforms_df,
    )
    reconciled_df = reconcile_contributions(
        cleanse(lines_df), accounts_df, cleansed_cashflows_df, pension_platforms_df
    )
    return reconciled_df.withColumn("amount", F.col("amount").cast("double"))
