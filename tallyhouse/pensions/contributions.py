"""Contribution, withdrawal and gain reports for pension pots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, tax_year
from tallyhouse.functions.money import zero_if_null, ratio, sum_where
from tallyhouse.operators.ordered import (
    OrderedRows,
    forward_fill,
    previous_non_null,
    running_sum,
)
from tallyhouse.operators.recurrences import linear_recurrence
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import CASHFLOW, POT_KEY, SNAPSHOT, is_side


def _order_by_time(cleansed_df: DataFrame) -> OrderedRows:
    """Order each pot's dated rows by timestamp. Ties sort cashflows first, then by sheet order."""
    dated_df = cleansed_df.where(F.isnotnull("timestamp")).select(
        "side", "row_id", *POT_KEY, "timestamp", "value"
    )
    return OrderedRows.of(dated_df, POT_KEY, ["timestamp", "side", "row_id"])


def compute_running_invested(cleansed_df: DataFrame) -> DataFrame:
    """Return each dated cashflow with its pot's running total, which is null if its value is."""
    return (
        _order_by_time(cleansed_df.where(is_side(CASHFLOW)))
        .scan(total=running_sum(F.col("value")))
        .rows.withColumn("cash_invested", F.when(F.isnotnull("value"), F.col("total")))
        .drop("side", "total")
    )


def compute_snapshot_gains(cleansed_df: DataFrame) -> DataFrame:
    """Return each dated snapshot with the cash invested as of that time and the gain or loss."""
    cashflow_value = F.when(is_side(CASHFLOW), F.col("value"))
    return (
        _order_by_time(cleansed_df)
        .scan(
            cash_invested=running_sum(cashflow_value),
            last_cashflow_at=forward_fill(
                F.when(cashflow_value.isNotNull(), F.col("timestamp"))
            ),
        )
        .rows.where(is_side(SNAPSHOT))
        .withColumn("gain_loss_absolute", F.col("value") - F.col("cash_invested"))
        .withColumnRenamed("value", "pension_value")
        .drop("side")
    )


def compute_tax_year_totals(cleansed_df: DataFrame) -> DataFrame:
    """Sum each holder's contributions and withdrawals per tax year, with a running net total."""
    value = F.col("value")
    cumulative_window = Window.partitionBy("holder_id").orderBy("tax_year")
    return (
        cleansed_df.where(is_side(CASHFLOW))
        .dropna(subset=["timestamp", "value"])
        .groupBy("holder_id", tax_year(F.col("timestamp")).alias("tax_year"))
        .agg(
            F.count_distinct("platform").alias("platform_count"),
            sum_where(value > 0, value).alias("paid_in"),
            sum_where(value < 0, -value).alias("taken_out"),
        )
        .withColumn(
            "net_to_date",
            F.sum(F.col("paid_in") - F.col("taken_out")).over(cumulative_window),
        )
    )


def find_missed_contributions(cleansed_df: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find gaps in a pot's contributions that follow at least ``min_streak`` consecutive months.

    If contributions have not ``resumed``, the gap runs to the end of the holder's data: the later
    of the last month with a contribution to any pot and the last complete month before the latest
    valuation or withdrawal.
    """
    is_contribution = is_side(CASHFLOW) & (F.col("value") > 0)
    month = F.col("month")
    next_month = F.col("next_month")
    pot_window = Window.partitionBy(*POT_KEY).orderBy(month)
    streak_start = F.lag(month, min_streak - 1).over(pot_window)
    last_missed = F.coalesce(F.add_months(next_month, -1), "last_month")
    cutoff_month = F.when(F.isnotnull("last_paid"), month).otherwise(
        F.add_months(month, -1)
    )
    return (
        cleansed_df.where(F.isnotnull("timestamp"))
        .groupBy(*POT_KEY, F.trunc(F.to_date("timestamp"), "month").alias("month"))
        .agg(F.sum(F.when(is_contribution, F.col("value"))).alias("last_paid"))
        .withColumn(
            "last_month", F.max(cutoff_month).over(Window.partitionBy("holder_id"))
        )
        .where(F.isnotnull("last_paid"))
        .withColumns(
            {"next_month": F.lead(month).over(pot_window), "streak_start": streak_start}
        )
        .where(F.add_months("streak_start", min_streak - 1) == month)
        .select(
            *POT_KEY,
            format_month(F.add_months(month, 1)).alias("first_missed"),
            F.months_between(last_missed, month).cast("int").alias("months_missed"),
            "last_paid",
            next_month.isNotNull().alias("resumed"),
        )
        .where(F.col("months_missed") > 0)
    )


def compute_realised_gains(cleansed_df: DataFrame) -> DataFrame:
    """Split each withdrawal into released cost basis and realised gain, using average cost.

    A withdrawal reduces the pot's cost basis by the same fraction as its value. Every cashflow
    therefore either scales the cost basis or adds to it, which makes it a linear recurrence.
    """
    value = F.col("value")
    net_invested = zero_if_null("paid")
    cost_basis = F.col("cost_before")
    pot_value_before = zero_if_null("growth") + net_invested - value
    capped_fraction = F.when(-value >= pot_value_before, 1.0).otherwise(
        ratio(-value, pot_value_before)
    )
    withdrawn_fraction = F.when(value < 0, capped_fraction).otherwise(0.0)
    cashflows = (
        _order_by_time(cleansed_df.where(value.isNotNull()))
        .scan(paid=running_sum(F.when(is_side(CASHFLOW), value)))
        .scan(growth=forward_fill(F.when(is_side(SNAPSHOT), value - net_invested)))
        .where(is_side(CASHFLOW))
        .scan(
            last_kept=previous_non_null(1 - withdrawn_fraction),
            last_added=previous_non_null(F.greatest(value, F.lit(0))),
        )
    )
    cashflows_with_cost = linear_recurrence(
        cashflows,
        "cost_before",
        scale=zero_if_null("last_kept"),
        shift=zero_if_null("last_added"),
    )
    cost_released = cost_basis * withdrawn_fraction
    return cashflows_with_cost.rows.where(value < 0).select(
        "row_id",
        *POT_KEY,
        "timestamp",
        (-value).alias("withdrawn"),
        cost_released.alias("cost_released"),
        (-value - cost_released).alias("realised_gain"),
        (cost_basis - cost_released).alias("cost_after"),
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read their input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_running_cash_invested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pot's running total of cash invested after every cashflow."""
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(cashflows=cashflows), allowed_df
    )
    report_df = compute_running_invested(cleansed_df)
    money_cols = ("value", "cash_invested")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_cols}
    )


def run_snapshot_gain_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot with the cash invested as of that time and the gain or loss."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_df
    )
    report_df = compute_snapshot_gains(cleansed_df)
    money_cols = ("pension_value", "cash_invested", "gain_loss_absolute")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_cols}
    )


def run_tax_year_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each holder's pension contributions and withdrawals per tax year."""
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(cashflows=cashflows), allowed_df
    )
    report_df = compute_tax_year_totals(cleansed_df)
    money_cols = ("paid_in", "taken_out", "net_to_date")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_cols}
    )


def run_missed_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each pot's monthly contributions and whether contributions have resumed."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_df
    )
    report_df = find_missed_contributions(cleansed_df)
    return report_df.withColumn("last_paid", F.col("last_paid").cast("double"))


def run_realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the released cost basis and realised gain for each withdrawal."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_df
    )
    report_df = compute_realised_gains(cleansed_df)
    return report_df.withColumn("withdrawn", F.col("withdrawn").cast("double"))
