"""Loaders for the cleansed input tables shared by several tests."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ledger.balances import daily_balances
from tallyhouse.ledger.transactions import cleanse
from tallyhouse.pensions import cleansing


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse(spark.read.parquet(f"{data_dir}/statement_lines.parquet"))


def load_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_balances(load_transactions(spark, data_dir))


def load_pension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots, cashflows, platforms = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("asset_snapshots", "pension_cashflows", "platforms")
    )
    latest_df = cleansing.get_latest_sheet_versions(snapshots, cashflows)
    return cleansing.cleanse(latest_df, cleansing.get_pension_platforms(platforms))
