"""Nightly pipeline: publish all bank and pension datasets to one lake under one version stamp.

    statement lines -> transactions -> daily balances
                                    -> repaired ledger
    sheet snapshots -> cleansed snapshots and cashflows -> performance
    sheet snapshots -> backfilled performance for every past run

Independent jobs run concurrently. Control totals are computed by reading the published data back
from the lake, to verify that each dataset is complete.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.rules import DEFAULT_RULES, Rule
from tallyhouse.pensions.cleansing import CASHFLOW, SNAPSHOT
from tallyhouse.plans.ledger_job import (
    DAILY_BALANCES,
    REPAIRED_LEDGER,
    TRANSACTIONS,
    LedgerJob,
)
from tallyhouse.plans.pension_job import (
    CLEANSED_DATASETS,
    PAST_RUNS,
    PERFORMANCE,
    PensionJob,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layers import (
    DEFAULT_ENVIRONMENT,
    Lake,
    Version,
    next_version_stamp,
)
from tallyhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRun:
    """The current versions for a run's stamp. ``performance`` is None if no pension pot qualified."""

    transactions: Version
    daily_balances: Version
    repaired_ledger: Version
    sheets: Version
    performance: Version | None
    backfill: Version


def refresh(
    spark: SparkSession,
    root: str,
    environment: str = DEFAULT_ENVIRONMENT,
    stamp: str | None = None,
    *,
    lines: DataFrame,
    snapshots: DataFrame,
    cashflows: DataFrame,
    platforms: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    strict: bool = False,
) -> NightlyRun:
    """Publish the datasets still missing under ``stamp``, which defaults to the current time.

    A failed job publishes nothing and blocks its downstream jobs. The other jobs finish before the
    error is raised. Rerunning with the same stamp reuses each published dataset, unless its
    upstream version has since been republished.
    """
    lake = Lake(spark, root, environment)
    bank = LedgerJob(lake, rules)
    pensions = PensionJob(lake, platforms)
    stamp = stamp or next_version_stamp(
        bank.cleansed, bank.staging, pensions.cleansed, pensions.staging
    )
    log.info("nightly run %s in %s", stamp, environment)

    def run_bank_jobs() -> list[Version]:
        cleansed_version = bank.cleansed.find(TRANSACTIONS, stamp)
        # Transactions cleansed from files come from another job and lack the line_id repair needs.
        if (
            not cleansed_version
            or "line_id" not in cleansed_version.schema(TRANSACTIONS).names
        ):
            cleansed_version = bank.cleanse_lines(lines, stamp, strict)

        def run_balances() -> Version:
            staged_version = bank.staging.find_built_from(
                DAILY_BALANCES, cleansed_version
            )
            return staged_version or bank.stage_balances(stamp, cleansed_version)

        def run_repair() -> Version:
            staged_version = bank.staging.find_built_from(
                REPAIRED_LEDGER, cleansed_version
            )
            lineage = cleansed_version.as_source()
            return staged_version or bank.stage_repaired(
                cleansed_version.read(TRANSACTIONS), stamp, **lineage
            )

        return [cleansed_version, *run_concurrently(spark, run_balances, run_repair)]

    def run_pension_jobs() -> list[Version | None]:
        cleansed_version = pensions.cleansed.find(CLEANSED_DATASETS[SNAPSHOT], stamp)
        cleansed_version = cleansed_version or pensions.cleanse_copies(
            snapshots, cashflows, stamp, strict
        )
        staged_version = pensions.staging.find_built_from(PERFORMANCE, cleansed_version)
        return [
            cleansed_version,
            staged_version
            or pensions.stage_performance(stamp, cleansed_version).version,
        ]

    def run_backfill() -> Version:
        staged_version = pensions.staging.find(PAST_RUNS, stamp)
        return staged_version or pensions.backfill(snapshots, cashflows, stamp)

    bank_versions, pension_versions, backfill_version = run_concurrently(
        spark, run_bank_jobs, run_pension_jobs, run_backfill
    )
    return NightlyRun(*bank_versions, *pension_versions, backfill_version)


def compute_control_totals(lake: Lake, platforms: DataFrame) -> DataFrame:
    """Compute the row count, date range and exact total per owner for each dataset's latest version.

    The owner is the account or the holder. Rows with null dates are counted, and null values are
    excluded from the total.
    """
    bank = LedgerJob(lake)
    pensions = PensionJob(lake, platforms)
    read_cleansed_sheet = pensions.cleansed.read_latest
    # The owner, time and control total columns for each kind of dataset.
    ledger_columns = "account_id", "datetime", "amount"
    sheet_columns = "holder_id", "timestamp", "value"
    performance_columns = "holder_id", "timestamp", "cash_invested"
    totals_dfs = [
        _aggregate_totals(
            "transactions", bank.cleansed.read_latest(TRANSACTIONS), *ledger_columns
        ),
        _aggregate_totals(
            "daily_balances", bank.latest_balances(), "account_id", "date", "net_change"
        ),
        _aggregate_totals(
            "repaired_ledger",
            bank.staging.read_latest(REPAIRED_LEDGER),
            *ledger_columns,
        ),
        _aggregate_totals(
            "snapshots",
            read_cleansed_sheet(CLEANSED_DATASETS[SNAPSHOT]),
            *sheet_columns,
        ),
        _aggregate_totals(
            "cashflows",
            read_cleansed_sheet(CLEANSED_DATASETS[CASHFLOW]),
            *sheet_columns,
        ),
        _aggregate_totals(
            "performance", pensions.latest_performance(), *performance_columns
        ),
        _aggregate_totals(
            "backfill", pensions.latest_backfilled(), *performance_columns
        ),
    ]
    return reduce(DataFrame.unionByName, totals_dfs)


def _aggregate_totals(
    dataset: str, rows: DataFrame, owner_column: str, time: str, control_column: str
) -> DataFrame:
    return rows.groupBy(
        F.lit(dataset).alias("dataset"), F.col(owner_column).alias("owner_id")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(time).cast("date").alias("first_date"),
        F.max(time).cast("date").alias("last_date"),
        zero_if_null(F.sum(control_column))
        .cast("decimal(38,4)")
        .alias("control_total"),
    )


# ---------------------------------------------------------------------------------------------
# Entry point: run the pipeline on a directory of input tables in a new lake and return its output
# ---------------------------------------------------------------------------------------------


def run_nightly_refresh(
    spark: SparkSession, data_dir: str, stamp: str = "20250801_000000"
) -> DataFrame:
    """Publish all seven datasets under one version stamp and return their control totals."""
    platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    refresh(
        spark,
        lake.root,
        lake.environment,
        stamp,
        lines=spark.read.parquet(f"{data_dir}/statement_lines.parquet"),
        snapshots=spark.read.parquet(f"{data_dir}/asset_snapshots.parquet"),
        cashflows=spark.read.parquet(f"{data_dir}/pension_cashflows.parquet"),
        platforms=platforms,
    )
    totals_df = compute_control_totals(lake, platforms)
    return totals_df.withColumn("control_total", F.col("control_total").cast("double"))
