"""Jobs that run each stream over a directory of input tables and return its output table.

Each stream stops once all available input is processed. Monetary columns are returned as doubles.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.pensions.performance import PERFORMANCE_MONEY_COLUMNS
from tallyhouse.sources import statement_files, tables
from tallyhouse.sources.layers import Lake
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming import runner, views
from tallyhouse.streaming.files import StatementInbox
from tallyhouse.streaming.ledger import LedgerView, StreamingLedger
from tallyhouse.streaming.pensions import StreamingPensions

NUM_REPLAY_BATCHES = 3


def run_stream_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploaded statements through the landing directory and return the ingestion log."""
    inbox = StatementInbox(Lake(spark, new_scratch_path(spark, "lake")))
    uploads_df = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    num_files = statement_files.land(uploads_df, inbox.folder)
    inbox.follow(
        files_per_batch=max(1, math.ceil(num_files / NUM_REPLAY_BATCHES))
    ).awaitTermination()
    return inbox.outcomes().drop("file_name", "reason")


def run_stream_statement_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse statement lines incrementally and return the resulting transactions."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ledger = StreamingLedger(lake)
    ledger.follow(_replay_statement_lines(lake, data_dir)).awaitTermination()
    result_df = ledger.read()
    money_columns = ("amount", "running_balance")
    return result_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_stream_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily balances, with past days recomputed for late-arriving lines."""
    return _backfill_view(views.DailyBalances, spark, data_dir)


def run_stream_current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest balance for each account, even if its lines arrive out of order."""
    return _backfill_view(views.CurrentBalances, spark, data_dir)


def run_stream_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdraft alerts that remain valid after all lines are processed."""
    return _backfill_view(views.OverdraftAlerts, spark, data_dir)


def run_stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of five or more card payments, each within ten minutes of the previous one."""
    return _backfill_view(views.CardBursts, spark, data_dir)


def run_stream_transfer_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outgoing transfers, confirmed as their incoming legs arrive."""
    return _backfill_view(views.TransferConfirmations, spark, data_dir)


def run_stream_flow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day sliding window totals by currency and transaction type."""
    return _backfill_view(views.FlowWindows, spark, data_dir)


def run_stream_pension_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pension performance, updated as snapshot and cashflow sheet versions arrive."""
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    pensions = StreamingPensions(lake, platforms_df)
    pensions.follow(
        _replay_table(
            lake,
            data_dir,
            "asset_snapshots",
            tables.ASSET_SNAPSHOTS_SCHEMA,
            "version_stamp",
        ),
        _replay_table(
            lake,
            data_dir,
            "pension_cashflows",
            tables.PENSION_CASHFLOWS_SCHEMA,
            "version_stamp",
        ),
    ).awaitTermination()
    result_df = pensions.read()
    return result_df.withColumns(
        {name: F.col(name).cast("double") for name in PERFORMANCE_MONEY_COLUMNS}
    )


def _replay_table(
    lake: Lake, data_dir: str, name: str, schema: str, partition_key: str
) -> DataFrame:
    source_df = lake.spark.read.parquet(f"{data_dir}/{name}.parquet")
    return runner.replay_as_stream(
        source_df,
        lake.path("arrivals", name),
        schema,
        partition_key,
        NUM_REPLAY_BATCHES,
    )


def _replay_statement_lines(lake: Lake, data_dir: str) -> DataFrame:
    return _replay_table(
        lake, data_dir, "statement_lines", tables.STATEMENT_LINES_SCHEMA, "statement_id"
    )


def _backfill_view(
    view: type[LedgerView], spark: SparkSession, data_dir: str
) -> DataFrame:
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ledger = StreamingLedger(lake, [view])
    ledger.follow(_replay_statement_lines(lake, data_dir)).awaitTermination()
    result_df = ledger.views[view].read()
    money_columns = [
        name for name, dtype in result_df.dtypes if dtype.startswith("decimal")
    ]
    return result_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )
