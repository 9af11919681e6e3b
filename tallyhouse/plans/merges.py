"""Batch jobs that update a stored table incrementally instead of republishing it in full.

Every job can be interrupted at any point and rerun with the same or different input. A job with
two tables first stores its input under a new step. It then applies all unprocessed steps to the
derived table, which also completes any work left by an interrupted run.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import DEFAULT_RULES, Rule
from tallyhouse.ledger import transactions, uploads
from tallyhouse.ledger.balances import DAILY_MONEY_COLUMNS
from tallyhouse.ledger.transactions import FILE_ORDER, DEDUP_KEY, TRANSACTION_SCHEMA
from tallyhouse.pensions import cleansing, revisions
from tallyhouse.plans import ledger_job, pension_job
from tallyhouse.plans.ledger_job import loaded_before
from tallyhouse.session import MAX_BROADCAST_KEYS
from tallyhouse.sources import statement_files
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.keyed_table import INSERTED, KeyedTable, never
from tallyhouse.sources.layers import Lake, Version
from tallyhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from tallyhouse.streaming.ledger import StreamingLedger
from tallyhouse.streaming.views import DailyBalances

log = logging.getLogger(__name__)


class TransactionStore:
    """Transaction table that deduplicates overlapping statement files on merge."""

    def __init__(self, lake: Lake, rules: Sequence[Rule] = DEFAULT_RULES):
        self.rules = rules
        self.reports = lake.layer(ledger_job.DOMAIN, "reports")
        self._table = KeyedTable(
            lake.spark,
            lake.path(ledger_job.DOMAIN, "merged_transactions"),
            f"origin string, source_id bigint, record_no bigint, {TRANSACTION_SCHEMA}, month int",
            key=DEDUP_KEY,
            cluster_by=["month", "account_id", "datetime"],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def start_from(self, lines: DataFrame) -> None:
        """Seed the table from previously loaded statement lines. Idempotent."""
        step = self._table.next_step()
        seed_df = transactions.cleanse(lines, rules=self.rules).withColumns(
            {
                "origin": F.lit("stored"),
                "source_id": F.col("line_id"),
                "record_no": F.lit(0),
            }
        )
        self._table.merge(step, transactions.with_month(seed_df), replace_if=never)

    def merge(
        self, statements: DataFrame | Listing, dialect: Dialect = COMMA_UTF8
    ) -> Version:
        """Insert transactions that are not already stored and publish a merge report.

        ``statements`` is a DataFrame of uploads or a listing of the files in a folder.
        """
        with scratch_scope(), self.reports.publish() as report:
            if isinstance(statements, Listing):
                parsed_df = statement_files.read_listed_files(
                    statements, dialect=dialect
                )
            else:
                parsed_df = statement_files.parse_uploads(statements, dialect.separator)
            validation = uploads.validate_files(parsed_df)
            report.write(ledger_job.REFUSED_FILES, validation.refused)
            cleansed_df = transactions.cleanse(
                validation.accepted, FILE_ORDER, self.rules
            ).withColumns({"origin": F.lit("inserted"), "source_id": F.col("file_id")})
            incoming = materialize(
                transactions.with_month(cleansed_df), months=F.collect_set("month")
            )
            month_filter = F.col("month").isin(incoming.metrics["months"])
            inserted_count = self._table.merge(
                self._table.next_step(),
                incoming.rows,
                against=self._table.read(lambda df: df.where(month_filter)),
                replace_if=never,
            )[INSERTED]
            report.notes.update(
                validation.counts,
                inserted=inserted_count,
                known=incoming.count - inserted_count,
            )
        log.info("merged statement files: %s", report.notes)
        return report


class DailyBalanceStore:
    """Daily balance table, updated as late-arriving and overlapping statement lines are loaded."""

    def __init__(self, lake: Lake, rules: Sequence[Rule] = DEFAULT_RULES):
        self._ledger = StreamingLedger(lake, rules=rules, name="upserted")
        self._daily = DailyBalances(
            lake.spark, lake.path(ledger_job.DOMAIN, "upserted")
        )

    def read(self) -> DataFrame:
        """Return all daily balances, with a ``change`` column showing the last upsert's effect."""
        return self._daily.with_changes(self._daily.table.next_step() - 1)

    def upsert(self, lines: DataFrame) -> dict[str, int]:
        """Upsert the days affected by a batch of lines and return the insert and update counts."""
        self._ledger.apply(self._ledger.next_step(), lines)
        with scratch_scope():
            counts = self._daily.update(
                self._ledger.changes_since(self._daily.table.next_step())
            )
        log.info("upserted daily balances: %s", counts)
        return counts


class ValuationHistory:
    """SCD Type 2 history of valuations, extended as new snapshots of the sheet are added."""

    def __init__(self, lake: Lake, platforms: DataFrame):
        self.allowed = cleansing.get_pension_platforms(platforms)
        self._copies = KeyedTable(
            lake.spark,
            lake.path(pension_job.DOMAIN, "valuation_copies"),
            "row_id bigint, holder_id bigint, version_stamp string, platform string, "
            "time_text string, value_text string",
            key=("holder_id", "version_stamp", "row_id"),
        )
        self._history = KeyedTable(
            lake.spark,
            lake.path(pension_job.DOMAIN, "valuation_history"),
            revisions.HISTORY_SCHEMA,
            key=revisions.HISTORY_KEY,
        )

    def read(self) -> DataFrame:
        return self._history.read()

    def add(self, snapshots: DataFrame) -> dict[str, int]:
        """Merge full sheet snapshots: close changed rows, open new ones, and return the counts.

        Previously added snapshots are ignored. Newer snapshots are applied to the holder's open
        rows. A late-arriving snapshot, older than the holder's latest, triggers a rebuild of that
        holder's history.
        """
        step = self._copies.next_step()
        first_unprocessed_step = self._history.next_step()
        with scratch_scope():
            incoming_holders = materialize(snapshots.select("holder_id").distinct())
            holders_df = incoming_holders.rows
            if incoming_holders.count <= MAX_BROADCAST_KEYS:
                holders_df = F.broadcast(holders_df)
            stored_df = self._copies.read().join(holders_df, "holder_id", "semi")
            self._copies.merge(step, snapshots, against=stored_df, replace_if=never)

            pending_df = self._copies.changes(step, first_unprocessed_step).select(
                *cleansing.RAW_COLUMNS
            )
            earliest_df = pending_df.groupBy("holder_id").agg(
                F.min("version_stamp").alias("earliest")
            )
            late_holders = materialize(
                self._copies.read(through=first_unprocessed_step - 1)
                .join(earliest_df, "holder_id")
                .where(F.col("version_stamp") >= F.col("earliest"))
                .select("holder_id")
                .distinct()
            )
            history_df = self._history.read(
                lambda df: df.join(earliest_df, "holder_id", "semi")
            )
            target_df = open_df = history_df.where(F.isnull("valid_to"))
            if late_holders.count:
                open_df = open_df.join(late_holders.rows, "holder_id", "anti")
                target_df = open_df.unionByName(
                    history_df.join(late_holders.rows, "holder_id", "semi")
                )
                replay_df = self._copies.read().join(
                    late_holders.rows, "holder_id", "semi"
                )
                pending_df = pending_df.join(
                    late_holders.rows, "holder_id", "anti"
                ).unionByName(replay_df)

            updates_df = revisions.valuation_history(pending_df, self.allowed, open_df)
            counts = self._history.merge(
                step, updates_df, target_df, delete_missing=True
            )
        log.info("added sheet copies to the valuation history: %s", counts)
        return counts


# ---------------------------------------------------------------------------------------------
# Entry points: run a job on a directory of input tables in a new lake and return its output
# ---------------------------------------------------------------------------------------------


def run_statement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploaded statement files into the stored transactions and return the result."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    files_df = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    store = TransactionStore(Lake(spark, new_scratch_path(spark, "lake")))
    store.start_from(lines)
    store.merge(files_df)
    stored_df = store.read()
    money_columns = ("amount", "running_balance")
    return stored_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_daily_balances_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Store daily balances as of ``cut_off``, upsert the later lines, and flag the changed days."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    store = DailyBalanceStore(Lake(spark, new_scratch_path(spark, "lake")))
    store.upsert(lines.where(loaded_before(cut_off)))
    store.upsert(lines.where(~loaded_before(cut_off)))
    stored_df = store.read()
    return stored_df.withColumns(
        {name: F.col(name).cast("double") for name in DAILY_MONEY_COLUMNS}
    )


def run_valuation_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original, corrected and withdrawn valuations, loading the latest snapshots last."""
    platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    history = ValuationHistory(Lake(spark, new_scratch_path(spark, "lake")), platforms)
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    latest_stamps_df = snapshots.groupBy("holder_id").agg(
        F.max("version_stamp").alias("version_stamp")
    )
    history.add(
        snapshots.join(latest_stamps_df, latest_stamps_df.columns, "anti").select(
            snapshots.columns
        )
    )
    history.add(snapshots)
    stored_df = history.read()
    return stored_df.withColumn("value", F.col("value").cast("double"))
