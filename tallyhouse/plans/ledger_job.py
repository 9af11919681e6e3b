"""Bank pipeline: transform statements into versioned transactions and daily balances.

Each stage publishes one version, whose metadata includes the stage's audit metrics.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DialectError, MalformedDataError, NoVersionError
from tallyhouse.functions.rules import (
    DEFAULT_RULES,
    Rule,
    list_categories,
    rules_from_table,
)
from tallyhouse.ledger import audits, balances, transactions, uploads
from tallyhouse.ledger.transactions import BOOKING_ORDER, FILE_ORDER, LINE_ORDER
from tallyhouse.operators.columns import create_empty_df
from tallyhouse.session import run_concurrently
from tallyhouse.sources import statement_files
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.layers import (
    DEFAULT_ENVIRONMENT,
    Lake,
    Version,
    next_version_stamp,
    format_version_stamp,
)
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope
from tallyhouse.sources.statement_files import FileNameParser

log = logging.getLogger(__name__)

DOMAIN = "bank-statements"
TRANSACTIONS = "transactions"
DAILY_BALANCES = "daily_balances"
REPAIRED_LEDGER = "repaired_ledger"
QUARANTINE = "quarantine"
INCOMPLETE_FILES = "incomplete_files"
LOADED_FILES = "loaded_files"
REFUSED_FILES = "refused_files"


@dataclass(frozen=True)
class LedgerRun:
    """The versions published by a single run."""

    cleansed: Version
    staged: Version


@dataclass(frozen=True)
class RawStatements:
    """Unparsed records from the raw folder, and the list of unreadable files."""

    records: DataFrame
    incomplete_files: DataFrame


class LedgerJob:
    """The stages of the bank pipeline for a single data lake.

    Raw files are read using ``dialect``, and ``naming`` maps each file name to its account.
    """

    def __init__(
        self,
        lake: Lake,
        rules: Sequence[Rule] = DEFAULT_RULES,
        dialect: Dialect = COMMA_UTF8,
        naming: FileNameParser = statement_files.numbered,
    ):
        self.spark = lake.spark
        self.rules = rules
        self.dialect = dialect
        self.naming = naming
        self.raw_folder = lake.path(DOMAIN, "raw")
        self.cleansed = lake.layer(DOMAIN, "cleansed")
        self.staging = lake.layer(DOMAIN, "staging")
        self.reports = lake.layer(DOMAIN, "reports")

    def land(self, new_uploads: DataFrame) -> None:
        """Write uploaded statements to the raw folder."""
        if not self.dialect.prefers_utf8:
            raise DialectError(
                "uploads land as UTF-8, so that must be the first encoding"
            )
        landed_count = statement_files.land(new_uploads, self.raw_folder)
        log.info("landed %d new statement files in %s", landed_count, self.raw_folder)

    def read_raw(self) -> RawStatements:
        """Read the raw folder as text and publish a report of unreadable files."""
        raw_df = self._read_files()
        incomplete_df = raw_df.where(F.isnotnull("fault")).select(
            *statement_files.get_file_key_columns(raw_df), "fault", "reason"
        )
        with self.reports.publish() as report:
            written = report.write(INCOMPLETE_FILES, incomplete_df)
        if written.count:
            log.warning("%d files cannot be read; see %s", written.count, written.path)
        return RawStatements(
            statement_files.filter_data_records(raw_df).drop("file_name"), written.rows
        )

    def cleanse_files(
        self,
        stamp: str | None = None,
        by_currency: bool = False,
        booking_order: bool = False,
    ) -> Version:
        """Cleanse the raw folder, recording each file as loaded or as rejected with a reason.

        ``by_currency`` keeps a separate ledger per account and currency, taken from the file names.
        ``booking_order`` reverses the record order of files that are sorted newest first.
        """
        with scratch_scope(), self.cleansed.publish(stamp) as version:
            validation = uploads.validate_files(self._read_files(by_currency))
            records_df, source_order = validation.accepted, FILE_ORDER
            if booking_order:
                records_df, source_order = (
                    uploads.with_booking_order(records_df),
                    BOOKING_ORDER,
                )
            cleansed_df = transactions.cleanse(records_df, source_order, self.rules)
            run_concurrently(
                self.spark,
                lambda: version.write(
                    TRANSACTIONS, cleansed_df, **self._audits(F.lit(True))
                ),
                lambda: _write_file_lists(version, validation.outcomes),
            )
            version.notes.update(
                validation.counts,
                rows_in=validation.counts["records_accepted"],
                source_order=source_order,
                by_currency=by_currency,
            )
        _log_audits(version)
        return version

    def cleanse_lines(
        self, lines: DataFrame, stamp: str | None = None, strict: bool = False
    ) -> Version:
        """Cleanse loaded lines. Quarantine those with malformed timestamps, or raise if ``strict``.

        The input is read and parsed once to produce both datasets and all audit metrics.
        """
        observation = Observation()
        observed_df = lines.observe(observation, F.count("*").alias("lines"))
        parsed_df = transactions.cleanse_keeping_malformed(observed_df, self.rules)
        is_valid = F.isnull("unparsed")
        columns_by_dataset = {
            TRANSACTIONS: parsed_df.drop("unparsed").columns,
            QUARANTINE: parsed_df.drop("datetime").columns,
        }
        routed_df = parsed_df.withColumn(
            "dataset", F.when(is_valid, TRANSACTIONS).otherwise(QUARANTINE)
        )
        with self.cleansed.publish(stamp) as version:
            audit_metrics = version.write_group(
                "lines", routed_df, columns_by_dataset, **self._audits(is_valid)
            )
            version.metrics[TRANSACTIONS] |= audit_metrics
            if malformed_count := version.metrics[QUARANTINE]["rows"]:
                message = f"{malformed_count} lines have a malformed time; see {version.path(QUARANTINE)}"
                if strict:
                    raise MalformedDataError(message)
                log.warning(message)
            # Spark drops the observation from a plan that turns out to be empty.
            has_rows = malformed_count or version.metrics[TRANSACTIONS]["rows"]
            rows_in = observation.get["lines"] if has_rows else 0
            version.notes.update(rows_in=rows_in, source_order=LINE_ORDER)
        _log_audits(version)
        return version

    def stage_balances(
        self, stamp: str | None = None, source: Version | None = None
    ) -> Version:
        """Stage daily balances from the cleansed ``source`` version, which defaults to the latest."""
        source = source or self.cleansed.latest(TRANSACTIONS)
        cleansed_df = source.read(TRANSACTIONS)
        source_order = source.notes.get("source_order", LINE_ORDER)
        daily_df = balances.daily_balances(
            cleansed_df, source_order, transactions.get_ledger_key_columns(cleansed_df)
        )
        return self.publish_balances(
            daily_df.withColumnRenamed("ledger_currency", "currency"),
            stamp,
            rows_in=source.metrics[TRANSACTIONS]["rows"],
            **source.as_source(),
        )

    def stage_repaired(
        self, cleansed_df: DataFrame, stamp: str | None = None, **notes
    ) -> Version:
        """Impute missing amounts and balances, and publish the result as a separate dataset."""
        with scratch_scope(), self.staging.publish(stamp) as version:
            written = version.write(
                REPAIRED_LEDGER,
                balances.impute_balances_and_amounts(cleansed_df),
                amounts_filled=F.count_if(F.col("amount_source") == "derived"),
                balances_filled=F.count_if(
                    F.col("balance_source").isin("forward", "backward")
                ),
            )
            version.notes.update(notes)
        log.info(
            "staged the repaired ledger as version %s: %s",
            version.stamp,
            written.metrics,
        )
        return version

    def publish_balances(
        self, daily_df: DataFrame, stamp: str | None = None, **notes
    ) -> Version:
        """Publish daily balances as a full version. ``stamp`` defaults to the current time."""
        with self.staging.publish(stamp) as version:
            written = version.write(
                DAILY_BALANCES, daily_df, negative_days=audits.negative_day_count_expr()
            )
            version.notes.update(notes)
        log.info(
            "staged %d daily balances as version %s: %s",
            written.count,
            version.stamp,
            notes,
        )
        if written.count == 0:
            log.warning("version %s holds no daily balances", version.stamp)
        if negative_days := written.metrics["negative_days"]:
            log.warning("%d days closed with a negative balance", negative_days)
        return version

    def latest_balances(self) -> DataFrame:
        """Read the latest staged balances for dashboards. If none exist, warn and return no rows."""
        try:
            return self.staging.read_latest(DAILY_BALANCES)
        except NoVersionError as exc:
            log.warning("%s; run the bank job first", exc)
            return create_empty_df(self.spark, balances.DAILY_SCHEMA)

    def _read_files(self, with_currency: bool = False) -> DataFrame:
        return statement_files.read_landed_files(
            self.spark, self.raw_folder, with_currency, self.dialect, self.naming
        )

    def _audits(self, is_transaction: Column) -> dict[str, Column]:
        """Build aggregates that count nulls per audited column and transactions per type."""
        conditions = {
            name: F.isnull(column) for name, column in audits.NULL_COUNT_COLUMNS.items()
        }
        conditions |= {
            f"type_{name}": transactions.is_type(name)
            for name in list_categories(self.rules)
        }
        return {
            name: F.count_if(is_transaction & condition)
            for name, condition in conditions.items()
        }


def _write_file_lists(version: Version, outcomes_df: DataFrame) -> None:
    dataset_col = F.when(F.col("status") == uploads.LOADED, LOADED_FILES).otherwise(
        REFUSED_FILES
    )
    columns_by_dataset = dict.fromkeys(
        [LOADED_FILES, REFUSED_FILES], outcomes_df.columns
    )
    version.write_group(
        "raw_files", outcomes_df.withColumn("dataset", dataset_col), columns_by_dataset
    )
    if rejected_count := version.metrics[REFUSED_FILES]["rows"]:
        log.warning(
            "refused %d files, listed in %s",
            rejected_count,
            version.path(REFUSED_FILES),
        )


def raw_files(cleansed_version: Version) -> DataFrame:
    """Return the load status of every file in the raw folder when this version was cleansed."""
    return cleansed_version.read(LOADED_FILES).unionByName(
        cleansed_version.read(REFUSED_FILES)
    )


def _log_audits(version: Version) -> None:
    metrics = version.metrics[TRANSACTIONS]
    log.info("cleansed %d lines: %s", version.notes["rows_in"], metrics)
    if null_counts := {
        name: metrics[name] for name in audits.NULL_COUNT_COLUMNS if metrics[name]
    }:
        log.warning("transactions with missing values were kept: %s", null_counts)


def refresh(
    spark: SparkSession,
    root: str,
    environment: str = DEFAULT_ENVIRONMENT,
    *,
    new_uploads: DataFrame | None = None,
    stamp: str | None = None,
    rules: Sequence[Rule] | DataFrame = DEFAULT_RULES,
    by_currency: bool = False,
    booking_order: bool = False,
    dialect: Dialect = COMMA_UTF8,
    naming: FileNameParser = statement_files.numbered,
) -> LedgerRun:
    """Run the bank pipeline: land any uploads, cleanse the raw folder, and stage daily balances.

    A failed stage raises and publishes nothing, and rerunning is always safe. Pass the ``stamp``
    of an interrupted run to resume it, skipping the stages it completed.

    ``rules`` is a list or a rule table. See ``LedgerJob`` and ``LedgerJob.cleanse_files`` for the
    other options.
    """
    if isinstance(rules, DataFrame):
        rules = rules_from_table(rules)
    job = LedgerJob(Lake(spark, root, environment), rules, dialect, naming)
    stamp = stamp or next_version_stamp(job.cleansed, job.staging)
    log.info("bank job run %s in %s", stamp, environment)
    if new_uploads is not None:
        job.land(new_uploads)
    cleansed_version = job.cleansed.find(TRANSACTIONS, stamp)
    if not cleansed_version or REFUSED_FILES not in cleansed_version:
        cleansed_version = job.cleanse_files(stamp, by_currency, booking_order)
    staged_version = job.staging.find_built_from(DAILY_BALANCES, cleansed_version)
    return LedgerRun(
        cleansed_version, staged_version or job.stage_balances(stamp, cleansed_version)
    )


# ---------------------------------------------------------------------------------------------
# Entry points: run a job on a directory of input tables in a new lake and return its output
# ---------------------------------------------------------------------------------------------


def run_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bank pipeline on the uploaded statement files and return the daily balances."""
    files_df = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    run = refresh(spark, new_scratch_path(spark, "lake"), new_uploads=files_df)
    published_df = run.staged.read(DAILY_BALANCES)
    return published_df.withColumns(
        {name: F.col(name).cast("double") for name in balances.DAILY_MONEY_COLUMNS}
    )


def run_multi_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily balances per account and file currency, using booking order and the rule table."""
    run = refresh(
        spark,
        new_scratch_path(spark, "lake"),
        new_uploads=spark.read.parquet(f"{data_dir}/statement_files.parquet"),
        rules=spark.read.parquet(f"{data_dir}/category_rules.parquet"),
        by_currency=True,
        booking_order=True,
    )
    published_df = run.staged.read(DAILY_BALANCES)
    return published_df.withColumns(
        {name: F.col(name).cast("double") for name in balances.DAILY_MONEY_COLUMNS}
    )


def run_statement_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five required fields of every record in the landed statement files, as strings."""
    files_df = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    job.land(files_df)
    return job.read_raw().records


def run_ragged_statement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the landed statement files whose field count differs from the header."""
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    job.land(spark.read.parquet(f"{data_dir}/statement_files.parquet"))
    return statement_files.find_ragged_records(Listing.of_folder(spark, job.raw_folder))


def run_statement_cleanse(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cleanse the loaded statement lines and return the published transactions."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    cleansed_df = job.cleanse_lines(lines, strict=strict).read(TRANSACTIONS)
    report_df = cleansed_df.select("line_id", *transactions.TRANSACTION_COLUMNS)
    money_columns = ("amount", "running_balance")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily balances and cash flows per account, staged from the latest cleansed version."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    job.cleanse_lines(lines.select("line_id", *transactions.LINE_COLUMNS))
    published_df = job.stage_balances().read(DAILY_BALANCES)
    return published_df.withColumns(
        {name: F.col(name).cast("double") for name in balances.DAILY_MONEY_COLUMNS}
    )


def run_daily_balances_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return daily balances per currency for multi-currency accounts."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    job.publish_balances(balances.by_currency(transactions.cleanse(lines)))
    published_df = job.latest_balances()
    return published_df.withColumns(
        {name: F.col(name).cast("double") for name in balances.DAILY_MONEY_COLUMNS}
    )


def run_ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with null amounts and balances imputed, and the source of each value."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    version = job.stage_repaired(transactions.cleanse(lines))
    published_df = version.read(REPAIRED_LEDGER)
    money_columns = ("amount", "running_balance")
    return published_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_ledger_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank dashboard KPIs for each account."""
    report_df = balances.kpis(stage_loaded_lines(spark, data_dir))
    money_columns = (
        "current_balance",
        "total_deposits",
        "total_withdrawals",
        "total_fees",
    )
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_balance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the closing balance and net change charts."""
    report_df = balances.balance_series(stage_loaded_lines(spark, data_dir))
    money_columns = ("closing_balance", "net_change")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each account's cash flow calendar heatmap."""
    report_df = balances.calendar_heatmap(stage_loaded_lines(spark, data_dir))
    money_columns = ("net_change", "closing_balance", "range_low", "range_high")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_ledger_versioned_publish(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2025, 1, 1),
    later: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Return two daily balance versions: as of ``earlier``, and from all lines, stamped ``later``."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    for version_time, input_df in (
        (earlier, lines.where(loaded_before(earlier))),
        (later, lines),
    ):
        job.publish_balances(
            balances.daily_balances(transactions.cleanse(input_df)),
            format_version_stamp(version_time),
        )
    is_latest = F.col("version") == job.staging.latest(DAILY_BALANCES).stamp
    history_df = job.staging.read_history(DAILY_BALANCES)
    data_columns = history_df.drop("version").columns
    published_df = history_df.select(
        "version", *data_columns, is_latest.alias("is_latest")
    )
    return published_df.withColumns(
        {name: F.col(name).cast("double") for name in balances.DAILY_MONEY_COLUMNS}
    )


def loaded_before(cutoff: datetime) -> Column:
    """Build a filter for lines loaded before ``cutoff``, which is timezone-naive like ``loaded_at``."""
    return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def stage_loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage daily balances from the loaded lines and read them back as a dashboard would."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    daily_df = balances.daily_balances(transactions.cleanse(lines))
    job = LedgerJob(Lake(spark, new_scratch_path(spark, "lake")))
    job.publish_balances(daily_df)
    return job.latest_balances()
