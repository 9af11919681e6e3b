"""Handlers for the CLI subcommands. Each takes a Spark session and the parsed arguments."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.rules import DEFAULT_RULES, Rule, rules_from_table
from tallyhouse.ledger import balances
from tallyhouse.ledger.transactions import cleanse
from tallyhouse.pensions import performance
from tallyhouse.pensions.cleansing import create_pension_platforms
from tallyhouse.pensions.workbooks import LANDED
from tallyhouse.plans import (
    conversion,
    exports,
    intake,
    ledger_job,
    nightly_job,
    pension_job,
)
from tallyhouse.plans.ledger_job import DAILY_BALANCES, TRANSACTIONS, LedgerJob
from tallyhouse.plans.merges import (
    DailyBalanceStore,
    TransactionStore,
    ValuationHistory,
)
from tallyhouse.plans.pension_job import CLEANSED_DATASETS, PERFORMANCE, PensionJob
from tallyhouse.sources import statement_files, tables
from tallyhouse.sources.dialects import Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.inventory import build_inventory
from tallyhouse.sources.layers import Lake
from tallyhouse.streaming.files import StatementInbox
from tallyhouse.streaming.ledger import StreamingLedger
from tallyhouse.streaming.pensions import StreamingPensions
from tallyhouse.streaming.runner import read_parquet_stream
from tallyhouse.streaming.views import ALL_VIEWS

log = logging.getLogger(__name__)

SKIPPED_FILES = "skipped_files"
LEDGER_TABLES = {
    "ledger_kpis": balances.kpis,
    "balance_series": balances.balance_series,
    "calendar_heatmap": balances.calendar_heatmap,
}
PENSION_TABLES = {
    "pension_kpis": performance.kpis,
    "performance_series": performance.performance_series,
}
DOMAINS = {"statements": ledger_job.DOMAIN, "workbooks": pension_job.DOMAIN}
EXPORT_DATASETS = (
    TRANSACTIONS,
    DAILY_BALANCES,
    PERFORMANCE,
    *CLEANSED_DATASETS.values(),
)


def ledger(spark: SparkSession, args: Namespace) -> None:
    """Land any new statement files in the raw folder, then run the ledger job on that folder."""
    job = LedgerJob(_build_lake(spark, args))
    if args.statements:
        listing = Listing.of_folder(spark, args.statements)
        landed_count, skipped_df = statement_files.land_exports(listing, job.raw_folder)
        log.info("copied %d new statement files to %s", landed_count, job.raw_folder)
        _report_skipped(skipped_df, _build_lake(spark, args), ledger_job.DOMAIN)
    by_currency = args.by_currency
    if by_currency is None:
        latest_version = next(job.cleansed.versions(TRANSACTIONS), None)
        by_currency = bool(
            args.statements
            or latest_version
            and latest_version.notes.get("by_currency")
        )
    ledger_job.refresh(
        spark,
        args.root,
        args.environment,
        new_uploads=spark.read.parquet(args.uploads) if args.uploads else None,
        stamp=args.stamp,
        rules=_load_rules(spark, args),
        by_currency=by_currency,
        booking_order=args.booking_order,
        dialect=_build_dialect(args),
    )


def take_up(spark: SparkSession, args: Namespace) -> None:
    """Cleanse and stage the bank exports in the raw folder, and report the status of each file."""
    run = intake.ingest_raw_folder(
        spark,
        args.root,
        args.environment,
        stamp=args.stamp,
        rules=_load_rules(spark, args),
        dialect=_build_dialect(args),
        booking_order=args.booking_order,
    )
    _write_or_show(intake.build_file_report(run.cleansed), args)


def raw_changes(spark: SparkSession, args: Namespace) -> None:
    """List files added, resized or deleted in the raw folder since it was last cleansed."""
    job = LedgerJob(_build_lake(spark, args))
    cleansed = job.cleansed.latest(ledger_job.LOADED_FILES)
    _write_or_show(intake.changes_since(cleansed, job.raw_folder), args)


def ledger_lines(spark: SparkSession, args: Namespace) -> None:
    """Cleanse and stage a table of previously loaded statement lines."""
    job = LedgerJob(_build_lake(spark, args), _load_rules(spark, args))
    cleansed = job.cleanse_lines(
        spark.read.parquet(args.lines), args.stamp, args.strict
    )
    job.stage_balances(cleansed.stamp, cleansed)


def repair_ledger(spark: SparkSession, args: Namespace) -> None:
    """Derive missing amounts and balances in a table of statement lines and stage the result."""
    cleansed = cleanse(spark.read.parquet(args.lines))
    LedgerJob(_build_lake(spark, args)).stage_repaired(cleansed, args.stamp)


def merge_statements(spark: SparkSession, args: Namespace) -> None:
    """Merge statement files into the transaction store, optionally seeding it with lines first."""
    store = TransactionStore(_build_lake(spark, args), _load_rules(spark, args))
    if args.lines:
        store.start_from(spark.read.parquet(args.lines))
    if args.statements:
        store.merge(Listing.of_folder(spark, args.statements), _build_dialect(args))
    elif args.uploads:
        store.merge(spark.read.parquet(args.uploads), _build_dialect(args))


def upsert_balances(spark: SparkSession, args: Namespace) -> None:
    """Upsert the stored daily balances from an incremental batch of statement lines."""
    DailyBalanceStore(_build_lake(spark, args), _load_rules(spark, args)).upsert(
        spark.read.parquet(args.lines)
    )


def pensions(spark: SparkSession, args: Namespace) -> None:
    """Run the pension job on the holders' workbooks."""
    job_args = spark, args.root, args.environment
    job_kwargs = {"platforms": _load_platforms(spark, args), "stamp": args.stamp}
    if args.worksheet_rows:
        worksheet_df = spark.read.parquet(args.worksheet_rows)
        pension_job.refresh(*job_args, worksheet_rows=worksheet_df, **job_kwargs)
        return
    run = intake.ingest_workbooks(
        *job_args, folder=args.workbooks, dialect=_build_dialect(args), **job_kwargs
    )
    not_landed_df = run.raw.read(pension_job.SHEET_FILES).where(
        F.col("status") != LANDED
    )
    skipped_df = not_landed_df.select(F.col("file_name").alias("path"), "reason")
    _report_skipped(skipped_df, _build_lake(spark, args), pension_job.DOMAIN)


def pension_copies(spark: SparkSession, args: Namespace) -> None:
    """Cleanse and stage each holder's latest sheet snapshots, or backfill all historical runs."""
    job = _build_pension_job(spark, args)
    sheet_dfs = spark.read.parquet(args.snapshots), spark.read.parquet(args.cashflows)
    if args.backfill:
        job.backfill(*sheet_dfs, args.stamp)
    else:
        cleansed = job.cleanse_copies(*sheet_dfs, args.stamp, args.strict)
        job.stage_performance(cleansed.stamp, cleansed)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the ledger and pension jobs with one version stamp, then reconcile all published data."""
    platforms = _load_platforms(spark, args)
    nightly_job.refresh(
        spark,
        args.root,
        args.environment,
        args.stamp,
        lines=spark.read.parquet(args.lines),
        snapshots=spark.read.parquet(args.snapshots),
        cashflows=spark.read.parquet(args.cashflows),
        platforms=platforms,
        rules=_load_rules(spark, args),
        strict=args.strict,
    )
    _write_or_show(
        nightly_job.compute_control_totals(_build_lake(spark, args), platforms), args
    )


def valuation_history(spark: SparkSession, args: Namespace) -> None:
    """Add valuation sheet snapshots to the stored valuation history."""
    history = ValuationHistory(_build_lake(spark, args), _load_platforms(spark, args))
    history.add(spark.read.parquet(args.snapshots))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build a dashboard table from the latest staged data."""
    if args.table in LEDGER_TABLES:
        df = LEDGER_TABLES[args.table](
            LedgerJob(_build_lake(spark, args)).latest_balances()
        )
    else:
        df = PENSION_TABLES[args.table](
            _build_pension_job(spark, args).latest_performance()
        )
    _write_or_show(df, args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the latest version of a dataset as CSV files."""
    job = LedgerJob(_build_lake(spark, args))
    output_dir = args.output
    dialect = _build_dialect(args)
    if args.dataset == TRANSACTIONS:
        version = job.cleansed.latest(TRANSACTIONS)
        source_order = version.notes["source_order"]
        row_count = version.metrics[TRANSACTIONS]["rows"]
        exports.export_transactions(
            version.read(TRANSACTIONS), output_dir, source_order, dialect, row_count
        )
    elif args.dataset == DAILY_BALANCES:
        exports.export_daily_balances(
            job.staging.read_latest(DAILY_BALANCES), output_dir, dialect
        )
    elif args.dataset == PERFORMANCE:
        exports.export_performance(
            _build_pension_job(spark, args).latest_performance(), output_dir, dialect
        )
    else:
        sheet_df = (
            _build_lake(spark, args)
            .layer(pension_job.DOMAIN, "cleansed")
            .read_latest(args.dataset)
        )
        _, record_count = exports.export_cleansed_sheet(sheet_df, output_dir, dialect)
        log.info("exported %d records of %s", record_count, args.dataset)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Publish a folder of statements or exported sheets with a different separator and encoding."""
    exports_layer = _build_lake(spark, args).layer(DOMAINS[args.kind], "exports")
    target_dialect = Dialect(args.to_separator, args.to_encoding)
    conversion.convert(
        args.input, exports_layer, _build_dialect(args), target_dialect, args.stamp
    )


def versions(spark: SparkSession, args: Namespace) -> None:
    """List the dataset versions in a layer, along with any orphaned files."""
    inventory_df = build_inventory(
        _build_lake(spark, args).layer(args.domain, args.layer)
    )
    _write_or_show(
        inventory_df.orderBy("dataset", F.desc("version"), F.desc("attempt")), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming statement files, statement lines or sheet snapshots."""
    lake = _build_lake(spark, args)

    def read_input_stream(name: str, schema: str) -> DataFrame:
        return read_parquet_stream(
            spark, lake.path("arrivals", name), schema, args.files_per_batch
        )

    if args.source == "files":
        inbox = StatementInbox(lake, _build_dialect(args))
        streaming_query = inbox.follow(args.files_per_batch, args.every)
    elif args.source == "lines":
        lines = read_input_stream("statement_lines", tables.STATEMENT_LINES_SCHEMA)
        streaming_query = StreamingLedger(
            lake, ALL_VIEWS, _load_rules(spark, args)
        ).follow(lines, args.every)
    else:
        streaming_query = StreamingPensions(lake, _load_platforms(spark, args)).follow(
            read_input_stream("asset_snapshots", tables.ASSET_SNAPSHOTS_SCHEMA),
            read_input_stream("pension_cashflows", tables.PENSION_CASHFLOWS_SCHEMA),
            args.every,
        )
    streaming_query.awaitTermination()
    if args.source == "files":
        unprocessed_df = (
            inbox.outstanding().withColumnRenamed("file_name", "path").drop("size")
        )
        _report_skipped(unprocessed_df, lake, ledger_job.DOMAIN)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.root, args.environment, vars(args).get("as_of"))


def _build_dialect(args: Namespace) -> Dialect:
    return Dialect(args.separator, args.encoding or "UTF-8")


def _report_skipped(
    skipped_df: DataFrame, lake: Lake, domain: str, max_logged: int = 20
) -> None:
    """Publish a report of skipped input files and log warnings for the first ``max_logged``."""
    with lake.layer(domain, "reports").publish() as report:
        write_result = report.write(SKIPPED_FILES, skipped_df)
    if write_result.count:
        log.warning(
            "skipped %d files, all listed in %s", write_result.count, write_result.path
        )
        for path, reason in write_result.rows.orderBy("path").take(max_logged):
            log.warning("skipped %s: %s", path, reason)


def _load_rules(spark: SparkSession, args: Namespace) -> tuple[Rule, ...]:
    return (
        rules_from_table(spark.read.parquet(args.rules))
        if args.rules
        else DEFAULT_RULES
    )


def _load_platforms(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.platforms:
        return spark.read.parquet(args.platforms)
    if args.platform:
        return create_pension_platforms(spark, args.platform)
    raise TallyhouseError("name the pension platforms with --platform or --platforms")


def _build_pension_job(spark: SparkSession, args: Namespace) -> PensionJob:
    return PensionJob(_build_lake(spark, args), _load_platforms(spark, args))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
