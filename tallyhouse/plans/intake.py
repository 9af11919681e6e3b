"""Ingest bank statement exports from the raw folder, and exported worksheets.

There is no uploads table, so ownership is parsed from file paths. Every file found is either loaded
or reported with the reason it was not. The source folders are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.rules import DEFAULT_RULES, Rule
from tallyhouse.pensions.workbooks import LANDED, SHEET_NAMES
from tallyhouse.plans import ledger_job, pension_job
from tallyhouse.plans.ledger_job import TRANSACTIONS, LedgerRun
from tallyhouse.plans.pension_job import (
    FAILED_WORKBOOKS,
    SHEET_FILES,
    PensionJob,
    PensionRun,
)
from tallyhouse.sources import statement_files, workbooks
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.layers import (
    DEFAULT_ENVIRONMENT,
    Lake,
    Version,
    next_version_stamp,
)
from tallyhouse.sources.scratch import materialize, scratch_scope


def ingest_raw_folder(
    spark: SparkSession,
    root: str,
    environment: str = DEFAULT_ENVIRONMENT,
    *,
    stamp: str | None = None,
    rules: Sequence[Rule] | DataFrame = DEFAULT_RULES,
    dialect: Dialect = COMMA_UTF8,
    booking_order: bool = False,
) -> LedgerRun:
    """Cleanse and stage the ``statement_<number>_<CURRENCY>_<first day>_<last day>.csv`` files.

    Each account number and currency pair is a ledger. Its ``account_id`` is the number as a string,
    so leading zeros are significant. Transactions are deduplicated across files, keeping the one
    from the first file by name. See ``ledger_job.refresh`` for failure and restart behaviour.
    """
    return ledger_job.refresh(
        spark,
        root,
        environment,
        stamp=stamp,
        rules=rules,
        by_currency=True,
        booking_order=booking_order,
        dialect=dialect,
        naming=statement_files.bank_named,
    )


def build_file_report(cleansed: Version) -> DataFrame:
    """Report the load status of every file in the raw folder when this version was cleansed.

    ``kept_count`` is how many of a file's ``records_loaded`` remain after deduplication, and
    ``kept_amount`` is their total amount.
    """
    by_file = cleansed.read(TRANSACTIONS).groupBy(*statement_files.FILE_KEY_COLUMNS)
    totals = by_file.agg(
        F.count("*").alias("kept_count"), F.sum("amount").alias("kept_amount")
    )
    files = ledger_job.raw_files(cleansed).join(
        totals, list(statement_files.FILE_KEY_COLUMNS), "left"
    )
    by_currency = "ledger_currency" in files.columns
    return files.select(
        "file_name",
        F.col("account_id").cast("string").alias("account_number"),
        (F.col("ledger_currency") if by_currency else F.lit(None).cast("string")).alias(
            "currency"
        ),
        "status",
        "reason",
        "records_loaded",
        zero_if_null("kept_count").alias("kept_count"),
        zero_if_null("kept_amount").alias("kept_amount"),
    )


def changes_since(cleansed: Version, raw_folder: str) -> DataFrame:
    """Return the raw files that are ``new``, ``resized`` or ``gone`` since a version was cleansed.

    No files are opened, so this is a cheap freshness check for the published data.
    """
    previous = ledger_job.raw_files(cleansed).select(
        "file_name", F.col("size").alias("size_then")
    )
    current = Listing.of_folder(cleansed.layer.spark, raw_folder).files
    change = (
        F.when(F.isnull("size_then"), "new")
        .when(F.isnull("size"), "gone")
        .when(F.col("size") != F.col("size_then"), "resized")
    )
    return (
        previous.join(current, "file_name", "full")
        .withColumn("change", change)
        .dropna(subset="change")
    )


def ingest_workbooks(
    spark: SparkSession,
    root: str,
    environment: str = DEFAULT_ENVIRONMENT,
    *,
    folder: str,
    platforms: DataFrame,
    stamp: str | None = None,
    dialect: Dialect = COMMA_UTF8,
) -> PensionRun:
    """Run the pension job over ``<folder>/<holder_id>/<sheet name>.csv`` files.

    Each file's status is published atomically with its rows in the raw version. Restarting with the
    ``stamp`` of a run that already published its raw version does not re-read the folder.
    """
    lake = Lake(spark, root, environment)
    job = PensionJob(lake, platforms)
    stamp = stamp or next_version_stamp(job.raw, job.cleansed, job.staging)
    if not (raw := job.raw.find(SHEET_FILES, stamp)):
        with scratch_scope():
            rows, files = workbooks.read_exported_workbooks(spark, folder, dialect)
            raw = pension_job.land_workbooks(lake, materialize(rows).rows, stamp, files)
    return job.complete_run(raw)


def build_sheet_report(run: PensionRun) -> DataFrame:
    """Report the status of every file in an ``ingest_workbooks`` run, from decoding to cleansing.

    A landed file is ``loaded``, or ``failed_workbook`` if either sheet failed validation.
    ``kept_count`` is the number of its records on pension platforms, and ``kept_value`` is their
    total value.
    """
    failure_reason = F.min(F.concat_ws(": ", "sheet_name", "reason")).alias("fault")
    failures = (
        run.cleansed.read(FAILED_WORKBOOKS).groupBy("holder_id").agg(failure_reason)
    )
    totals = (
        pension_job.read_sides(
            run.cleansed.layer, pension_job.CLEANSED_DATASETS, run.cleansed
        )
        .groupBy("holder_id", F.col("side").alias("sheet_name"))
        .agg(F.count("*").alias("kept_count"), F.sum("value").alias("kept_value"))
        .replace(SHEET_NAMES, subset=["sheet_name"])
    )
    is_landed = F.col("status") == LANDED
    cleansing_status = F.when(F.isnull("fault"), "loaded").otherwise("failed_workbook")
    files = run.raw.read(SHEET_FILES).join(failures, "holder_id", "left")
    return files.join(totals, ["holder_id", "sheet_name"], "left").select(
        "file_name",
        "holder_id",
        "sheet_name",
        "encoding",
        F.when(is_landed, cleansing_status).otherwise(F.col("status")).alias("status"),
        F.coalesce("reason", "fault").alias("reason"),
        "records_landed",
        zero_if_null("kept_count").alias("kept_count"),
        zero_if_null("kept_value").alias("kept_value"),
    )
