"""Validate uploaded statement files. Each file is accepted or rejected as a whole."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import statement_time
from tallyhouse.ledger.transactions import with_parsed_time
from tallyhouse.operators.ordered import OrderedRows, previous_non_null
from tallyhouse.session import MAX_BROADCAST_KEYS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.statement_files import (
    FILE_KEY_COLUMNS,
    HEADER_RECORD_NO,
    check_headers,
    filter_data_records,
    get_file_key_columns,
    parse_uploads,
)

LOADED = "loaded"
MALFORMED_TIME = "malformed_time"
# Sized for file names of at most about 1 KB each.
MAX_BROADCAST_NAMES = 50_000
REJECTION_SCHEMA = (
    "file_id bigint, account_id bigint, file_name string, status string, reason string"
)
OUTCOME_SCHEMA = (
    f"{REJECTION_SCHEMA}, records_loaded bigint, "
    "first_datetime timestamp_ntz, last_datetime timestamp_ntz"
)


@dataclass(frozen=True)
class FileValidationResult:
    """Per-file validation outcomes and the records from accepted files."""

    outcomes: DataFrame
    accepted: DataFrame
    counts: dict[str, int]

    @property
    def refused(self) -> DataFrame:
        return refused(self.outcomes)


def refused(outcomes: DataFrame) -> DataFrame:
    """Return the rejected files with their status and rejection reason."""
    rejected_files = outcomes.where(F.col("status") != LOADED)
    return rejected_files.select(*get_file_key_columns(outcomes), "status", "reason")


def validate_files(parsed_files: DataFrame) -> FileValidationResult:
    """Validate parsed statement files, reading their contents only once."""
    rows = materialize(parsed_files).rows
    is_rejected = F.col("status") != LOADED
    outcomes = materialize(
        get_file_outcomes(rows),
        refused=F.count_if(is_rejected),
        spoilt=F.count_if(F.col("status") == MALFORMED_TIME),
        records=F.sum("records_loaded"),
    )
    accepted = filter_data_records(rows)
    # Only files rejected for malformed timestamps have records that need filtering out.
    if malformed_file_count := outcomes.metrics["spoilt"]:
        file_key = get_file_key_columns(rows)
        rejected_keys = outcomes.rows.where(F.col("status") == MALFORMED_TIME).select(
            file_key
        )
        if malformed_file_count <= MAX_BROADCAST_NAMES:
            rejected_keys = F.broadcast(rejected_keys)
        join_condition = [
            F.col(f"record.{name}").eqNullSafe(F.col(f"refusal.{name}"))
            for name in file_key
        ]
        accepted = accepted.alias("record").join(
            rejected_keys.alias("refusal"), join_condition, "anti"
        )
    counts = {
        "files": outcomes.count,
        "files_refused": outcomes.metrics["refused"],
        "records_accepted": outcomes.metrics["records"] or 0,
    }
    return FileValidationResult(outcomes.rows, accepted.drop("file_name"), counts)


def get_file_outcomes(parsed_files: DataFrame) -> DataFrame:
    """Return each file's ``status``, with a ``reason`` if rejected or record stats if loaded."""
    file_key = [
        *get_file_key_columns(parsed_files),
        *{"ledger_currency"}.intersection(parsed_files.columns),
    ]
    size_columns = {"size"}.intersection(parsed_files.columns)
    malformed_record = F.when(
        F.col("malformed_time"), F.struct("record_no", "date_time")
    )
    file_stats = (
        with_parsed_time(parsed_files)
        .groupBy(*file_key)
        .agg(
            *[F.max(name).alias(name) for name in size_columns],
            F.max("fault").alias("fault"),
            F.max("reason").alias("reason"),
            F.min(malformed_record).alias("bad"),
            F.count_if(F.col("record_no") != HEADER_RECORD_NO).alias("records"),
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
        )
    )
    has_malformed_time = F.isnotnull("bad")
    malformed_reason = F.format_string(
        "malformed time in record %d: %s", "bad.record_no", "bad.date_time"
    )
    status = F.coalesce(
        "fault", F.when(has_malformed_time, MALFORMED_TIME), F.lit(LOADED)
    )
    is_loaded = F.col("status") == LOADED
    return file_stats.withColumn("status", status).select(
        *file_key,
        *size_columns,
        "status",
        F.coalesce("reason", F.when(has_malformed_time, malformed_reason)).alias(
            "reason"
        ),
        F.when(is_loaded, F.col("records")).otherwise(0).alias("records_loaded"),
        F.when(is_loaded, F.col("first")).alias("first_datetime"),
        F.when(is_loaded, F.col("last")).alias("last_datetime"),
    )


def with_booking_order(records: DataFrame) -> DataFrame:
    """Add ``booking_no``, which orders a file's records from oldest to newest.

    It equals ``record_no``, negated in files whose timestamps decrease more often than they increase.
    """
    time = F.col("time")
    previous_time = F.col("previous")
    timestamped = records.select(
        *FILE_KEY_COLUMNS, "record_no", statement_time(F.col("date_time")).alias("time")
    )
    descending_files = materialize(
        OrderedRows.of(timestamped, FILE_KEY_COLUMNS, ["record_no"])
        .scan(previous=previous_non_null(time))
        .rows.groupBy(*FILE_KEY_COLUMNS)
        .agg(
            (F.count_if(time < previous_time) > F.count_if(time > previous_time)).alias(
                "newest_first"
            )
        )
        .where(F.col("newest_first"))
    )
    direction = F.when(F.col("newest_first"), -1).otherwise(1)
    lookup_df = (
        F.broadcast(descending_files.rows)
        if descending_files.count <= MAX_BROADCAST_KEYS
        else descending_files.rows
    )
    return (
        records.join(lookup_df, list(FILE_KEY_COLUMNS), "left")
        .withColumn("booking_no", direction * F.col("record_no"))
        .drop("newest_first")
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_statement_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded statement for the required columns and report any that are missing."""
    files = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    return check_headers(files)


def run_refused_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the uploads that the bank job would reject, with the reason for each."""
    files = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    files = parse_uploads(files)
    return refused(get_file_outcomes(files))
