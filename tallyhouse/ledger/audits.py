"""Data-quality reports over statement lines, transactions and daily balances."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.money import sum_where
from tallyhouse.functions.parsing import is_malformed, number, statement_time
from tallyhouse.ledger import balances
from tallyhouse.ledger.transactions import DEDUP_KEY, cleanse, filter_dated, typed_lines
from tallyhouse.operators.ordered import (
    OrderedRows,
    key_total,
    running_row_number,
    previous_non_null,
)
from tallyhouse.sources.scratch import materialize

# Maps each null-count metric to the column it checks.
NULL_COUNT_COLUMNS = {
    "null_datetimes": "datetime",
    "null_amounts": "amount",
    "null_balances": "running_balance",
}


def null_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions that count null timestamps, amounts and balances."""
    return {
        name: F.count_if(F.isnull(column))
        for name, column in NULL_COUNT_COLUMNS.items()
    }


def negative_day_count_expr() -> Column:
    """Return an aggregate expression that counts days with a negative closing balance."""
    return F.count_if(F.col("closing_balance") < 0)


def audit_nulls(transactions: DataFrame) -> DataFrame:
    """Count each account's transactions with a null timestamp, amount or balance."""
    null_counts = null_count_exprs()
    return transactions.groupBy("account_id").agg(
        F.count("*").alias("transaction_count"),
        *[count.alias(name) for name, count in null_counts.items()],
        (F.greatest(*null_counts.values()) > 0).alias("has_warning"),
    )


def compute_type_distribution(transactions: DataFrame) -> DataFrame:
    """Count each account's transactions by type and rank the types by descending frequency."""
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("transaction_count"), "transaction_type"
    )
    return (
        transactions.groupBy("account_id", "transaction_type")
        .agg(F.count("*").alias("transaction_count"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def audit_negative_balances(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count overdrawn days per account.

    ``accounts`` adds accounts that have no daily rows, and may contain duplicates.
    """
    combined = daily.unionByName(
        accounts.select("account_id"), allowMissingColumns=True
    )
    return combined.groupBy("account_id").agg(
        F.count("date").alias("day_count"),
        negative_day_count_expr().alias("negative_days"),
        F.min("closing_balance").alias("lowest_balance"),
        (F.count("date") == 0).alias("is_empty"),
    )


def count_lines_by_stage(lines: DataFrame) -> DataFrame:
    """Count each account's rows at every stage from raw lines to daily balances, in one pass."""
    line_count = F.col("count")
    has_malformed_time = F.col("malformed_time")
    return (
        typed_lines(lines)
        .groupBy(*DEDUP_KEY, has_malformed_time)
        .count()
        .groupBy("account_id")
        .agg(
            F.sum(line_count).alias("raw_lines"),
            sum_where(has_malformed_time, line_count).alias("malformed_lines"),
            sum_where(~has_malformed_time, line_count - 1).alias("repeated_lines"),
            F.count_if(~has_malformed_time).alias("transaction_count"),
            F.count_if(~has_malformed_time & F.isnull("datetime")).alias(
                "undated_transactions"
            ),
            F.count_distinct(F.to_date("datetime")).alias("daily_rows"),
        )
    )


def compute_arrival_lag(lines: DataFrame, grace_days: int = 14) -> DataFrame:
    """Compute transaction arrival lag per account and booking month.

    A transaction is late if it was first loaded more than ``grace_days`` after month end.
    ``complete_at`` is when the month's last new transaction arrived; duplicates do not affect it.
    """
    first_seen = F.col("first_seen")
    return (
        filter_dated(typed_lines(lines))
        .groupBy(*DEDUP_KEY)
        .agg(F.min("loaded_at").alias("first_seen"))
        .groupBy("account_id", format_month("datetime").alias("month"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(
                F.datediff(first_seen, F.last_day("datetime")) > grace_days
            ).alias("late"),
            F.max(F.datediff(first_seen, "datetime")).alias("longest_wait_days"),
            F.max(first_seen).alias("complete_at"),
        )
    )


def find_parse_errors(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank timestamp or numeric value that fails to parse."""
    parsers = {"date_time": statement_time, "amount": number, "running_balance": number}
    malformed_values = {
        name: F.when(is_malformed(F.col(name), parse(F.col(name))), F.col(name))
        for name, parse in parsers.items()
    }
    return (
        lines.withColumns(malformed_values)
        .unpivot(["line_id", "account_id"], list(parsers), "field", "raw_text")
        .where(F.isnotnull("raw_text"))
        .select("line_id", "field", "account_id", "raw_text")
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines dropped by deduplication, with flags that suggest a distinct payment."""
    detail_columns = ("line_id", "statement_id", "running_balance", "txn_ref")
    valid_lines = (
        typed_lines(lines)
        .where(~F.col("malformed_time"))
        .select(*DEDUP_KEY, *detail_columns)
    )
    rows = materialize(valid_lines).rows
    duplicate_groups = (
        rows.groupBy(*DEDUP_KEY)
        .agg(
            F.min(F.struct(*detail_columns)).alias("kept"), F.count("*").alias("copies")
        )
        .where(F.col("copies") > 1)
    )
    kept_line = F.col("kept")
    join_condition = [
        F.col(f"line.{key}").eqNullSafe(F.col(f"first.{key}")) for key in DEDUP_KEY
    ]
    return (
        rows.alias("line")
        .join(duplicate_groups.alias("first"), join_condition)
        .select("line.*", "kept", "copies")
        .where(F.col("line_id") != kept_line.line_id)
        .select(
            "line_id",
            "account_id",
            kept_line.line_id.alias("kept_line_id"),
            (F.col("statement_id") == kept_line.statement_id).alias("same_statement"),
            (~F.col("running_balance").eqNullSafe(kept_line.running_balance)).alias(
                "balance_differs"
            ),
            F.coalesce(F.col("txn_ref") != kept_line.txn_ref, F.lit(False)).alias(
                "ref_differs"
            ),
        )
    )


def find_balance_mismatches(transactions: DataFrame) -> DataFrame:
    """Return transactions whose balance differs from the expected balance by at least 0.01.

    The expected balance is the previous running balance plus the transaction amount.
    """
    rows = filter_dated(transactions).select(
        "line_id", "account_id", "datetime", "amount", "running_balance"
    )
    ordered = OrderedRows.of(rows, ["account_id"], ["datetime", "line_id"])
    expected_balance = F.col("previous.running_balance") + F.col("amount")
    return (
        ordered.scan(previous=previous_non_null(F.struct("line_id", "running_balance")))
        .rows.select(
            "line_id",
            "account_id",
            "datetime",
            F.col("previous.line_id").alias("previous_line_id"),
            expected_balance.alias("expected_balance"),
            "running_balance",
            (F.col("running_balance") - expected_balance).alias("difference"),
        )
        .where(F.abs("difference") * 100 >= 1)
    )


def booking_order(lines: DataFrame) -> DataFrame:
    """Number each statement's lines in booking order, allowing for newest-first exports.

    A statement is newest-first if its timestamps decrease more often than they increase, in which
    case ties are broken by descending ``line_id``. Lines without a valid timestamp sort last.
    """
    statement_keys = ["account_id", "statement_id"]
    time = F.col("time")
    previous_time = F.col("previous")
    parsed = lines.select(
        "line_id", *statement_keys, statement_time(F.col("date_time")).alias("time")
    )
    descending_score = (
        F.when(time < previous_time, 1).when(time > previous_time, -1).otherwise(0)
    )
    with_direction = (
        OrderedRows.of(parsed, statement_keys, ["line_id"])
        .scan(previous=previous_non_null(time))
        .scan(net_falls=key_total(descending_score))
        .rows.withColumn("newest_first", F.col("net_falls") > 0)
    )
    tie_break = F.when(F.col("newest_first"), F.bitwise_not("line_id")).otherwise(
        F.col("line_id")
    )
    output_columns = ("line_id", *statement_keys, "newest_first")
    rows = with_direction.select(
        *output_columns, time.isNull().alias("untimed"), time, tie_break.alias("tie")
    )
    ordered = OrderedRows.of(rows, statement_keys, ["untimed", "time", "tie"])
    return ordered.scan(position=running_row_number()).rows.select(
        *output_columns, "position"
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from data_dir
# ---------------------------------------------------------------------------------------------


def run_statement_line_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each statement's lines in booking order, allowing for newest-first exports."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return booking_order(lines)


def run_statement_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statement timestamps and numeric values that fail to parse."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return find_parse_errors(lines)


def run_transaction_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's transactions with a null timestamp, amount or balance."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return audit_nulls(cleanse(lines))


def run_transaction_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's transactions by type and rank the types by descending frequency."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return compute_type_distribution(cleanse(lines))


def run_negative_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overdrawn days for every known account, flagging accounts with no daily rows."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    account_ids = spark.read.parquet(f"{data_dir}/accounts.parquet").select(
        "account_id"
    )
    daily = balances.daily_balances(cleanse(lines))
    all_account_ids = account_ids.union(lines.select("account_id"))
    report = audit_negative_balances(daily, all_account_ids)
    return report.withColumn("lowest_balance", F.col("lowest_balance").cast("double"))


def run_ledger_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's rows at every stage from the raw layer to daily balances."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return count_lines_by_stage(lines)


def run_statement_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's transaction arrival lag and when its data became complete."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return compute_arrival_lag(lines)


def run_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line dropped by deduplication, with the ID of the line that was kept."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return find_duplicate_lines(lines)


def run_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions whose running balance does not reconcile with the previous one."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = find_balance_mismatches(cleanse(lines))
    money_columns = ("expected_balance", "running_balance", "difference")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )
