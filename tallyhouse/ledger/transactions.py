"""Transform raw statement lines into typed, categorised, deduplicated transactions."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_malformed, number, statement_time
from tallyhouse.functions.rules import DEFAULT_RULES, Rule, categorize
from tallyhouse.functions.text import strip
from tallyhouse.operators.columns import require_columns, with_column_no_pushdown
from tallyhouse.operators.ordered import OrderedRows, running_row_number
from tallyhouse.operators.selection import first_per_key

LINE_COLUMNS = (
    "account_id",
    "date_time",
    "amount",
    "currency",
    "description",
    "running_balance",
)

TRANSACTION_COLUMNS = (
    "account_id",
    "datetime",
    "amount",
    "running_balance",
    "currency",
    "transaction_type",
    "description",
)
TRANSACTION_SCHEMA = (
    "account_id bigint, datetime timestamp_ntz, amount decimal(18,4), "
    "running_balance decimal(18,4), currency string, transaction_type string, description string"
)

# Lines that match on these columns are duplicates. The timestamp is first for faster sorting.
DEDUP_KEY = ("datetime", "account_id", "amount", "description")

# Sort keys that define the source order of loaded lines and of records read from files.
LINE_ORDER = ("line_id",)
FILE_ORDER = ("file_id", "record_no")
BOOKING_ORDER = ("file_id", "booking_no")

UNDATED_MONTH = 999_999


# Cached because building an expression takes hundreds of JVM calls.
@cache
def _line_column_exprs() -> dict[str, Column]:
    return {
        "datetime": statement_time(F.col("date_time")),
        "malformed_time": is_malformed(F.col("date_time"), F.col("datetime")),
        "amount": number(F.col("amount")),
        "running_balance": number(F.col("running_balance")),
        "_stripped": strip(F.col("description")),
    }


@cache
def _transaction_type_expr(rules: tuple[Rule, ...]) -> Column:
    return categorize(F.col("_stripped"), rules)


def _with_derived_columns(lines: DataFrame, *names: str) -> DataFrame:
    return lines.withColumns({name: _line_column_exprs()[name] for name in names})


def with_parsed_time(lines: DataFrame) -> DataFrame:
    """Add ``datetime`` and a ``malformed_time`` flag for non-blank values that fail to parse."""
    parsed = with_column_no_pushdown(
        lines, "datetime", _line_column_exprs()["datetime"]
    )
    return _with_derived_columns(parsed, "malformed_time")


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``cleanse`` drops because their timestamp cannot be parsed."""
    return with_parsed_time(lines).where(F.col("malformed_time")).select(lines.columns)


def typed_lines(lines: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES) -> DataFrame:
    """Parse and categorise every line, keeping duplicates and malformed timestamps.

    Invalid numbers become null.
    """
    lines = require_columns(lines, LINE_COLUMNS, "statement lines")
    stripped = _with_derived_columns(lines, "_stripped")
    categorized = with_column_no_pushdown(
        stripped, "transaction_type", _transaction_type_expr(tuple(rules))
    )
    parsed = _with_derived_columns(
        with_parsed_time(categorized), "amount", "running_balance"
    )
    return parsed.drop("_stripped", "date_time")


def get_ledger_key_columns(df: DataFrame) -> list[str]:
    """Return the ledger key columns: ``account_id``, plus ``ledger_currency`` if present."""
    return ["account_id", *{"ledger_currency"}.intersection(df.columns)]


def cleanse(
    lines: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    rules: Iterable[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Parse and deduplicate lines, keeping the first in source ``order`` with all its columns.

    Lines are duplicates when their ledger, parsed timestamp, parsed amount and raw description are
    equal (null-safe). Undated lines are kept; lines with a malformed timestamp are dropped.
    """
    lines = require_columns(lines, (*order, *LINE_COLUMNS), "statement lines")
    valid_lines = (
        typed_lines(lines, rules).where(~F.col("malformed_time")).drop("malformed_time")
    )
    # The type is derived from the description. Adding it to the key lets downstream filters be
    # pushed below the shuffle.
    keys = dict.fromkeys(
        [*DEDUP_KEY, *get_ledger_key_columns(lines), "transaction_type"]
    )
    return first_per_key(valid_lines, list(keys), order)


def cleanse_keeping_malformed(
    lines: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the output of ``cleanse`` plus every malformed line, parsing the input only once.

    The ``unparsed`` struct holds the raw timestamp and numbers, and is set only on malformed lines.
    """
    lines = require_columns(lines, (*LINE_ORDER, *LINE_COLUMNS), "statement lines")
    raw_values = F.struct("date_time", "amount", "running_balance")
    has_malformed_time = F.col("malformed_time")
    parsed = typed_lines(lines.withColumn("unparsed", raw_values), rules).withColumns(
        {
            "unparsed": F.when(has_malformed_time, F.col("unparsed")),
            "_apart": F.when(has_malformed_time, F.col("line_id")),
        }
    )
    deduplicated = first_per_key(
        parsed.drop("malformed_time"), (*DEDUP_KEY, "_apart"), LINE_ORDER
    )
    return deduplicated.drop("_apart")


def filter_dated(transactions: DataFrame) -> DataFrame:
    """Keep transactions that have a booking timestamp."""
    return transactions.where(F.col("datetime").isNotNull())


def with_month(transactions: DataFrame) -> DataFrame:
    """Add ``month``, a sequential month index used to sort and prune stored tables."""
    month_index = F.year("datetime") * 12 + F.month("datetime")
    return transactions.withColumn(
        "month", F.coalesce(month_index, F.lit(UNDATED_MONTH))
    )


def is_type(*transaction_types: str) -> Column:
    return F.col("transaction_type").isin(*transaction_types)


def with_chronological_order(
    transactions: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    row_count: int | None = None,
) -> DataFrame:
    """Number each ledger's materialised transactions by time (nulls last), then source order."""
    ledger_key = get_ledger_key_columns(transactions)
    detail_columns = TRANSACTION_COLUMNS[1:]
    rows = transactions.select(
        *order, *ledger_key, *detail_columns, F.isnull("datetime").alias("undated")
    )
    sort_columns = ["undated", "datetime", *order]
    ordered = OrderedRows.of(
        rows, ledger_key, sort_columns, stored=True, row_count=row_count
    )
    return ordered.scan(position=running_row_number()).rows.select(
        *ledger_key, "position", *detail_columns
    )
