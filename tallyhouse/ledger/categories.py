"""Categorise transactions with a rule table and identify gaps in rule coverage."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import DEFAULT_CATEGORY, Rule, matches_rule
from tallyhouse.functions.text import opening_words, strip
from tallyhouse.ledger.transactions import cleanse, is_type
from tallyhouse.operators.columns import with_binary_search, with_column_no_pushdown
from tallyhouse.sources.scratch import materialize

RULES_PER_PASS = 500

# Appending this byte to a rule's text gives the exclusive upper bound of the byte range it matches.
_RANGE_END_SUFFIXES = {"equals": b"\x00", "prefix": b"\xff"}


def recategorize(
    transactions: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Assign each transaction the ``category`` of the matching rule with the lowest ``rule_no``.

    The rules are compiled into expressions, so matching needs no shuffle. They are fetched and
    applied in batches of ``rules_per_pass``, one pass per batch.
    """
    rows = transactions.select(
        "line_id",
        "account_id",
        "transaction_type",
        strip(F.col("description")).alias("text"),
        F.lit(None).cast("long").alias("rule_no"),
    )
    rule_rows = rules.select(
        "rule_no", "match_kind", "match_text", "category"
    ).toLocalIterator()
    remaining_rules = ((rule_no, Rule(*fields)) for rule_no, *fields in rule_rows)
    batch = dict(islice(remaining_rules, rules_per_pass))
    while batch:
        rows = _apply_rules(rows, batch)
        if batch := dict(islice(remaining_rules, rules_per_pass)):
            rows = materialize(rows).rows
    return rows.join(rules.select("rule_no", "category"), "rule_no", "left").select(
        "line_id",
        "account_id",
        "transaction_type",
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        "rule_no",
    )


def _apply_rules(rows: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Set ``rule_no`` to the minimum of its current value and the rule numbers matching ``text``.

    Each exact or prefix rule matches a contiguous range of strings in byte order. The lowest
    matching rule between consecutive range boundaries is precomputed on the driver, so each row
    needs only a binary search over the boundaries.
    """
    ranges = [
        (
            rule_no,
            rule.match_text.encode(),
            rule.match_text.encode() + _RANGE_END_SUFFIXES[rule.match_kind],
        )
        for rule_no, rule in rules.items()
        if rule.match_kind in _RANGE_END_SUFFIXES
    ]
    boundaries = sorted(
        {b"", *(boundary for _, *bounds in ranges for boundary in bounds)}
    )
    interval_rule_nos = [
        min(
            (rule_no for rule_no, low, high in ranges if low <= boundary < high),
            default=None,
        )
        for boundary in boundaries
    ]
    text = F.col("text")
    rows = with_binary_search(
        rows, "_edge", F.lit(boundaries), text.cast("binary"), len(boundaries)
    )
    range_match = F.get(
        F.lit(interval_rule_nos).cast("array<bigint>"), F.col("_edge") - 1
    )
    non_range_matches = [
        F.when(matches_rule(text, rule), rule_no)
        for rule_no, rule in rules.items()
        if rule.match_kind not in _RANGE_END_SUFFIXES
    ]
    min_rule_no = F.least("rule_no", range_match, *non_range_matches)
    return with_column_no_pushdown(rows, "rule_no", min_rule_no).drop("_edge")


def summarize_uncategorized_patterns(transactions: DataFrame) -> DataFrame:
    """Aggregate uncategorised transactions by the first two words of their description."""
    return (
        transactions.where(is_type(DEFAULT_CATEGORY))
        .groupBy(opening_words(F.col("description")).alias("opening_words"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_recategorize_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise every transaction using the configurable rule table."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    rules = spark.read.parquet(f"{data_dir}/category_rules.parquet")
    return recategorize(cleanse(lines), rules)


def run_uncategorized_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the opening words of descriptions that match no default rule."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return summarize_uncategorized_patterns(cleanse(lines))
