"""First-match rules for categorizing transactions by description."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CATEGORY = "other"


@dataclass(frozen=True)
class Rule:
    """Assigns ``category`` by an ``equals``, ``prefix`` or ``contains`` match on a literal."""

    match_kind: str
    match_text: str
    category: str


# The bank's description text for each transaction type, in priority order.
DEFAULT_RULES = (
    Rule("equals", "GBP Assets service fee", "fee"),
    Rule("prefix", "Received money", "transfer_in"),
    Rule("prefix", "Sent money", "transfer_out"),
    Rule("prefix", "Card transaction", "card"),
    Rule("prefix", "Bank Charges for", "fee"),
)


def rules_from_table(rules_df: DataFrame) -> tuple[Rule, ...]:
    """Collect the rules for the transaction types summed in daily flows, ordered by ``rule_no``.

    These are compiled into a single expression. ``recategorize`` handles finer-grained categories.
    """
    is_type_rule = F.col("category").isin(*{rule.category for rule in DEFAULT_RULES})
    type_rules_df = rules_df.where(is_type_rule).select(
        "rule_no", "match_kind", "match_text", "category"
    )
    return tuple(Rule(*fields) for _, *fields in sorted(type_rules_df.collect()))


def matches_rule(text: Column, rule: Rule) -> Column:
    """Check for a literal, case-sensitive match. An unknown ``match_kind`` never matches."""
    if rule.match_kind == "equals":
        return text == rule.match_text
    if rule.match_kind == "prefix":
        return text.startswith(rule.match_text)
    if rule.match_kind == "contains":
        return text.contains(rule.match_text)
    return F.lit(False)


def categorize(text: Column, rules: Iterable[Rule] = DEFAULT_RULES) -> Column:
    """Return the category of the first matching rule, or ``other`` if none matches."""
    candidates = [F.when(matches_rule(text, rule), rule.category) for rule in rules]
    return F.coalesce(*candidates, F.lit(DEFAULT_CATEGORY))


def list_categories(rules: Iterable[Rule] = DEFAULT_RULES) -> list[str]:
    """List every category that ``categorize`` can return, in alphabetical order."""
    return sorted({rule.category for rule in rules} | {DEFAULT_CATEGORY})
