"""Exact money arithmetic, rounding and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(28,4)"
ROUNDED_MONEY_TYPE = "decimal(28,2)"


def to_pence(amount: Column) -> Column:
    """Round an exact amount to two decimal places using half-even rounding."""
    return F.bround(amount, 2).cast(ROUNDED_MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning zero if none match."""
    return zero_if_null(F.sum(F.when(condition, amount)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is zero."""
    return 100 * ratio(numerator, denominator)


def exact_ratio_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that compares money ratios exactly. ``denominator`` must be positive.

    Two distinct ratios can round to the same double. The key is the quotient computed by long
    division to 36 decimal places, which is enough to distinguish any ratios of 18-digit amounts.
    """
    dividend, divisor = (
        (amount * 10_000).cast("decimal(38,0)") for amount in (numerator, denominator)
    )
    quotient_parts = []
    for name in ("units", "first_places", "next_places"):
        quotient_parts.append(F.call_function("div", dividend, divisor).alias(name))
        dividend = F.try_multiply(dividend % divisor, F.lit(10**18))
    return F.struct(*quotient_parts)


def classify_sign(value: Column) -> Column:
    """Return ``positive`` for values above zero and ``non_positive`` otherwise, including null."""
    return F.when(value > 0, "positive").otherwise("non_positive")


def money_label(amount: Column, symbol: str = "£") -> Column:
    """Format an amount as ``£1,234.50`` or ``£-15.00``, preserving nulls."""
    return F.concat(F.lit(symbol), F.format_number(amount, 2))


def percentage_label(value: Column) -> Column:
    """Format a percentage as ``13.33%``, preserving nulls."""
    return F.when(value.isNotNull(), F.format_string("%.2f%%", value))
