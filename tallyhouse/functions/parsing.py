"""Strict parsers for statement and worksheet fields.

Each parser returns null for invalid input and never raises. Rows are parsed independently,
so results do not depend on row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE

# Placeholders that CSV tools and spreadsheets write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_YEAR_1678_TO_2261 = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"
_STATEMENT_TIME_PATTERN = (
    rf"^(\d\d?)-(\d\d?)-({_YEAR_1678_TO_2261})( \d\d?:\d\d?:\d\d?\.\d{{1,6}})\z"
)
_PADDED_STATEMENT_TIME_PATTERN = r"^\d\d-\d\d-20\d\d \d\d:\d\d:\d\d\.\d{1,6}\z"
_OPTIONAL_TIME_PATTERN = r"( \d\d?:\d\d?(?::\d\d?)?)?"
_DAY_FIRST_TIME_PATTERN = (
    rf"^(\d\d?)([/.-])(\d\d?)\2({_YEAR_1678_TO_2261}){_OPTIONAL_TIME_PATTERN}\z"
)
_YEAR_FIRST_TIME_PATTERN = (
    rf"^(?:{_YEAR_1678_TO_2261})-\d\d?-\d\d?{_OPTIONAL_TIME_PATTERN}\z"
)

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"^ *{_MANTISSA_PATTERN} *\z"
_EXPONENT_NUMBER_PATTERN = rf"^ *{_MANTISSA_PATTERN}[eE][+-]?\d++ *\z"
_ZERO_THRESHOLD = 1e-5


def statement_time(text: Column) -> Column:
    """Parse a booking time such as ``2-01-2025 9:00:00.25``. Fractional seconds are required."""
    # Fast path: nearly all timestamps are zero-padded, and reordering by position is twice as fast.
    year, month, day, time_of_day = (
        text.substr(*span) for span in ((7, 4), (3, 4), (1, 2), (11, 16))
    )
    year_first = F.when(
        text.rlike(_PADDED_STATEMENT_TIME_PATTERN),
        F.concat(year, month, day, time_of_day),
    ).when(
        text.rlike(_STATEMENT_TIME_PATTERN),
        F.regexp_replace(text, _STATEMENT_TIME_PATTERN, "$3-$2-$1$4"),
    )
    return year_first.try_cast("timestamp_ntz")


def worksheet_time(text: Column) -> Column:
    """Parse a manually entered day-first or year-first date with an optional time of day."""
    year_first = F.regexp_replace(F.trim(text), _DAY_FIRST_TIME_PATTERN, "$4-$3-$1$5")
    return F.regexp_extract(year_first, _YEAR_FIRST_TIME_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )


def number(text: Column) -> Column:
    """Parse plain or scientific notation to four decimal places. ``1,000`` is rejected."""
    # The decimal cast rejects extreme exponents even when the value is zero, as in 0e99.
    zero_if_tiny = F.when(
        F.abs(text.try_cast("double")) < _ZERO_THRESHOLD, F.lit(0).cast(MONEY_TYPE)
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(MONEY_TYPE)).when(
        text.rlike(_EXPONENT_NUMBER_PATTERN),
        zero_if_tiny.otherwise(text.try_cast(MONEY_TYPE)),
    )


def currency_amount(text: Column, symbols: str = "£") -> Column:
    """Parse an amount such as ``-£1,500.00``, ignoring ``symbols`` and thousands separators."""
    return number(F.translate(text, symbols + ",", ""))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether non-empty text failed to parse. Never returns null."""
    return parsed.isNull() & text.isNotNull() & (text != "")


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and common missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)
