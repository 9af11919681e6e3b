"""Column expressions for normalizing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` keeps."""
    # Fast path: most text starts and ends with printable ASCII, so check the first and last bytes.
    starts_printable, ends_printable = (
        text.cast("binary").substr(pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(starts_printable & ends_printable, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def slug(text: Column) -> Column:
    """Lowercase the text and replace each space with an underscore."""
    return F.translate(F.lower(text), " ", "_")


def opening_words(text: Column) -> Column:
    """Return the first two words joined by a space, or an empty string for null or blank text."""
    first_two_words = F.regexp_extract(
        F.coalesce(text, F.lit("")), r"(?U)\S+(?:\s+\S+)?", 0
    )
    return F.regexp_replace(first_two_words, r"(?U)\s+", " ")


def merchant_name(counterparty: Column) -> Column:
    """Lowercase a merchant name and drop extra spaces and any trailing branch number.

    Returns null for a blank name.
    """
    # Most names need neither regex, and a substring check is much cheaper than applying them.
    single_spaced = F.when(
        counterparty.contains("  "), F.regexp_replace(counterparty, " +", " ")
    )
    trimmed = F.trim(single_spaced.otherwise(counterparty))
    without_branch = F.when(
        counterparty.contains(" #"), F.regexp_replace(trimmed, r" #\d+\z", "")
    )
    return F.when(
        F.trim(counterparty) != "", F.lower(without_branch.otherwise(trimmed))
    )


def normalize_currency_code(currency: Column) -> Column:
    """Uppercase the currency code, returning ``unknown`` for null."""
    return F.coalesce(F.upper(currency), F.lit("unknown"))
