"""Calendar and elapsed-time expressions for timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit returned by ``micros``.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_YEAR = 365 * MICROS_PER_DAY


def micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the epoch, so DST changes never affect durations."""
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("long")


def format_month(day: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring(F.to_date(day).cast("string"), 1, 7)


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day, "EEEE")


def tax_year(timestamp: Column) -> Column:
    """Return the starting calendar year of the timestamp's tax year, which begins on 6 April."""
    year = F.year(timestamp)
    return F.when(
        F.to_date(timestamp) >= F.make_date(year, F.lit(4), F.lit(6)), year
    ).otherwise(year - 1)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null for an empty range."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.when(
        start <= end, F.transform(epoch_days, lambda day: F.date_from_unix_date(day))
    )
