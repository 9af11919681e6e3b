"""Cleanse the raw valuation and cashflow sheets into typed rows for pension platforms.

Valuations and cashflows are unioned into one table, with ``side`` as the discriminator column, so
that they share every scan, shuffle and sort.
"""

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import currency_amount, is_malformed, worksheet_time
from tallyhouse.functions.text import slug
from tallyhouse.operators.columns import require_columns, with_column_no_pushdown
from tallyhouse.operators.selection import latest_per_key

SNAPSHOT, CASHFLOW = "snapshot", "cashflow"
POT_KEY = ("holder_id", "platform")
RAW_COLUMNS = (
    "row_id",
    "holder_id",
    "version_stamp",
    "platform",
    "time_text",
    "value_text",
)


def is_side(side: str) -> Column:
    return F.col("side") == side


def union_sides(
    snapshots: DataFrame | None = None, cashflows: DataFrame | None = None
) -> DataFrame:
    """Union the given tables by name, adding a ``side`` column. Missing columns are set to null."""
    dfs_by_side = {SNAPSHOT: snapshots, CASHFLOW: cashflows}
    tagged_dfs = [
        df.select(F.lit(side).alias("side"), "*")
        for side, df in dfs_by_side.items()
        if df is not None
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def get_latest_sheet_versions(
    snapshots: DataFrame | None = None, cashflows: DataFrame | None = None
) -> DataFrame:
    """Union each holder's latest version of each sheet. The two may come from different runs."""

    def get_latest_version(raw_df: DataFrame | None) -> DataFrame | None:
        if raw_df is None:
            return None
        raw_df = require_columns(raw_df, RAW_COLUMNS, "raw sheet copies")
        return latest_per_key(raw_df, ["holder_id"], "version_stamp")

    return union_sides(get_latest_version(snapshots), get_latest_version(cashflows))


def get_pension_platforms(platforms: DataFrame) -> DataFrame:
    """Return the names of the platforms that the pension jobs accept."""
    return platforms.where(F.col("asset_class") == "pension").select("platform")


def create_pension_platforms(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a platform lookup table from a list of names, for callers that do not have one."""
    platform = F.explode(F.lit(sorted(set(names)))).alias("platform")
    return spark.range(1).select(platform, F.lit("pension").alias("asset_class"))


def with_slug_folder(df: DataFrame) -> DataFrame:
    """Add ``platform_slug`` and ``slug_folder``, the name of the platform's output directory.

    The two differ only for non-ASCII slugs. Their directory names are percent-encoded, because a
    JVM running in the plain C locale cannot open non-ASCII paths.
    """
    slug_col = F.col("platform_slug")
    folder = F.when(F.octet_length(slug_col) == F.length(slug_col), slug_col).otherwise(
        F.url_encode(slug_col)
    )
    slug_df = df.withColumn("platform_slug", slug(F.col("platform")))
    return slug_df.withColumn("slug_folder", folder)


# Cached because building these expressions takes hundreds of calls into the JVM.
@cache
def _build_parse_expressions() -> tuple[Column, Column, Column]:
    time_text = F.col("time_text")
    malformed_time = is_malformed(F.trim(time_text), F.col("timestamp"))
    return (
        worksheet_time(time_text),
        currency_amount(F.col("value_text")),
        malformed_time,
    )


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Add ``timestamp``, ``value`` and ``malformed_time``. Blank or invalid text parses to null."""
    timestamp, value, malformed_time = _build_parse_expressions()
    timestamped_df = with_column_no_pushdown(df, "timestamp", timestamp)
    return timestamped_df.withColumns(
        {"value": value, "malformed_time": malformed_time}
    )


def get_cleansed_columns(df: DataFrame) -> list[str]:
    """Return the cleansed column names for raw or typed input. Extra columns pass through."""
    leading_cols = ["side", "row_id", *POT_KEY, "timestamp", "value"]
    known_cols = {
        *leading_cols,
        "time_text",
        "value_text",
        "token_amount",
        "malformed_time",
    }
    return leading_cols + [name for name in df.columns if name not in known_cols]


def cleanse(df: DataFrame, allowed_df: DataFrame) -> DataFrame:
    """Parse the rows for the platforms in ``allowed_df``, dropping those with a malformed time.

    Duplicates and rows with a blank time are kept, and extra columns pass through.
    """
    valid_df = with_typed_columns(df.join(allowed_df, "platform", "semi")).where(
        ~F.col("malformed_time")
    )
    return valid_df.select([F.col(f"`{name}`") for name in get_cleansed_columns(df)])
