"""Per-key row selection: top N, deduplication and latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``limit`` rows per map
    task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key. Unlike ``dropDuplicates``, this keeps the first row in sort order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return all rows that have their key's maximum ``version_col``."""
    latest_df = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    # Null-safe join keys force a reshuffle of the aggregate, so Spark can split skewed partitions.
    is_latest = [
        F.col(f"own.{key}").eqNullSafe(F.col(f"latest.{key}"))
        for key in (*keys, version_col)
    ]
    return df.alias("own").join(latest_df.alias("latest"), is_latest, "semi")
