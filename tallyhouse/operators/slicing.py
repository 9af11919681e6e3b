"""Skew handling: range-partition the ordered rows of hot keys into evenly sized slices.

A window partitioned by key alone sends all of a key's rows to one task. Partitioning by key and
slice spreads them across the cluster, regardless of how they are distributed over time.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.columns import with_binary_search
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import WriteResult

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Maximum number of slice boundaries; the slice size grows with the data to stay within it. This
# bounds the tables that have one row per slice, which makes them safe to broadcast.
MAX_CUTS = 100_000

_SLICES_PER_SHUFFLE_PARTITION = 8
_SAMPLES_PER_SLICE = 16


def slice_hot_keys(
    rows: DataFrame, row_count: int, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a ``_slice`` column and return the DataFrame with the number of slice boundaries.

    ``_slice`` is the 0-based slice index in sort order, or null for a key that fits in one slice.
    """
    rows_per_slice = _compute_rows_per_slice(rows, row_count)
    while row_count > rows_per_slice:
        boundaries = _estimate_slice_boundaries(rows, keys, order_by, rows_per_slice)
        if boundaries.count == 0:
            break
        if boundaries.metrics["total"] <= MAX_CUTS:
            join_condition = [
                F.col(f"own.{key}").eqNullSafe(F.col(f"hot.{key}")) for key in keys
            ]
            joined_df = (
                rows.alias("own")
                .join(F.broadcast(boundaries.rows.alias("hot")), join_condition, "left")
                .select("own.*", "_cuts")
            )
            max_length = boundaries.metrics["most"]
            sliced_df = with_binary_search(
                joined_df, SLICE_COLUMN, F.col("_cuts"), F.struct(*order_by), max_length
            )
            return sliced_df.drop("_cuts"), boundaries.metrics["total"]
        rows_per_slice *= 2
    return rows.withColumn(SLICE_COLUMN, F.lit(None).cast("int")), 0


def _compute_rows_per_slice(rows: DataFrame, row_count: int) -> int:
    conf = rows.sparkSession.conf
    target_slices = _SLICES_PER_SHUFFLE_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(min_rows, math.ceil(row_count / min(target_slices, MAX_CUTS // 2)))


def _estimate_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> WriteResult:
    """Estimate each hot key's slice boundaries: the sort keys that start each slice but the first.

    Sampling is hash-based, so it is deterministic across task retries. The estimate only affects
    how balanced the slices are, never the results.
    """
    sample_interval = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    boundaries_df = (
        rows.where(F.pmod(F.xxhash64(*keys, *order_by), F.lit(sample_interval)) == 0)
        .withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") % (rows_per_slice // sample_interval) == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_cuts"))
    )
    return materialize(
        boundaries_df, total=F.sum(F.size("_cuts")), most=F.max(F.size("_cuts"))
    )
