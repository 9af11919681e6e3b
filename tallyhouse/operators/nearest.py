"""Previous-greater-element search over ordered rows, without an all-pairs comparison."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.ordered import OrderedRows
from tallyhouse.operators.slicing import SLICE_COLUMN
from tallyhouse.sources.scratch import materialize


def find_previous_greater(
    ordered: OrderedRows, is_probe: Column, value: Column, row_id: Column
) -> DataFrame:
    """Match each probe row to the latest earlier non-probe row of its key with a greater ``value``.

    ``value`` must be a non-null integer, and ``row_id`` a fixed-length integer array that identifies
    a row and sorts in row order. Returns the ``probe`` and ``match`` row IDs of each match.

    The search within each slice is vectorized per batch, using binary lifting over range maxima.
    Probes of a hot key are also copied to the end of the latest earlier slice with a greater value.
    """
    df = ordered.sliced.select(
        *ordered.slice_keys,
        is_probe.alias("_probe"),
        value.alias("_size"),
        row_id.alias("_label"),
    )
    if ordered.cut_count:
        df = df.unionByName(_route_probes_to_earlier_slices(df, ordered))
    slice_window = Window.partitionBy(*ordered.slice_keys).orderBy("_label")
    row_id_type = df.schema["_label"].dataType
    matches_df = (
        df.withColumn("_opens", F.row_number().over(slice_window) == 1)
        .sortWithinPartitions(*ordered.slice_keys, "_label")
        .select("_opens", "_probe", "_size", "_label")
        .mapInArrow(
            _search_batches,
            StructType().add("probe", row_id_type).add("match", row_id_type),
        )
    )
    return matches_df.groupBy("probe").agg(F.max("match").alias("match"))


def _route_probes_to_earlier_slices(df: DataFrame, ordered: OrderedRows) -> DataFrame:
    """Copy each hot-key probe to the latest earlier slice with a greater value, by binary lifting.

    For each slice, ``peak_k`` is the maximum value over the 2^k slices ending at it. Starting from
    the preceding slice, a probe skips backwards over each such range that has no greater value.
    """
    hot_df = df.where(F.col(SLICE_COLUMN).isNotNull())
    powers = range(ordered.cut_count.bit_length())
    key_window = Window.partitionBy(*ordered.keys).orderBy(SLICE_COLUMN)
    slices_df = (
        hot_df.groupBy(*ordered.slice_keys)
        .agg(F.max(F.when(~F.col("_probe"), F.col("_size"))).alias("peak_0"))
        .withColumn("_place", F.row_number().over(key_window) - 2)
    )
    for power in powers[:-1]:
        range_max = F.col(f"peak_{power}")
        next_range_max = F.greatest(
            range_max, F.lag(range_max, 2**power).over(key_window)
        )
        slices_df = slices_df.withColumn(f"peak_{power + 1}", next_range_max)
    slices_df = materialize(slices_df).rows
    entry = F.struct(SLICE_COLUMN, *[f"peak_{power}" for power in powers])
    sparse_table_df = slices_df.groupBy(*ordered.keys).agg(
        F.sort_array(F.collect_list(entry)).alias("_peaks")
    )
    positions_df = slices_df.select(*ordered.slice_keys, "_place")

    slice_condition = [
        F.col(f"probe.{k}").eqNullSafe(F.col(f"slice.{k}")) for k in ordered.slice_keys
    ]
    key_condition = [
        F.col(f"probe.{k}").eqNullSafe(F.col(f"whole.{k}")) for k in ordered.keys
    ]
    probes_df = (
        hot_df.where(F.col("_probe"))
        .alias("probe")
        .join(F.broadcast(positions_df.alias("slice")), slice_condition, "left")
        .join(F.broadcast(sparse_table_df.alias("whole")), key_condition, "left")
        .select("probe.*", "_place", "_peaks")
    )
    position = F.col("_place")
    for power in reversed(powers):
        has_greater = F.get("_peaks", position)[f"peak_{power}"] > F.col("_size")
        probes_df = probes_df.withColumn(
            "_place", position - F.when(has_greater, 0).otherwise(2**power)
        )
    routed_df = probes_df.withColumn(
        SLICE_COLUMN, F.get("_peaks", position)[SLICE_COLUMN]
    ).select(df.columns)
    return with_column_no_pushdown(routed_df, SLICE_COLUMN, F.col(SLICE_COLUMN)).where(
        F.col(SLICE_COLUMN).isNotNull()
    )


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each batch's probes at once, carrying a monotonic stack of candidates to the next."""
    carryover, sentinel = [], np.iinfo(np.int64).min
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_slice_start, is_probe, values = (
            np.array(column) for column in rows.columns[:3]
        )
        slice_starts = np.maximum.accumulate(
            np.where(is_slice_start, np.arange(len(rows)), 0)
        )

        # sparse_table[k][i] is the maximum non-probe value among the 2^k rows ending at row i.
        sparse_table = [np.where(is_probe, sentinel, values.astype(np.int64))]
        while (span := 2 ** (len(sparse_table) - 1)) < len(rows):
            prev_level = sparse_table[-1]
            sparse_table.append(
                np.r_[
                    prev_level[:span], np.maximum(prev_level[span:], prev_level[:-span])
                ]
            )

        probe_indices = np.flatnonzero(is_probe)
        match_indices = probe_indices - 1
        for power, range_max in reversed(list(enumerate(sparse_table))):
            match_indices -= 2**power * (
                range_max[np.maximum(match_indices, 0)] <= values[probe_indices]
            )
        has_match = match_indices >= slice_starts[probe_indices]
        row_ids = [
            rows["_label"].take(indices[has_match])
            for indices in (probe_indices, match_indices)
        ]
        yield pa.record_batch(row_ids, names=["probe", "match"])

        last_slice_values = sparse_table[0][slice_starts[-1] :]
        suffix_max = np.r_[
            np.maximum.accumulate(last_slice_values[::-1])[::-1][1:], sentinel
        ]
        carryover = [rows[slice_starts[-1] :].filter(last_slice_values > suffix_max)]
