"""Recurrences over ordered rows that cannot be expressed with window functions.

Each row represents a function of the previous state, drawn from a family that is closed under
composition. Composition is associative, so slices are processed in parallel and then combined.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedRows
from tallyhouse.operators.slicing import SLICE_COLUMN

_PARAMETER_COLUMNS = ("_a", "_b")


@dataclass(frozen=True)
class _FunctionFamily:
    """A family of two-parameter functions, defined by how to compose and apply them."""

    compose: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]
    apply: Callable[[Column, Column, Column], Column]


_LINEAR = _FunctionFamily(
    compose=lambda first, second: (
        second[0] * first[0],
        second[0] * first[1] + second[1],
    ),
    apply=lambda scale, shift, state: scale * state + shift,
)
_CLAMP = _FunctionFamily(
    compose=lambda first, second: np.minimum(np.maximum(first, second[0]), second[1]),
    apply=lambda low, high, state: F.least(F.greatest(state, low), high),
)


def linear_recurrence(
    ordered: OrderedRows, output_col: str, scale: Column, shift: Column
) -> OrderedRows:
    """Add ``output_col = scale * previous + shift``, with an initial state of 0 for each key.

    ``scale`` and ``shift`` must not be null.
    """
    return _solve_recurrence(
        ordered, output_col, _LINEAR, (scale.cast("double"), shift.cast("double"))
    )


def clamped_recurrence(
    ordered: OrderedRows, output_col: str, low: Column, high: Column
) -> OrderedRows:
    """Add ``output_col = min(max(previous, low), high)``, with an initial state of 0 for each key.

    ``low`` and ``high`` must not be null.
    """
    return _solve_recurrence(
        ordered,
        output_col,
        _CLAMP,
        (F.least(low, high).cast("long"), high.cast("long")),
    )


def _solve_recurrence(
    ordered: OrderedRows,
    output_col: str,
    family: _FunctionFamily,
    parameters: Sequence[Column],
) -> OrderedRows:
    param_cols = dict(zip(_PARAMETER_COLUMNS, parameters))
    a, b = map(F.col, _PARAMETER_COLUMNS)
    df = _compose_prefixes(
        ordered.sliced.withColumns(param_cols),
        ordered.slice_keys,
        ordered.order,
        family,
    )
    initial_state = F.lit(0)
    if ordered.cut_count:
        hot_df = ordered.hot_rows.withColumns(param_cols).select(
            *ordered.slice_keys, *ordered.order, a, b
        )
        slice_summary_df = (
            _compose_prefixes(hot_df, ordered.slice_keys, ordered.order, family)
            .groupBy(*ordered.slice_keys)
            .agg(
                *[
                    F.max_by(parameter, "_position").alias(parameter)
                    for parameter in _PARAMETER_COLUMNS
                ]
            )
        )
        key_window = Window.partitionBy(*ordered.keys).orderBy(SLICE_COLUMN)
        carry_df = _compose_prefixes(
            slice_summary_df, ordered.keys, [SLICE_COLUMN], family
        ).select(
            *ordered.slice_keys,
            F.lag(family.apply(a, b, initial_state)).over(key_window).alias("_start"),
        )
        join_condition = [
            F.col(f"own.{k}").eqNullSafe(F.col(f"carry.{k}"))
            for k in ordered.slice_keys
        ]
        df = (
            df.alias("own")
            .join(F.broadcast(carry_df.alias("carry")), join_condition, "left")
            .select("own.*", "_start")
        )
        initial_state = F.coalesce("_start", initial_state)
    result_df = df.withColumn(output_col, family.apply(a, b, initial_state))
    return replace(
        ordered, sliced=result_df.drop(*_PARAMETER_COLUMNS, "_position", "_start")
    )


def _compose_prefixes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], family: _FunctionFamily
) -> DataFrame:
    """Replace each row's function with the composition of its key's functions up to that row."""
    compose = family.compose

    def compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            params = np.stack([batch[name].to_numpy() for name in _PARAMETER_COLUMNS])
            preceding_in_group = batch["_position"].to_numpy() - 1
            preceding_in_batch = np.minimum(preceding_in_group, np.arange(len(batch)))
            # Hillis-Steele prefix scan: each pass doubles the number of rows a function covers.
            stride = 1
            while (indices := np.flatnonzero(preceding_in_batch >= stride)).size:
                params[:, indices] = compose(
                    params[:, indices - stride], params[:, indices]
                )
                stride *= 2
            if (needs_carry := preceding_in_group > preceding_in_batch).any():
                params[:, needs_carry] = compose(carry, params[:, needs_carry])
            carry = params[:, -1:]
            for name, values in zip(_PARAMETER_COLUMNS, params):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(values)
                )
            yield batch

    window = Window.partitionBy(*keys).orderBy(*order_by)
    numbered_df = df.withColumn("_position", F.row_number().over(window))
    return numbered_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        compose_batches, numbered_df.schema.toNullable()
    )
