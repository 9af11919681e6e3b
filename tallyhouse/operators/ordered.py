"""Running totals, lag/lead lookups and fills over ordered rows, with handling for skewed keys.

Each result is computed within a slice by a regular window function. For hot keys, the same function
then runs over one summary row per slice, and the carry-over from other slices is merged back in::

    OrderedRows.of(cashflows, ["holder_id"], ["timestamp", "row_id"]).scan(
        paid_in=running_sum(F.col("value")), position=running_row_number()
    ).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import micros
from tallyhouse.operators.slicing import SLICE_COLUMN, slice_hot_keys
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import WriteResult


@dataclass(frozen=True)
class Scan:
    """A window computation over ``value`` that can be evaluated per slice and then merged.

    The first three functions take the name of the column holding the value. ``within_slice``
    computes the result over one slice's window. ``summarize_slice`` aggregates a slice, given the
    sort key. ``across_slices`` turns those summaries into each slice's carry-over. ``merge``
    combines a row's within-slice result with the carry-over, which is null for unsliced keys.
    """

    value: Column
    within_slice: Callable[[str, WindowSpec], Column]
    summarize_slice: Callable[[str, Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` in ascending ``order``, with hot keys split into slices."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_count: int

    @classmethod
    def of(
        cls,
        source: DataFrame | WriteResult,
        keys: Sequence[str],
        order_by: Sequence[str],
        stored: bool = False,
        row_count: int | None = None,
    ) -> "OrderedRows":
        """Create an instance from ``source``. The ``order_by`` columns must be unique within a key.

        The input is read more than once, so a DataFrame is first materialized to scratch storage;
        select only the columns you need. Set ``stored`` to skip this for file-backed input, which
        is then counted unless ``row_count`` (exact or an upper bound) is given.
        """
        if stored:
            row_count = source.count() if row_count is None else row_count
        else:
            materialized = (
                source if isinstance(source, WriteResult) else materialize(source)
            )
            source = materialized.rows
            row_count = materialized.count
        sliced_df, cut_count = slice_hot_keys(source, row_count, keys, order_by)
        return cls(sliced_df, tuple(keys), tuple(order_by), cut_count)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    @property
    def hot_rows(self) -> DataFrame:
        """The rows of the hot keys that were split into slices."""
        return self.sliced.where(F.col(SLICE_COLUMN).isNotNull())

    def where(self, condition: Column) -> "OrderedRows":
        """Filter rows before further scans, preserving the slice assignments."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> "OrderedRows":
        """Add one column per scan. All scans, even in chained calls, share one shuffle and sort."""
        slice_window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        value_cols = {name: scan.value for name, scan in scans.items()}
        scanned_df = self.sliced.withColumns(value_cols).withColumns(
            {
                name: scan.within_slice(name, slice_window)
                for name, scan in scans.items()
            }
        )
        if self.cut_count == 0:
            return replace(self, sliced=scanned_df)

        sort_key = F.struct(*self.order)
        summary_cols = [
            scan.summarize_slice(name, sort_key).alias(name)
            for name, scan in scans.items()
        ]
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_cols = [
            scan.across_slices(name, key_window).alias(name)
            for name, scan in scans.items()
        ]
        carry_df = (
            self.hot_rows.withColumns(value_cols)
            .groupBy(*self.slice_keys)
            .agg(*summary_cols)
            .select(*self.slice_keys, F.struct(*carry_cols).alias("_carried"))
        )
        join_condition = [
            F.col(f"own.{k}").eqNullSafe(F.col(f"carry.{k}")) for k in self.slice_keys
        ]
        joined_df = scanned_df.alias("own").join(
            F.broadcast(carry_df.alias("carry")), join_condition, "left"
        )
        merged_df = joined_df.select("own.*", "_carried").withColumns(
            {
                name: scan.merge(F.col(name), F.col("_carried")[name])
                for name, scan in scans.items()
            }
        )
        return replace(self, sliced=merged_df.drop("_carried"))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_running_scan(
    value: Column, agg_func: Callable, merge_func: Callable
) -> Scan:
    return Scan(
        value,
        within_slice=lambda name, window: agg_func(name).over(_running_frame(window)),
        summarize_slice=lambda name, _: agg_func(name),
        across_slices=lambda name, window: agg_func(name).over(
            _preceding_frame(window)
        ),
        merge=merge_func,
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum, which is null until the first non-null value."""
    return _build_running_scan(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_max(value: Column) -> Scan:
    """Return a scan for the maximum up to and including each row."""
    return _build_running_scan(value, F.max, F.greatest)


def running_row_number() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def _build_key_aggregate_scan(value: Column, agg_func: Callable) -> Scan:
    def aggregate_partition(name: str, window: WindowSpec) -> Column:
        return agg_func(name).over(_unbounded_frame(window))

    return Scan(
        value,
        within_slice=aggregate_partition,
        summarize_slice=lambda name, _: agg_func(name),
        across_slices=aggregate_partition,
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def key_total(value: Column) -> Scan:
    """Return a scan for the sum over all rows of each key."""
    return _build_key_aggregate_scan(value, F.sum)


def key_min(value: Column) -> Scan:
    """Return a scan for the minimum over all rows of each key."""
    return _build_key_aggregate_scan(value, F.min)


def _build_nearest_non_null_scan(
    value: Column, window_func: Callable, agg_func: Callable
) -> Scan:
    return Scan(
        value,
        within_slice=window_func,
        summarize_slice=lambda name, sort_key: agg_func(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
        across_slices=window_func,
        merge=F.coalesce,
    )


def previous_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null value before each row."""
    return _build_nearest_non_null_scan(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        F.max_by,
    )


def next_non_null(value: Column) -> Scan:
    """Return a scan for the first non-null value after each row."""
    # ``lead`` runs in linear time, whereas an unbounded-following frame is recomputed for each row.
    return _build_nearest_non_null_scan(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        F.min_by,
    )


def forward_fill(value: Column) -> Scan:
    """Return a scan that fills nulls with the previous non-null value."""
    return replace(
        previous_non_null(value),
        within_slice=lambda name, window: F.last(name, ignorenulls=True).over(
            _running_frame(window)
        ),
    )


# ---------------------------------------------------------------------------------------------
# Linear interpolation of an irregular time series
# ---------------------------------------------------------------------------------------------


def anchor(timestamp: Column, value: Column) -> Column:
    """Build an anchor point struct (``time``, ``micros``, ``value``), or null for a null value."""
    fields = (
        timestamp.alias("time"),
        micros(timestamp).alias("micros"),
        value.alias("value"),
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def surrounding_anchors(timestamp: Column, value: Column) -> dict[str, Scan]:
    """Return scans for the nearest anchors at or ``before`` each row and strictly ``after`` it."""
    anchor_point = anchor(timestamp, value)
    return {"before": forward_fill(anchor_point), "after": next_non_null(anchor_point)}


def interpolate(timestamp: Column, before: Column, after: Column) -> Column:
    """Linearly interpolate the value at ``timestamp`` between two anchors.

    If ``after`` is null, the earlier value is forward-filled; if ``before`` is null, so is the
    result. Only the delta from the earlier value uses floating point, so observed and
    forward-filled values stay exact.
    """
    fraction = (micros(timestamp) - before["micros"]) / (
        after["micros"] - before["micros"]
    )
    delta = ((after["value"] - before["value"]).cast("double") * fraction).cast(
        "decimal(28,12)"
    )
    return before["value"] + F.coalesce(delta, F.lit(0))


# ---------------------------------------------------------------------------------------------
# Exact order statistics for groups of any size.
#
# Spark's built-in ``median`` holds all of a group's distinct values in a single task's memory.
# ---------------------------------------------------------------------------------------------


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct non-null value, with frequency counts.

    ``equal`` is the value's frequency, ``at_most`` its cumulative frequency, and ``total`` the
    number of non-null values for the key.
    """
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    frequency = F.col("equal")
    ordered = OrderedRows.of(counts_df, keys, [value_col])
    return ordered.scan(at_most=running_sum(frequency), total=key_total(frequency)).rows


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each key's exact ``median`` and its ``total`` count of non-null values.

    For an even count, the median is the mean of the two middle values.
    """
    cumulative_count = F.col("at_most")
    total = F.col("total")
    is_middle_value = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - F.col("equal")) <= total
    )
    return (
        compute_value_ranks(df, keys, value_col)
        .where(is_middle_value)
        .groupBy(*keys, "total")
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
