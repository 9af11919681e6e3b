"""Cash invested, value and gain time series for each pension pot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_range
from tallyhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    money_label,
    percentage,
    percentage_label,
    classify_sign,
    to_pence,
)
from tallyhouse.operators.ordered import (
    OrderedRows,
    Scan,
    interpolate,
    key_total,
    next_non_null,
    running_row_number,
    running_sum,
    surrounding_anchors,
)
from tallyhouse.operators.selection import first_per_key
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import CASHFLOW, POT_KEY, SNAPSHOT, is_side
from tallyhouse.sources.scratch import materialize

PERFORMANCE_SCHEMA = (
    "holder_id bigint, platform string, timestamp timestamp_ntz, cash_invested decimal(28,2), "
    "pension_value decimal(28,2), imputed_pension_value decimal(28,2), "
    "gain_loss_absolute decimal(28,2), gain_loss_percentage double, "
    "imputed_gain_loss_absolute decimal(28,2), imputed_gain_loss_percentage double"
)
PERFORMANCE_MONEY_COLUMNS = (
    "cash_invested",
    "pension_value",
    "imputed_pension_value",
    "gain_loss_absolute",
    "imputed_gain_loss_absolute",
)


def moments(cleansed: DataFrame, keys: Sequence[str] = POT_KEY) -> DataFrame:
    """Aggregate to one event per pot and timestamp, grouping undated rows under a null timestamp.

    ``flow`` and ``flow_count`` are the sum and count of the cashflow values. ``valuation`` is the
    last non-null snapshot value. ``snapshot_count`` includes snapshots with a null value.
    """
    is_valid = F.isnotnull("timestamp") & F.isnotnull("value")
    flow = F.when(is_valid & is_side(CASHFLOW), F.col("value"))
    return cleansed.groupBy(*keys, "timestamp").agg(
        F.sum(flow).alias("flow"),
        F.count(flow).alias("flow_count"),
        F.max_by("value", F.when(is_valid & is_side(SNAPSHOT), F.col("row_id"))).alias(
            "valuation"
        ),
        F.count_if(is_side(SNAPSHOT)).alias("snapshot_count"),
    )


def valuations(cleansed: DataFrame, keys: Sequence[str] = POT_KEY) -> DataFrame:
    """Return the snapshot ``value`` per pot and timestamp, keeping the last row of duplicates."""
    return (
        cleansed.where(is_side(SNAPSHOT))
        .dropna(subset=["timestamp", "value"])
        .groupBy(*keys, "timestamp")
        .agg(F.max_by("value", "row_id").alias("value"))
    )


def get_latest_valuations(cleansed: DataFrame) -> DataFrame:
    """Return the latest ``pension_value`` and its ``valued_at`` timestamp for each valued pot."""
    return (
        cleansed.where(is_side(SNAPSHOT))
        .dropna(subset=["timestamp", "value"])
        .groupBy(*POT_KEY)
        .agg(
            F.max("timestamp").alias("valued_at"),
            F.max_by("value", F.struct("timestamp", "row_id")).alias("pension_value"),
        )
    )


def _history(
    events: DataFrame, keys: Sequence[str] = POT_KEY, **extra_scans: Scan
) -> DataFrame:
    """Return each pot's events from its first cashflow, with cash invested and adjacent valuations.

    The filter runs after the scans so that a valuation before the first cashflow is still an
    interpolation anchor, and a snapshot with a null timestamp or value still qualifies the pot.
    """
    return (
        OrderedRows.of(events, keys, ["timestamp"])
        .scan(
            cash_invested=running_sum(F.col("flow")),
            pot_snapshots=key_total(F.col("snapshot_count")),
            **surrounding_anchors(F.col("timestamp"), F.col("valuation")),
            **extra_scans,
        )
        .rows.where(F.isnotnull("cash_invested") & (F.col("pot_snapshots") > 0))
        .withColumn("cash_invested", F.col("cash_invested").cast(MONEY_TOTAL_TYPE))
    )


def _imputed_value(at: Column) -> Column:
    """Interpolate between valuations, forward-fill after the last and use cost before the first."""
    return F.coalesce(interpolate(at, F.col("before"), F.col("after")), "cash_invested")


def performance(cleansed: DataFrame, keys: Sequence[str] = POT_KEY) -> DataFrame:
    """Compute cash invested and the actual and imputed value and gain per pot and event time.

    A pot needs both a snapshot and a cashflow. Gain is a simple return on the net amount paid in.
    Imputed values are not adjusted for cashflows, so a payment after the last valuation shows as a
    loss.
    """
    invested = F.col("cash_invested")
    actual = F.col("valuation")
    imputed = F.col("imputed")

    def build_gain_columns(value: Column, prefix: str) -> list[Column]:
        # Cast to nine decimal places so floating-point error cannot affect how exact ties round.
        gain_pct = percentage(value - invested, invested).cast("decimal(38,9)")
        return [
            to_pence(value - invested).alias(f"{prefix}_absolute"),
            F.bround(gain_pct, 2).cast("double").alias(f"{prefix}_percentage"),
        ]

    return (
        _history(moments(cleansed, keys), keys)
        .withColumn("imputed", _imputed_value(F.col("timestamp")))
        .select(
            *keys,
            "timestamp",
            to_pence(invested).alias("cash_invested"),
            to_pence(actual).alias("pension_value"),
            to_pence(imputed).alias("imputed_pension_value"),
            *build_gain_columns(actual, "gain_loss"),
            *build_gain_columns(imputed, "imputed_gain_loss"),
        )
    )


def compute_daily_values(cleansed: DataFrame) -> DataFrame:
    """Compute each pot's cash invested and imputed value at every midnight within its series."""

    def previous_midnight_date(column_name: str) -> Column:
        """Return the date of the last midnight strictly before the column's timestamp."""
        return F.to_date(F.col(column_name) - F.make_dt_interval(secs=F.lit(0.000001)))

    last_day = F.coalesce(previous_midnight_date("next_event"), F.to_date("timestamp"))
    midnight = F.col("date").cast("timestamp_ntz")
    basis = (
        F.when(F.isnull("before"), "cost")
        .when(F.col("before.time") == midnight, "actual")
        .when(F.isnull("after"), "held")
        .otherwise("interpolated")
    )
    return (
        _history(moments(cleansed), next_event=next_non_null(F.col("timestamp")))
        .withColumn(
            "date",
            F.explode(date_range(previous_midnight_date("timestamp") + 1, last_day)),
        )
        .select(
            *POT_KEY,
            "date",
            "cash_invested",
            _imputed_value(midnight).alias("imputed_pension_value"),
            basis.alias("basis"),
        )
    )


def compute_combined_series(cleansed: DataFrame) -> DataFrame:
    """Sum each holder's pots at every timestamp where any of them has an event.

    Each pot is also evaluated at the event times of the holder's other pots. A holder has at most
    one pot per allowed platform, which bounds the fan-out per event.
    """
    events = materialize(moments(cleansed)).rows
    holdings = events.groupBy(F.col("holder_id").alias("owner")).agg(
        F.collect_set("platform").alias("platforms")
    )
    timeline = events.groupBy("holder_id", "timestamp").agg(
        F.collect_set("platform").alias("present")
    )
    missing_platform = F.explode(F.array_except("platforms", "present")).alias(
        "platform"
    )
    # A null-safe join key forces a reshuffle of the aggregate, so Spark can split a skewed holder.
    same_holder = F.col("holder_id").eqNullSafe(F.col("owner"))
    gap_rows = timeline.join(holdings, same_holder, "left").select(
        "holder_id", missing_platform, "timestamp"
    )
    return (
        _history(events.unionByName(gap_rows, allowMissingColumns=True))
        .groupBy("holder_id", "timestamp")
        .agg(
            F.count("*").alias("pot_count"),
            F.sum("cash_invested").alias("cash_invested"),
            F.sum(_imputed_value(F.col("timestamp"))).alias("imputed_pension_value"),
            F.count("snapshot_count").alias("own_events"),
        )
        .where(F.col("own_events") > 0)
        .drop("own_events")
    )


# ---------------------------------------------------------------------------------------------
# Pension dashboard KPIs and chart tables, built from staged performance
# ---------------------------------------------------------------------------------------------


def kpis(performance: DataFrame) -> DataFrame:
    """Return each pot's latest KPIs; value and gain are null if its last event has no valuation."""
    return first_per_key(performance, POT_KEY, [F.desc("timestamp")]).select(
        *POT_KEY,
        "timestamp",
        "pension_value",
        "cash_invested",
        "gain_loss_absolute",
        "gain_loss_percentage",
        money_label(F.col("pension_value")).alias("value_label"),
        money_label(F.col("cash_invested")).alias("invested_label"),
        money_label(F.col("gain_loss_absolute")).alias("gain_label"),
        percentage_label(F.col("gain_loss_percentage")).alias("percentage_label"),
    )


def performance_series(
    performance: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build the chart data for the value and cash invested lines and the signed gain bars.

    Passing ``row_count``, or an upper bound on it, saves a pass over the staged rows.
    """
    metric_columns = [
        "cash_invested",
        "pension_value",
        "imputed_pension_value",
        "gain_loss_absolute",
        "gain_loss_percentage",
    ]
    staged = performance.select(*POT_KEY, "timestamp", *metric_columns)
    ordered = OrderedRows.of(
        staged, POT_KEY, ["timestamp"], stored=True, row_count=row_count
    )
    gain_sign = classify_sign(F.col("gain_loss_absolute")).alias("gain_sign")
    return ordered.scan(position=running_row_number()).rows.select(
        *POT_KEY, "timestamp", "position", *metric_columns, gain_sign
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read a folder of input tables
# ---------------------------------------------------------------------------------------------


def run_pension_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pot's daily cash invested and imputed value."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_platforms = cleansing.get_pension_platforms(known_platforms)
    cleansed = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_platforms
    )
    report = compute_daily_values(cleansed)
    money_columns = ("cash_invested", "imputed_pension_value")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_combined_pension_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each holder's pots into a single time series."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_platforms = cleansing.get_pension_platforms(known_platforms)
    cleansed = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_platforms
    )
    report = compute_combined_series(cleansed)
    money_columns = ("cash_invested", "imputed_pension_value")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )
