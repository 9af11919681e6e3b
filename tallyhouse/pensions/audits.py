"""Data-quality reports over the valuation and cashflow sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.parsing import is_malformed
from tallyhouse.operators.ordered import (
    OrderedRows,
    next_non_null,
    previous_non_null,
    running_sum,
)
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import CASHFLOW, POT_KEY, SNAPSHOT, is_side
from tallyhouse.pensions.performance import moments, performance
from tallyhouse.sources.scratch import materialize

BOTH_SIDES = "both"


def find_parse_errors(raw_df: DataFrame, allowed_df: DataFrame) -> DataFrame:
    """Return one row per non-blank time or value that fails to parse, on allowed platforms only."""
    raw_to_parsed = {"time_text": "timestamp", "value_text": "value"}
    malformed_cols = {
        raw_col: F.when(
            is_malformed(F.trim(raw_col), F.col(parsed_col)), F.col(raw_col)
        )
        for raw_col, parsed_col in raw_to_parsed.items()
    }
    return (
        cleansing.with_typed_columns(raw_df.join(allowed_df, "platform", "semi"))
        .withColumns(malformed_cols)
        .unpivot(
            ["side", "row_id", "holder_id"], list(raw_to_parsed), "field", "raw_text"
        )
        .where(F.isnotnull("raw_text"))
        .select("side", "row_id", "field", "holder_id", "raw_text")
    )


def compute_coverage(cleansed_df: DataFrame) -> DataFrame:
    """Count each pot's snapshot and cashflow rows.

    The performance calculation skips pots whose ``status`` is not ``both``.
    """
    snapshot_count = F.count_if(is_side(SNAPSHOT))
    cashflow_count = F.count_if(is_side(CASHFLOW))
    status = F.when(snapshot_count == 0, "no_snapshots").when(
        cashflow_count == 0, "no_cashflows"
    )
    return cleansed_df.groupBy(*POT_KEY).agg(
        snapshot_count.alias("snapshot_rows"),
        cashflow_count.alias("cashflow_rows"),
        status.otherwise(BOTH_SIDES).alias("status"),
    )


def count_rows_by_stage(raw_df: DataFrame, allowed_df: DataFrame) -> DataFrame:
    """Return each holder's raw sheet versions and row counts at each pipeline stage."""
    sides = (SNAPSHOT, CASHFLOW)

    def count_by_side(stage: str) -> list[Column]:
        return [F.count_if(is_side(side)).alias(f"{stage}_{side}s") for side in sides]

    version_cols = [
        F.max(F.when(is_side(side), F.col("version_stamp"))).alias(f"{side}_version")
        for side in sides
    ]
    cleansed_df = materialize(
        cleansing.cleanse(raw_df, allowed_df).select(
            "side", "row_id", *POT_KEY, "timestamp", "value"
        )
    ).rows
    performance_counts = (
        performance(cleansed_df)
        .groupBy("holder_id")
        .agg(F.count("*").alias("performance_rows"))
    )
    return (
        raw_df.groupBy("holder_id")
        .agg(*version_cols, *count_by_side("raw"))
        .join(
            cleansed_df.groupBy("holder_id").agg(*count_by_side("cleansed")),
            "holder_id",
            "left",
        )
        .join(performance_counts, "holder_id", "left")
        .fillna(0)
    )


def find_valuation_spikes(cleansed_df: DataFrame, factor: int = 3) -> DataFrame:
    """Find likely typos: valuations over ``factor`` times above or below both implied values.

    The implied values are the previous and next valuations, adjusted for the cashflows in between.
    Large contributions, large withdrawals and lasting level shifts are therefore not flagged.
    """
    value = F.col("valuation")
    net_invested = zero_if_null("paid")
    implied_values = [F.col("implied_by_previous"), F.col("implied_by_next")]
    min_implied = F.least(*implied_values)
    max_implied = F.greatest(*implied_values)
    spike_type = F.when(value > factor * max_implied, "too_high").when(
        factor * value < min_implied, "too_low"
    )
    return (
        OrderedRows.of(moments(cleansed_df), POT_KEY, ["timestamp"])
        .scan(paid=running_sum(F.col("flow")))
        .scan(
            gain_before=previous_non_null(value - net_invested),
            gain_after=next_non_null(value - net_invested),
        )
        .rows.select(
            *POT_KEY,
            "timestamp",
            value,
            (net_invested + F.col("gain_before")).alias("implied_by_previous"),
            (net_invested + F.col("gain_after")).alias("implied_by_next"),
        )
        .withColumn("kind", F.when(min_implied > 0, spike_type))
        .dropna()
    )


def suggest_platform_names(
    raw_df: DataFrame, platforms: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return unmatched platform names, each with the closest known name within ``max_edits``.

    Each known name is split into ``max_edits + 1`` segments. Any name within that edit distance
    contains at least one segment unchanged, shifted by at most ``max_edits`` characters. Joining on
    the segments therefore finds every fuzzy match without a cross join.
    """
    unmatched_df = materialize(
        raw_df.where(F.isnotnull("platform"))
        .join(platforms, "platform", "anti")
        .groupBy(F.col("platform").alias("typed_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("holder_id").alias("holder_count"),
        )
    ).rows
    segment_index = F.col("piece_no")
    length = F.col("length")
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    start, end = (
        (length * i / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    known_segments_df = (
        platforms.select("platform", F.trim(F.lower("platform")).alias("known"))
        .withColumn("length", F.length("known"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", F.substr("known", start + 1, end - start))
    )
    unmatched_segments_df = (
        unmatched_df.select("typed_name", F.trim(F.lower("typed_name")).alias("typed"))
        .withColumn("stretch", offsets)
        .withColumn("shift", offsets)
        .withColumn("length", F.length("typed") + F.col("stretch"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", F.substr("typed", start + F.col("shift") + 1, end - start))
    )
    best_match_df = (
        unmatched_segments_df.join(known_segments_df, ["length", "piece_no", "piece"])
        .withColumn("distance", F.levenshtein("typed", "known"))
        .where(F.col("distance") <= max_edits)
        .groupBy("typed_name")
        .agg(
            F.min_by("platform", F.struct("distance", "platform")).alias("suggestion"),
            F.min("distance").alias("distance"),
        )
    )
    return unmatched_df.join(best_match_df, "typed_name", "left")


# ---------------------------------------------------------------------------------------------
# Job entry points that read their input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_worksheet_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable times and values for pension platforms in the latest sheet versions."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    latest_df = cleansing.get_latest_sheet_versions(snapshots, cashflows)
    return find_parse_errors(latest_df, allowed_df)


def run_pension_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw sheet versions used and the row counts at each stage, per holder."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    latest_df = cleansing.get_latest_sheet_versions(snapshots, cashflows)
    return count_rows_by_stage(latest_df, allowed_df)


def run_platform_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pot has valuations, cashflows or both."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_df
    )
    return compute_coverage(cleansed_df)


def run_platform_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manually entered names that match no known platform, with suggested corrections."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    latest_df = cleansing.get_latest_sheet_versions(snapshots, cashflows)
    return suggest_platform_names(latest_df, known_platforms)


def run_valuation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely typos: outliers relative to both the previous and the next valuation."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    known_platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    allowed_df = cleansing.get_pension_platforms(known_platforms)
    cleansed_df = cleansing.cleanse(
        cleansing.get_latest_sheet_versions(snapshots, cashflows), allowed_df
    )
    report_df = find_valuation_spikes(cleansed_df)
    money_cols = ("valuation", "implied_by_previous", "implied_by_next")
    return report_df.withColumns(
        {name: F.col(name).cast("double") for name in money_cols}
    )
