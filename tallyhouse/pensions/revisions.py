"""Change tracking across successive raw versions of a holder's sheets.

Window functions here run over one row per version, never over all the rows within a version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_where
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import CASHFLOW, POT_KEY, SNAPSHOT, is_side
from tallyhouse.pensions.performance import performance, valuations

HISTORY_KEY = (*POT_KEY, "timestamp", "valid_from")
HISTORY_SCHEMA = (
    "holder_id bigint, platform string, timestamp timestamp_ntz, valid_from string, "
    "valid_to string, value decimal(18,4)"
)


def _get_adjacent_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_window = Window.partitionBy(*keys).orderBy("version_stamp")
    return (
        rows.select(*keys, "version_stamp")
        .distinct()
        .withColumn("earlier", F.lag("version_stamp").over(version_window))
        .withColumn("later", F.lead("version_stamp").over(version_window))
    )


def diff_versions(raw: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs between consecutive versions."""
    sheet_key = ["side", "holder_id"]
    content_columns = ["platform", "time_text", "value_text"]
    counts = raw.groupBy(*sheet_key, "version_stamp", *content_columns).count()
    version_pairs = F.stack(
        F.lit(2), "earlier", "version_stamp", "version_stamp", "later"
    )
    is_after = F.col("version_stamp") == F.col("version")
    return (
        counts.join(
            _get_adjacent_versions(raw, sheet_key),
            [*sheet_key, "version_stamp"],
            "left",
        )
        .select("*", version_pairs.alias("previous_version", "version"))
        .dropna(subset=["previous_version", "version"])
        .groupBy(*sheet_key, "version", *content_columns, "previous_version")
        .agg(
            sum_where(~is_after, F.col("count")).alias("rows_before"),
            sum_where(is_after, F.col("count")).alias("rows_after"),
        )
        .where(F.col("rows_before") != F.col("rows_after"))
    )


def valuation_history(
    snapshots: DataFrame,
    allowed_platforms: DataFrame,
    current_rows: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of valuations, merging consecutive versions with the same value.

    ``valid_to`` is the first version that changes or removes the valuation, and is null while it is
    current. To extend a stored history with newer versions, pass its ``current_rows`` for the same
    holders.
    """
    cleansed = cleansing.cleanse(cleansing.union_sides(snapshots), allowed_platforms)
    versions = _get_adjacent_versions(snapshots, ["holder_id"])
    versioned_valuations = valuations(cleansed, [*POT_KEY, "version_stamp"]).join(
        versions, ["holder_id", "version_stamp"], "left"
    )
    intervals = versioned_valuations.withColumnsRenamed(
        {"version_stamp": "valid_from", "later": "valid_to"}
    )
    if current_rows is not None:
        first_versions = versions.groupBy(F.col("holder_id").alias("owner")).agg(
            F.min("version_stamp").alias("valid_to")
        )
        # A null-safe join key forces a reshuffle of the aggregate, so Spark can split a skewed holder.
        same_holder = F.col("holder_id").eqNullSafe(F.col("owner"))
        closed_rows = (
            current_rows.drop("valid_to")
            .join(first_versions, same_holder, "left")
            .drop("owner")
        )
        intervals = intervals.unionByName(closed_rows, allowMissingColumns=True)

    valuation_key = [*POT_KEY, "timestamp", "value"]
    history_window = Window.partitionBy(*valuation_key).orderBy("valid_from")
    return (
        intervals.withColumn(
            "resumes", F.lag("valid_to").over(history_window) != F.col("valid_from")
        )
        .withColumn("run", F.count_if("resumes").over(history_window))
        .groupBy(*valuation_key, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*HISTORY_KEY, "valid_to", "value")
    )


def performance_by_run(raw: DataFrame, allowed_platforms: DataFrame) -> DataFrame:
    """Compute point-in-time performance for each past run, with the run's stamp as ``version``.

    Each of a holder's version stamps is a run, which uses the latest version of each sheet as of
    that stamp. Every version is cleansed once, and all runs are computed together.
    """
    sides = (SNAPSHOT, CASHFLOW)
    as_of_window = Window.partitionBy("holder_id").orderBy("version")
    run_versions = (
        raw.groupBy("holder_id", F.col("version_stamp").alias("version"))
        .agg(*[F.bool_or(is_side(side)).alias(side) for side in sides])
        .withColumns(
            {
                side: F.max(F.when(F.col(side), F.col("version"))).over(as_of_window)
                for side in sides
            }
        )
        .dropna(subset=list(sides))
        .unpivot(["holder_id", "version"], list(sides), "side", "version_stamp")
    )
    run_inputs = cleansing.cleanse(raw, allowed_platforms).join(
        run_versions, ["side", "holder_id", "version_stamp"]
    )
    return performance(run_inputs, [*POT_KEY, "version"])


# ---------------------------------------------------------------------------------------------
# Job entry points that read a folder of input tables
# ---------------------------------------------------------------------------------------------


def run_worksheet_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows added or removed between consecutive raw versions."""
    snapshots = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    return diff_versions(cleansing.union_sides(snapshots, cashflows))
