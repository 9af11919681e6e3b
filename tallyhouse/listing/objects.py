"""Parse object keys to audit dataset versions, incomplete runs and missing statements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.ordered import (
    OrderedRows,
    key_total,
    next_non_null,
    running_sum,
)
from tallyhouse.sources.scratch import materialize

LAYERS = ("raw", "cleansed", "staging")

_VERSION_SUFFIX_PATTERN = r"(?s)._\d{8}_\d{6}\.csv"
_LAYER_KEY_PATTERN = rf"(?s)^(.*?)/({'|'.join(LAYERS)})/(.+)_(\d{{8}}_\d{{6}})\.csv\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_STATEMENT_FILENAME_PATTERN = (
    rf"(?s)^statement_.*_{_DATE_PATTERN}_{_DATE_PATTERN}\.csv\z"
)


def _split_path(rows: DataFrame, path: str, parent: str, name: str) -> DataFrame:
    """Split ``path`` at its last slash into two columns, dropping rows without a slash."""
    return (
        rows.where(F.col(path).contains("/"))
        .withColumn(name, F.substring_index(path, "/", -1))
        .withColumn(parent, F.left(path, F.length(path) - F.length(name) - 1))
    )


def _files(objects: DataFrame) -> DataFrame:
    """Add ``folder``, ``file`` and, for ``dataset_YYYYMMDD_HHMMSS.csv`` files, ``stamp``."""
    file = F.col("file")
    timestamp = F.when(
        file.substr(-21, 21).rlike(_VERSION_SUFFIX_PATTERN), file.substr(-19, 15)
    )
    return with_column_no_pushdown(
        _split_path(objects, "object_key", "folder", "file"), "stamp", timestamp
    )


def get_latest_versions(objects: DataFrame) -> DataFrame:
    """Return the latest version of each dataset per folder and the total size of older versions."""
    return (
        _files(objects)
        .where(F.isnotnull("stamp"))
        .withColumn(
            "dataset", F.left("file", F.length("file") - len("_YYYYMMDD_HHMMSS.csv"))
        )
        .groupBy("holder_id", "folder", "dataset")
        .agg(
            F.max("stamp").alias("version"),
            F.max_by("object_key", "stamp").alias("object_key"),
            F.count("*").alias("version_count"),
            (F.sum("size_bytes") - F.max_by("size_bytes", "stamp")).alias(
                "superseded_bytes"
            ),
        )
    )


def stale_layers(objects: DataFrame) -> DataFrame:
    """Return each store's latest version per layer and the stage to rerun from, if any.

    Uploaded statements have no timestamp in their filename, so the modification time is used.
    """
    file = F.col("file")
    is_upload = (
        (F.col("layer") == "raw")
        & file.startswith("statement_")
        & file.endswith(".csv")
    )
    modified_ts = F.translate(
        F.substring(F.col("modified_at").cast("string"), 1, 19), " -:", "_"
    )
    version = F.coalesce("stamp", F.when(is_upload, modified_ts))

    def latest_version(layer: str) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.col("version")))

    def is_stale(layer: str, upstream: str) -> Column:
        return latest_version(upstream) > F.coalesce(latest_version(layer), F.lit(""))

    status = (
        F.when(is_stale("cleansed", "raw"), "needs_cleansing")
        .when(is_stale("staging", "cleansed"), "needs_staging")
        .otherwise("current")
    )
    version_cols = [f"{layer}_version" for layer in LAYERS]
    return (
        _split_path(_files(objects), "folder", "root", "layer")
        .where(F.col("layer").isin(*LAYERS))
        .withColumn("version", version)
        .groupBy("holder_id", "root")
        .agg(
            *[latest_version(layer).alias(f"{layer}_version") for layer in LAYERS],
            status.alias("status"),
        )
        .dropna(how="all", subset=version_cols)
    )


def find_statement_gaps(objects: DataFrame) -> DataFrame:
    """Return the uncovered date ranges between each raw folder's first and last statements."""
    file, start_date, end_date, covered_until = map(
        F.col, ("file", "first", "last", "covered_until")
    )
    statements = objects.where(F.col("object_key").contains("/raw/statement_"))
    preceding_window = (
        Window.partitionBy("holder_id", "folder")
        .orderBy(start_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _split_path(statements, "object_key", "folder", "file")
        .where(
            F.col("folder").endswith("/raw") & file.rlike(_STATEMENT_FILENAME_PATTERN)
        )
        .withColumn("first", file.substr(-25, 10).try_cast("date"))
        .withColumn("last", file.substr(-14, 10).try_cast("date"))
        .groupBy("holder_id", "folder", start_date)
        .agg(F.max(end_date).alias("last"))
        .where(start_date <= end_date)
        .withColumn("covered_until", F.max(end_date).over(preceding_window))
        .select(
            "holder_id",
            "folder",
            F.date_add(covered_until, 1).alias("gap_start"),
            F.date_sub(start_date, 1).alias("gap_end"),
            (F.datediff(start_date, covered_until) - 1).alias("missing_days"),
        )
        .where(F.col("missing_days") > 0)
    )


def build_retention_plan(objects: DataFrame) -> DataFrame:
    """Return each version's retention action and the number of retained objects that depend on it.

    The latest version of every dataset is retained, along with the sources of any retained object:
    for each dataset in the upstream layer, the latest version as of that object's timestamp. Layers
    are therefore processed in reverse, from staging to raw.
    """
    regex_groups = enumerate(("root", "layer", "dataset", "version"), 1)
    key_parts = {
        name: F.regexp_extract("object_key", _LAYER_KEY_PATTERN, n)
        for n, name in regex_groups
    }
    versions = materialize(
        objects.select("holder_id", "object_key", "size_bytes")
        .where(F.col("object_key").rlike(_LAYER_KEY_PATTERN))
        .withColumns(key_parts)
    ).rows

    store_keys = ["holder_id", "root"]
    is_dependent = F.isnull("object_key").cast("long")
    # A version's dependents are the retained objects timestamped between it and the next version.
    needed_by = F.coalesce("next_users_before", "users") - F.col("users_before")
    action = F.when(F.isnull("next_users_before"), "keep_latest").when(
        needed_by > 0, "keep_source"
    )
    plans = []
    for layer in reversed(LAYERS):
        layer_df = versions.where(F.col("layer") == layer)
        if plans:
            dependents = plans[-1].where(F.col("action") != "expire")
            dependents = dependents.select(
                *store_keys, "version", F.col("object_key").alias("user_key")
            )
            combined = layer_df.unionByName(dependents, allowMissingColumns=True)
            layer_df = (
                OrderedRows.of(
                    combined, store_keys, ["version", "user_key", "object_key"]
                )
                .scan(
                    users_before=running_sum(is_dependent),
                    users=key_total(is_dependent),
                )
                .rows.where(is_dependent == 0)
            )
        else:
            layer_df = layer_df.withColumns(
                dict.fromkeys(["users_before", "users"], F.lit(0).cast("long"))
            )
        plans.append(
            OrderedRows.of(layer_df, [*store_keys, "dataset"], ["version"])
            .scan(next_users_before=next_non_null(F.col("users_before")))
            .rows.select(
                *store_keys,
                "object_key",
                "version",
                "size_bytes",
                action.otherwise("expire").alias("action"),
                needed_by.alias("needed_by"),
            )
        )
    staging, cleansed, raw = plans
    return staging.union(cleansed).union(raw).drop("root")


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a directory
# ---------------------------------------------------------------------------------------------


def run_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every dataset in each holder's store."""
    listing = spark.read.parquet(f"{data_dir}/store_objects.parquet")
    return get_latest_versions(listing)


def run_stale_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store's last run completed and, if not, the stage to restart from."""
    listing = spark.read.parquet(f"{data_dir}/store_objects.parquet")
    return stale_layers(listing)


def run_statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges not covered by any of an account's raw statements."""
    listing = spark.read.parquet(f"{data_dir}/store_objects.parquet")
    return find_statement_gaps(listing)


def run_version_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which versions can expire, retaining the latest ones and their upstream dependencies."""
    listing = spark.read.parquet(f"{data_dir}/store_objects.parquet")
    return build_retention_plan(listing)
