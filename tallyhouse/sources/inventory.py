"""Build a layer's inventory by reconciling its manifests with the files in storage."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.sources.files import Listing
from tallyhouse.sources.layers import Layer

_DATA_FILE_PATTERN = r"\A([^/]+)/version=([^/]+)/attempt=([^/]+)/(?:dataset=([^/]+)/)?"
_RECORDED_ATTEMPT_SCHEMA = pa.schema(
    dict.fromkeys(["dataset", "version", "attempt", "state"], pa.string())
    | {"rows": pa.int64()}
)


def build_inventory(layer: Layer) -> DataFrame:
    """Return one row per dataset write attempt, with its ``rows``, ``files``, ``bytes`` and state.

    ========== ====================================================================================
    latest      The version that is read by default
    older       A version of the dataset with an earlier stamp
    replaced    Superseded by a later publication with the same stamp; no longer read
    unfinished  Files with no manifest, from a job that stopped or is still running
    missing     Published with rows, but its data files no longer exist
    ========== ====================================================================================
    """
    published_attempts, seen = [], set()
    for version in layer.publications():
        for dataset, metrics in version.metrics.items():
            state = "older" if dataset in seen else "latest"
            state = "replaced" if (dataset, version.stamp) in seen else state
            seen |= {dataset, (dataset, version.stamp)}
            values = dataset, version.stamp, version.attempt, state, metrics["rows"]
            published_attempts.append(dict(zip(_RECORDED_ATTEMPT_SCHEMA.names, values)))

    folder, stamp, attempt, group_member = (
        F.nullif(F.regexp_extract("file_name", _DATA_FILE_PATTERN, index), F.lit(""))
        for index in range(1, 5)
    )
    join_keys = {
        "dataset": F.coalesce(group_member, folder),
        "version": stamp,
        "attempt": attempt,
    }
    is_marker_file = F.substring_index("file_name", "/", -1).rlike("^[._]")
    file_stats_df = (
        Listing.of_folder(layer.spark, layer.location)
        .files.where(folder.isNotNull() & ~is_marker_file)
        .groupBy([column.alias(name) for name, column in join_keys.items()])
        .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    )
    published_df = layer.spark.createDataFrame(
        pa.Table.from_pylist(published_attempts, _RECORDED_ATTEMPT_SCHEMA)
    )
    is_missing = (
        (F.col("rows") > 0) & F.isnull("files") & (F.col("state") != "replaced")
    )
    return published_df.join(file_stats_df, list(join_keys), "full").select(
        *join_keys,
        F.coalesce(F.when(is_missing, "missing"), "state", F.lit("unfinished")).alias(
            "state"
        ),
        "rows",
        zero_if_null("files").alias("files"),
        zero_if_null("bytes").alias("bytes"),
    )
