"""Helpers for streaming into tables whose writes are idempotent by batch ID."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.storage import Folder


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in ``folder``."""
    Folder(spark, folder).create()
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_as_stream(
    source_df: DataFrame,
    folder: str,
    schema: str,
    partition_key: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an existing table as several micro-batches to backfill new streaming tables.

    Rows are copied to a new directory without a shuffle, partitioned by a hash of the
    ``partition_key`` column.
    """
    spark = source_df.sparkSession
    partition_id = F.pmod(F.xxhash64(partition_key), F.lit(num_batches))
    source_df.withColumn("part", partition_id).write.partitionBy("part").parquet(folder)
    num_files = spark.read.format("binaryFile").load(folder).count()
    return read_parquet_stream(
        spark, folder, schema, max(1, math.ceil(num_files / num_batches))
    )


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[int, DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_id, batch_df)`` for each micro-batch.

    On restart, Spark resumes from the checkpoint and replays the unfinished batch with the same ID,
    which the tables use to detect retries. The query stops once all available data is processed,
    unless ``trigger_interval`` is set.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_id, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_dir).start()
