"""Spark session utilities: tuning config, the broadcast threshold and concurrent execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
SPARK_TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Statement text is expensive to parse per byte, so split even tables of a few megabytes.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Row count threshold for broadcast joins. With a few fixed-width columns, this many rows make a
# hash table of about 100 MB. Tables with a higher row count use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in parallel threads to make use of otherwise idle cores.

    Waits for every step to finish, then returns the results or raises the first exception.
    """
    # Each thread needs its own copy of the caller's job properties and scratch scope.
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
