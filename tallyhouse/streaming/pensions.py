"""Incrementally update pension performance as new versions of holders' sheets arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.selection import latest_per_key
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import POT_KEY, RAW_COLUMNS
from tallyhouse.pensions.performance import PERFORMANCE_SCHEMA, performance
from tallyhouse.plans.pension_job import DOMAIN
from tallyhouse.session import MAX_BROADCAST_KEYS
from tallyhouse.sources.keyed_table import KeyedTable, ScopeFilter
from tallyhouse.sources.layers import Lake
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.streaming import runner

log = logging.getLogger(__name__)

_SHEET_KEY = ["holder_id", "side"]
_SHEET_ROW_KEY = [*_SHEET_KEY, "row_id"]


def _build_holder_filter(df: DataFrame, row_count: int) -> ScopeFilter:
    holders_df = df.select(F.col("holder_id").alias("touched")).distinct()
    if row_count <= MAX_BROADCAST_KEYS:
        holders_df = F.broadcast(holders_df)
    join_condition = F.col("holder_id").eqNullSafe(F.col("touched"))
    return lambda stored_df: stored_df.join(holders_df, join_condition, "semi")


class StreamingPensions:
    """Maintains the latest version of each holder's sheets and the performance derived from them."""

    def __init__(self, lake: Lake, platforms: DataFrame):
        self.allowed = cleansing.get_pension_platforms(platforms)
        self._progress = lake.path(DOMAIN, "live", "_progress")
        self._sheets = KeyedTable(
            lake.spark,
            lake.path(DOMAIN, "live", "sheets"),
            "side string, row_id bigint, holder_id bigint, version_stamp string, platform string, "
            "time_text string, value_text string",
            key=_SHEET_ROW_KEY,
        )
        self._performance = KeyedTable(
            lake.spark,
            lake.path(DOMAIN, "live", "performance"),
            PERFORMANCE_SCHEMA,
            key=[*POT_KEY, "timestamp"],
        )

    def read(self) -> DataFrame:
        return self._performance.read()

    def follow(
        self,
        snapshots_df: DataFrame,
        cashflows_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing the snapshot and cashflow streams, resuming from the last checkpoint."""
        combined_df = cleansing.union_sides(snapshots_df, cashflows_df).select(
            "side", *RAW_COLUMNS
        )
        return runner.start(combined_df, self.apply, self._progress, trigger_interval)

    def apply(self, batch_id: int, raw_df: DataFrame) -> dict[str, int]:
        """Apply a micro-batch, which may contain partial or stale sheet versions."""
        with scratch_scope():
            batch = materialize(raw_df.select("side", *RAW_COLUMNS))
            existing_df = self._sheets.read(
                _build_holder_filter(batch.rows, batch.count)
            )
            combined_df = existing_df.unionByName(batch.rows)
            latest_df = latest_per_key(
                combined_df, _SHEET_KEY, "version_stamp"
            ).dropDuplicates(_SHEET_ROW_KEY)
            n_changed = self._sheets.merge(
                batch_id, latest_df, against=existing_df, delete_missing=True
            )["rows"]

            holder_filter = _build_holder_filter(
                self._sheets.changes(batch_id), n_changed
            )
            cleansed = cleansing.cleanse(
                self._sheets.read(holder_filter, through=batch_id), self.allowed
            )
            counts = self._performance.merge(
                batch_id,
                performance(cleansed),
                against=self._performance.read(holder_filter),
                delete_missing=True,
            )
        log.info("applied batch %d to pension performance: %s", batch_id, counts)
        return counts
