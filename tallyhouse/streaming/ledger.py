"""Streaming ledger: upsert transactions per micro-batch and incrementally update derived views."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import DEFAULT_RULES, Rule
from tallyhouse.ledger import transactions
from tallyhouse.ledger.transactions import DEDUP_KEY, LINE_ORDER, TRANSACTION_COLUMNS
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.plans.ledger_job import DOMAIN, QUARANTINE
from tallyhouse.session import MAX_BROADCAST_KEYS
from tallyhouse.sources.keyed_table import UPDATED, KeyedTable, ScopeFilter
from tallyhouse.sources.layers import Lake
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.storage import WriteResult
from tallyhouse.sources.tables import STATEMENT_LINES_SCHEMA
from tallyhouse.streaming import runner

log = logging.getLogger(__name__)

_STORED_COLUMNS = ("line_id", *TRANSACTION_COLUMNS, "peer_account_id", "month")
_STORED_SCHEMA = f"line_id bigint, {transactions.TRANSACTION_SCHEMA}, peer_account_id bigint, month int"


@dataclass(frozen=True)
class Increment:
    """Parsed lines and the resulting transaction changes, for one batch or all from ``since`` on."""

    step: int
    batch: WriteResult
    table: KeyedTable
    since: int | None = None

    @property
    def months(self) -> list[int]:
        return self.batch.metrics["months"]

    @cached_property
    def changed(self) -> DataFrame:
        """The transactions that the batch inserted or updated."""
        return self.table.changes(self.step, self.since)

    @property
    def replaced(self) -> DataFrame:
        """The previous versions of rows replaced by a duplicate with a lower ``line_id``."""
        return self.changed.where(F.col("change") == UPDATED).select(
            *DEDUP_KEY, "previous.*"
        )

    def in_months(self, margin: int = 0) -> Column:
        """Return a predicate matching rows within ``margin`` months of any month in the batch."""
        offsets = range(-margin, margin + 1)
        return F.col("month").isin(
            {month + offset for month in self.months for offset in offsets}
        )

    def narrow(
        self, keys_df: DataFrame, join_keys: Sequence[str], how: str = "semi"
    ) -> ScopeFilter:
        """Build a scope filter that joins to ``keys_df``, which has at most two rows per batch line.

        Stored rows are filtered before any shuffle. For a very large batch the keys are counted, as
        they are often few enough to broadcast; otherwise a Bloom filter is applied before the join.
        """
        n_keys = 2 * self.batch.count
        if n_keys > MAX_BROADCAST_KEYS:
            materialized = materialize(keys_df)
            keys_df, n_keys = materialized.rows, materialized.count
        if n_keys <= MAX_BROADCAST_KEYS:
            keys_df, prefilter = F.broadcast(keys_df), lambda df: df
        else:
            prefilter = BloomFilter(keys_df.select(*join_keys), n_keys).passing
        key_aliases = {key: f"_touched_{key}" for key in join_keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        keys_df = keys_df.withColumnsRenamed(key_aliases)
        return (
            lambda df: prefilter(df)
            .join(keys_df, join_condition, how)
            .drop(*key_aliases.values())
        )

    def around(self, keys_df: DataFrame) -> ScopeFilter:
        """Build a shuffle-free scope filter for the batch's keys, which may keep false positives."""
        if 2 * self.batch.count <= MAX_BROADCAST_KEYS:
            return self.narrow(keys_df.distinct(), keys_df.columns)
        return BloomFilter(keys_df, self.batch.count).passing

    def stored(
        self, key_predicate: Column, scope: ScopeFilter = lambda df: df
    ) -> DataFrame:
        """Read the stored transactions that match ``key_predicate`` and the ``scope`` filter."""
        return self.table.read(
            lambda df: scope(df.where(key_predicate)), through=self.step
        )


class LedgerView(ABC):
    """A materialized view that is updated incrementally from the transactions table."""

    name: str
    schema: str
    key: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        location = f"{folder}/{self.name}"
        self.table = KeyedTable(spark, location, self.schema, self.key, self.cluster_by)

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def update(self, increment: Increment) -> dict[str, int]:
        """Merge one batch's changes into the view and return the change counts."""


class StreamingLedger:
    """Maintains cleansed transactions that match a batch run over all lines received so far."""

    def __init__(
        self,
        lake: Lake,
        views: Iterable[type[LedgerView]] = (),
        rules: Sequence[Rule] = DEFAULT_RULES,
        name: str = "live",
    ):
        folder = lake.path(DOMAIN, name)
        self.views = {view_cls: view_cls(lake.spark, folder) for view_cls in views}
        self.rules = rules
        self._progress = f"{folder}/_progress"
        self._quarantine = KeyedTable(
            lake.spark, f"{folder}/{QUARANTINE}", STATEMENT_LINES_SCHEMA, key=LINE_ORDER
        )
        self._table = KeyedTable(
            lake.spark,
            f"{folder}/transactions",
            _STORED_SCHEMA,
            key=DEDUP_KEY,
            cluster_by=["month", "account_id", "datetime"],
        )

    def read(self) -> DataFrame:
        return self._table.read().select("line_id", *TRANSACTION_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the raw lines quarantined because of a malformed timestamp."""
        return self._quarantine.read()

    def next_step(self) -> int:
        """Return the next unused batch ID, accounting for partially committed batches."""
        return max(self._quarantine.next_step(), self._table.next_step())

    def changes_since(self, first_batch_id: int) -> Increment:
        """Return all transaction changes from ``first_batch_id`` onward as a single increment."""
        last_batch_id = self._table.next_step() - 1
        changes_df = self._table.changes(last_batch_id, first_batch_id).select("month")
        batch = materialize(changes_df, months=F.collect_set("month"))
        return Increment(last_batch_id, batch, self._table, first_batch_id)

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of statement lines, resuming from the last checkpoint."""
        return runner.start(lines_df, self.apply, self._progress, trigger_interval)

    def apply(self, batch_id: int, lines_df: DataFrame) -> dict[str, dict[str, int]]:
        """Apply a micro-batch to the transactions and all views; return change counts per table."""
        for view in self.views.values():
            if view.table.next_step() < min(batch_id, self._table.next_step()):
                raise ValueError(f"the view {view.name} has missed earlier batches")
        with scratch_scope():
            parsed_df = transactions.with_month(
                transactions.typed_lines(lines_df, self.rules)
            )
            batch = materialize(
                parsed_df.select(*_STORED_COLUMNS, "loaded_at", "malformed_time"),
                months=F.collect_set("month"),
            )
            self._quarantine.append(
                batch_id, transactions.get_malformed_lines(lines_df)
            )

            increment = Increment(batch_id, batch, self._table)
            counts = {"transactions": self._merge_transactions(increment)}
            counts |= {
                view.name: view.update(increment) for view in self.views.values()
            }
        log.info("applied batch %d of %d lines: %s", batch_id, batch.count, counts)
        return counts

    def _merge_transactions(self, increment: Increment) -> dict[str, int]:
        valid_df = increment.batch.rows.where(~F.col("malformed_time"))
        key_filter = increment.around(valid_df.select("account_id", "datetime"))
        return self._table.merge_first(
            increment.step,
            valid_df,
            LINE_ORDER,
            against=increment.stored(increment.in_months(), key_filter),
            replace_if=lambda new, old: new.line_id < old.line_id,
        )
