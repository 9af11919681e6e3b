"""Materialized views of the streaming ledger. Each recomputes only the rows a batch can affect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import micros
from tallyhouse.ledger import activity, balances, cards, transfers
from tallyhouse.ledger.transactions import UNDATED_MONTH, filter_dated
from tallyhouse.ledger.transfers import ROUTE_KEY, SETTLEMENT_WINDOW
from tallyhouse.sources.keyed_table import ScopeFilter
from tallyhouse.streaming.ledger import Increment, LedgerView

_ACCOUNT_KEY = ("account_id",)


def _build_time_range_filter(
    increment: Increment, changed_df: DataFrame, keys: Sequence[str]
) -> ScopeFilter:
    """Build a filter that keeps only rows whose keys appear in ``changed_df``.

    The filter also adds each key's earliest and latest change times as ``since`` and ``until``.
    """
    time_bounds = F.min("datetime").alias("since"), F.max("datetime").alias("until")
    return increment.narrow(changed_df.groupBy(*keys).agg(*time_bounds), keys, "inner")


def _to_micros(column_name: str) -> Column:
    return micros(F.col(column_name))


class DailyBalances(LedgerView):
    """Daily balances. Each changed day is recomputed from all of its transactions."""

    name = "daily_balances"
    schema = balances.DAILY_SCHEMA
    key = ("date", "account_id")

    def update(self, increment: Increment) -> dict[str, int]:
        def with_date(df: DataFrame) -> DataFrame:
            return filter_dated(df).withColumn("date", F.to_date("datetime"))

        filter_changed_days = increment.around(
            with_date(increment.changed).select(*self.key)
        )
        transactions_df = increment.stored(
            increment.in_months(), lambda df: filter_changed_days(with_date(df))
        )
        existing_df = self.table.read(filter_changed_days)
        return self.table.merge(
            increment.step,
            balances.daily_balances(transactions_df),
            against=existing_df,
        )

    def with_changes(self, batch_id: int) -> DataFrame:
        """Return the table after a batch, with each day's change type.

        The change type is ``inserted``, ``updated`` or ``unchanged``.
        """
        return self.table.read_marked(batch_id)


class CurrentBalances(LedgerView):
    """Each account's latest transaction by booking time, along with its latest load time."""

    name = "current_balances"
    schema = (
        "account_id bigint, line_id bigint, as_of timestamp_ntz, running_balance decimal(18,4), "
        "last_loaded_at timestamp_ntz"
    )
    key = _ACCOUNT_KEY

    def read(self) -> DataFrame:
        return super().read().where(F.isnotnull("as_of"))

    def update(self, increment: Increment) -> dict[str, int]:
        # A duplicate with a lower line_id can change which transaction wins a timestamp tie.
        changed_df = filter_dated(increment.changed)
        latest_times_df = changed_df.groupBy(*_ACCOUNT_KEY).agg(
            F.max("datetime").alias("datetime")
        )
        filter_latest_times = increment.narrow(latest_times_df, latest_times_df.columns)
        candidates_df = increment.stored(
            increment.in_months(), filter_latest_times
        ).select(
            *_ACCOUNT_KEY,
            "line_id",
            F.col("datetime").alias("as_of"),
            "running_balance",
            F.lit(True).alias("is_fresh"),
        )
        batch_df = increment.batch.rows
        load_times_df = batch_df.groupBy(*_ACCOUNT_KEY).agg(
            F.max("loaded_at").alias("last_loaded_at")
        )
        existing_df = self.table.read(increment.narrow(load_times_df, _ACCOUNT_KEY))
        updates_df = (
            existing_df.unionByName(candidates_df, allowMissingColumns=True)
            .unionByName(load_times_df, allowMissingColumns=True)
            .groupBy(*_ACCOUNT_KEY)
            .agg(
                F.max(
                    F.struct("as_of", "is_fresh", "line_id", "running_balance")
                ).alias("last"),
                F.max("last_loaded_at").alias("last_loaded_at"),
            )
            .select(*_ACCOUNT_KEY, "last.*", "last_loaded_at")
        )
        return self.table.merge(increment.step, updates_df, against=existing_df)


class OverdraftAlerts(LedgerView):
    """Overdraft alerts, recomputed from each account's earliest changed transaction onward.

    The only earlier state needed is whether an alert was open, which is read from the view's table.
    """

    name = "overdraft_alerts"
    schema = (
        "line_id bigint, account_id bigint, datetime timestamp_ntz, "
        "running_balance decimal(18,4), recovered_at timestamp_ntz"
    )
    key = ("account_id", "line_id")

    def update(self, increment: Increment) -> dict[str, int]:
        with_change_range = _build_time_range_filter(
            increment, filter_dated(increment.changed), _ACCOUNT_KEY
        )
        since = F.col("since")
        transactions_df = increment.stored(
            F.col("month") >= min(increment.months, default=UNDATED_MONTH),
            lambda df: with_change_range(df).where(F.col("datetime") >= since),
        )
        affected_alerts_df = with_change_range(
            self.table.read(with_change_range)
        ).where(F.isnull("recovered_at") | (F.col("recovered_at") >= since))
        already_open_df = affected_alerts_df.where(F.col("datetime") < since)
        combined_df = transactions_df.unionByName(
            already_open_df.drop("since", "until"), allowMissingColumns=True
        )
        # Rows before an account's first negative balance cannot open or close an alert.
        with_overdraft_range = _build_time_range_filter(
            increment, combined_df.where(F.col("running_balance") < 0), _ACCOUNT_KEY
        )
        alerts_df = balances.overdraft_alerts(
            with_overdraft_range(combined_df).where(F.col("datetime") >= since)
        )
        return self.table.merge(
            increment.step, alerts_df, against=affected_alerts_df, delete_missing=True
        )


class CardBursts(LedgerView):
    """Card payment bursts. Short sessions are also stored, since late payments may extend them."""

    name = "card_runs"
    schema = (
        "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "payment_count bigint, total_spend decimal(28,4)"
    )
    key = ("account_id", "started_at")

    def read(self) -> DataFrame:
        return cards.filter_bursts(super().read())

    def update(self, increment: Increment) -> dict[str, int]:
        new_payments_df = filter_dated(increment.changed).where(
            F.isnull("previous") & cards.is_card_payment()
        )
        with_change_range = _build_time_range_filter(
            increment, new_payments_df, _ACCOUNT_KEY
        )
        affected_sessions_df = (
            with_change_range(self.table.read(with_change_range))
            .where(_to_micros("since") - _to_micros("ended_at") <= cards.MAX_BURST_GAP)
            .where(
                _to_micros("started_at") - _to_micros("until") <= cards.MAX_BURST_GAP
            )
            .drop("since", "until")
        )
        sessions_df = cards.sessionize_payments(new_payments_df, affected_sessions_df)
        return self.table.merge(
            increment.step,
            sessions_df,
            against=affected_sessions_df,
            delete_missing=True,
        )


class TransferConfirmations(LedgerView):
    """Outgoing transfers and their confirmations.

    Each route is recomputed only for the time range that its changed legs can affect.
    """

    name = "transfer_confirmations"
    schema = (
        "line_id bigint, from_account_id bigint, to_account_id bigint, amount decimal(18,4), "
        "sent_at timestamp_ntz, confirmed_at timestamp_ntz"
    )
    key = ("line_id",)
    cluster_by = ("sent_at", "line_id")

    def update(self, increment: Increment) -> dict[str, int]:
        changed_legs_df = transfers.extract_transfer_legs(increment.changed).union(
            transfers.extract_transfer_legs(increment.replaced)
        )
        with_change_range = _build_time_range_filter(
            increment, changed_legs_df, ROUTE_KEY
        )

        def filter_affected_range(
            df: DataFrame, time_column: str, lookahead_micros: int = 0
        ) -> DataFrame:
            lower_bound = _to_micros("since") - SETTLEMENT_WINDOW
            upper_bound = _to_micros("until") + lookahead_micros
            is_in_range = _to_micros(time_column).between(lower_bound, upper_bound)
            return with_change_range(df).where(is_in_range).select(df.columns)

        is_candidate_transfer = increment.in_months(margin=1) & transfers.is_transfer()
        stored_legs_df = transfers.extract_transfer_legs(
            increment.stored(is_candidate_transfer)
        )
        confirmations_df = transfers.find_transfer_confirmations(
            filter_affected_range(stored_legs_df, "datetime", SETTLEMENT_WINDOW)
        )
        return self.table.merge(
            increment.step,
            filter_affected_range(confirmations_df, "sent_at"),
            against=self.table.read(lambda df: filter_affected_range(df, "sent_at")),
            delete_missing=True,
        )


class FlowWindows(LedgerView):
    """Seven-day sliding window totals, updated with each batch's additions and retractions."""

    name = "flow_windows"
    schema = (
        "window_start date, currency string, transaction_type string, transaction_count bigint, "
        "net_amount decimal(38,4)"
    )
    key = ("window_start", "currency", "transaction_type")

    def update(self, increment: Increment) -> dict[str, int]:
        deltas_df = increment.changed.withColumn("weight", F.lit(1)).unionByName(
            increment.replaced.withColumn("weight", F.lit(-1)), allowMissingColumns=True
        )
        totals_df = (
            self.table.read()
            .unionByName(activity.flow_windows(deltas_df, weight=F.col("weight")))
            .groupBy(*self.key)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("transaction_count", "net_amount")
                ]
            )
            .where(F.col("transaction_count") > 0)
        )
        return self.table.merge(increment.step, totals_df, delete_missing=True)


ALL_VIEWS = (
    DailyBalances,
    CurrentBalances,
    OverdraftAlerts,
    CardBursts,
    TransferConfirmations,
    FlowWindows,
)
