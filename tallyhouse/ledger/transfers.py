"""Internal transfers: leg extraction and matching, fee attribution and linked account groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_HOUR, micros
from tallyhouse.functions.money import percentage
from tallyhouse.functions.text import strip
from tallyhouse.ledger.transactions import cleanse, filter_dated, is_type
from tallyhouse.operators.components import connected_components, to_undirected_edges
from tallyhouse.operators.ordered import OrderedRows, next_non_null, running_sum
from tallyhouse.operators.recurrences import clamped_recurrence
from tallyhouse.sources.scratch import materialize

# Description prefix of a bank charge; it is followed by the charged transaction's reference.
CHARGE_PREFIX = "Bank Charges for"

# Two legs can match when they share this key and the money arrives within the settlement window.
ROUTE_KEY = ("from_account_id", "to_account_id", "amount")
SETTLEMENT_WINDOW = 72 * MICROS_PER_HOUR


def is_transfer() -> Column:
    return is_type("transfer_out", "transfer_in")


def extract_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Return the dated transfer legs sent to (``out``) or received from (``in``) another account."""
    account_id = F.col("account_id")
    peer_account_id = F.col("peer_account_id")
    amount = F.col("amount")
    is_outgoing = amount < 0
    return (
        filter_dated(transactions)
        .where(is_transfer())
        .where(
            (peer_account_id != account_id)
            & F.when(is_type("transfer_out"), is_outgoing).otherwise(amount > 0)
        )
        .select(
            "line_id",
            F.when(is_outgoing, "out").otherwise("in").alias("direction"),
            F.when(is_outgoing, account_id)
            .otherwise(peer_account_id)
            .alias("from_account_id"),
            F.when(is_outgoing, peer_account_id)
            .otherwise(account_id)
            .alias("to_account_id"),
            F.abs(amount).alias("amount"),
            "datetime",
        )
    )


def find_transfer_confirmations(transfer_legs: DataFrame) -> DataFrame:
    """Return each outgoing leg with the time of the first incoming leg on its route.

    ``confirmed_at`` is null if no incoming leg arrives within the settlement window.
    """
    legs = transfer_legs.withColumn("arrives", F.col("direction") == "in").drop(
        "direction"
    )
    sent_at = F.col("datetime")
    arrived_at = F.col("arrived")
    is_within_window = micros(arrived_at) - micros(sent_at) <= SETTLEMENT_WINDOW
    return (
        OrderedRows.of(legs, ROUTE_KEY, ["datetime", "arrives", "line_id"])
        .scan(arrived=next_non_null(F.when(F.col("arrives"), F.col("datetime"))))
        .rows.where(~F.col("arrives"))
        .select(
            "line_id",
            *ROUTE_KEY,
            sent_at.alias("sent_at"),
            F.when(is_within_window, arrived_at).alias("confirmed_at"),
        )
    )


def match_legs(transfer_legs: DataFrame) -> DataFrame:
    """Greedily match outgoing legs to incoming legs one-to-one.

    In time order, each outgoing leg is matched to the first unmatched incoming leg in its
    settlement window.

    Number a route's outgoing and incoming legs in time order. Let ``used`` be the index of the last
    incoming leg that was matched or skipped. An outgoing leg's candidates are the incoming legs
    from ``too_early + 1`` to ``in_time``, so it updates ``used`` to
    ``min(max(used, too_early) + 1, in_time)``. Subtracting the outgoing leg's own index turns that
    update into a clamp, so the recurrence can be solved in parallel.
    """
    match_key = [*ROUTE_KEY, "turn"]
    events = materialize(_build_route_events(transfer_legs)).rows
    is_arrival = F.col("event") == "arrived"
    candidate_ranges = (
        events.where(~is_arrival)
        .groupBy(*ROUTE_KEY, "line_id")
        .agg(
            F.min("sent_so_far").alias("out_no"),
            F.min("arrived_so_far").alias("too_early"),
            F.max("arrived_so_far").alias("in_time"),
        )
    )
    out_no = F.col("out_no")
    too_early = F.col("too_early")
    recurrence = clamped_recurrence(
        OrderedRows.of(candidate_ranges, ROUTE_KEY, ["out_no"]),
        "lead",
        low=too_early + 1 - out_no,
        high=F.col("in_time") - out_no,
    )
    # An outgoing leg with no available candidate leaves ``used`` unchanged, so keep only the first
    # outgoing leg assigned to each incoming leg.
    assignments = (
        recurrence.rows.withColumn("turn", F.col("lead") + out_no)
        .where(F.col("turn") > too_early)
        .groupBy(*match_key)
        .agg(F.min_by("line_id", out_no).alias("out_id"))
    )
    arrivals = events.where(is_arrival).select(
        *ROUTE_KEY,
        F.col("arrived_so_far").alias("turn"),
        F.col("line_id").alias("in_id"),
    )
    matches = assignments.join(arrivals, match_key).select(
        F.stack(F.lit(2), "out_id", "in_id", "in_id", "out_id").alias(
            "line_id", "matched_line_id"
        )
    )
    all_legs = events.where(F.col("event") != "overdue").select(
        "line_id", "direction", *ROUTE_KEY
    )
    return all_legs.join(matches, "line_id", "left")


def _build_route_events(transfer_legs: DataFrame) -> DataFrame:
    """Expand legs into sent, arrived and overdue events, with running leg counts per route."""
    event = F.col("event")
    event_types = F.when(F.col("direction") == "out", F.lit(["sent", "overdue"]))
    events = transfer_legs.withColumn(
        "event", F.explode(event_types.otherwise(F.lit(["arrived"])))
    )
    delay = F.when(event == "overdue", SETTLEMENT_WINDOW).otherwise(0)
    tiebreaker = F.when(event == "sent", 0).when(event == "arrived", 1).otherwise(2)
    timestamped = events.withColumns(
        {"at": micros(F.col("datetime")) + delay, "tie": tiebreaker}
    )
    ordered = OrderedRows.of(
        timestamped.drop("datetime"), ROUTE_KEY, ["at", "tie", "line_id"]
    )
    return ordered.scan(
        sent_so_far=running_sum((event == "sent").cast("int")),
        arrived_so_far=running_sum((event == "arrived").cast("int")),
    ).rows.drop("at", "tie")


def group_linked_accounts(transfer_legs: DataFrame) -> DataFrame:
    """Group accounts into the connected components of the transfer graph."""
    pairs = transfer_legs.select("from_account_id", "to_account_id").toDF("a", "b")
    edges = materialize(to_undirected_edges(pairs))
    members = materialize(connected_components(edges)).rows
    groups = members.groupBy(F.col("component").alias("group")).agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = (
        edges.rows.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("linked_accounts"))
    )
    # A null-safe join key reshuffles the aggregate, which lets Spark split a skewed partition.
    return (
        members.join(degrees, "node")
        .join(groups, F.col("component").eqNullSafe(F.col("group")), "left")
        .select(
            F.col("node").alias("account_id"),
            "group_id",
            "group_size",
            "linked_accounts",
        )
    )


def attribute_fees(
    transactions: DataFrame, charge_prefix: str = CHARGE_PREFIX
) -> DataFrame:
    """Join each bank charge to the transaction its description references and compute its rate."""
    description = strip(F.col("description"))
    charges = transactions.where(description.startswith(charge_prefix)).select(
        "line_id",
        "account_id",
        strip(F.substr(description, F.lit(len(charge_prefix) + 1))).alias(
            "charged_ref"
        ),
        (-F.col("amount")).alias("fee"),
    )
    chargeable = (
        transactions.where(~is_type("fee") & (F.col("txn_ref") != ""))
        .groupBy("account_id", F.col("txn_ref").alias("charged_ref"))
        .agg(
            F.min("line_id").alias("charged_line_id"),
            F.min_by("amount", "line_id").alias("charged_amount"),
        )
    )
    return charges.join(chargeable, ["account_id", "charged_ref"], "left").select(
        *charges.columns,
        "charged_line_id",
        "charged_amount",
        percentage(F.col("fee"), F.abs("charged_amount")).alias("fee_percentage"),
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_transfer_fee_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bank charge with the charged transaction and the fee rate."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = attribute_fees(cleanse(lines))
    money_columns = ("fee", "charged_amount")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the legs of transfers between accounts one-to-one."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = match_legs(extract_transfer_legs(cleanse(lines)))
    return report.withColumn("amount", F.col("amount").cast("double"))


def run_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of accounts linked directly or transitively by transfers."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return group_linked_accounts(extract_transfer_legs(cleanse(lines)))
