"""Card spend analytics: merchants, outliers, duplicates, refunds, bursts and recurring payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros,
    format_month,
)
from tallyhouse.functions.money import percentage, ratio
from tallyhouse.functions.text import merchant_name
from tallyhouse.ledger.transactions import (
    DEDUP_KEY,
    cleanse,
    filter_dated,
    is_type,
    typed_lines,
)
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.components import connected_components, to_undirected_edges
from tallyhouse.operators.nearest import find_previous_greater
from tallyhouse.operators.ordered import OrderedRows, exact_median, previous_non_null
from tallyhouse.operators.selection import top_per_key
from tallyhouse.sources.scratch import materialize

# A burst has at least MIN_BURST_PAYMENTS payments, each within MAX_BURST_GAP of the previous one.
MIN_BURST_PAYMENTS = 5
MAX_BURST_GAP = 10 * MICROS_PER_MINUTE


def with_merchant(transactions: DataFrame) -> DataFrame:
    """Add ``merchant``: the normalised counterparty name, or null."""
    return with_column_no_pushdown(
        transactions, "merchant", merchant_name(F.col("counterparty"))
    )


def is_card_payment() -> Column:
    return is_type("card") & (F.col("amount") < 0)


def card_payments(transactions: DataFrame) -> DataFrame:
    """Card transactions that took money out, with that amount as ``spend``."""
    return transactions.where(is_card_payment()).withColumn("spend", -F.col("amount"))


def get_merchant_payments(transactions: DataFrame) -> DataFrame:
    """Return card payments with a known merchant, adding the ``merchant`` column."""
    return with_merchant(card_payments(transactions)).where(F.isnotnull("merchant"))


def get_top_merchants(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each account's top merchants by spend, with their share of its total card spend."""
    merchant_totals = materialize(
        with_merchant(card_payments(transactions))
        .groupBy("account_id", "merchant")
        .agg(F.count("*").alias("payment_count"), F.sum("spend").alias("total_spend"))
    ).rows
    account_totals = merchant_totals.groupBy("account_id").agg(
        F.sum("total_spend").alias("account_spend")
    )
    known_merchants = merchant_totals.where(F.isnotnull("merchant"))
    top_merchants = top_per_key(
        known_merchants,
        ["account_id"],
        [F.desc("total_spend"), "merchant"],
        limit,
        "position",
    )
    return top_merchants.join(account_totals, "account_id", "left").select(
        "account_id",
        "merchant",
        "position",
        "payment_count",
        "total_spend",
        ratio(F.col("total_spend"), F.col("account_spend")).alias("spend_share"),
    )


def unusual_spend(
    transactions: DataFrame, threshold: int = 10, min_payments: int = 20
) -> DataFrame:
    """Find payments more than ``threshold`` median absolute deviations above the account median."""
    account_key = ["account_id"]
    median = F.col("median").cast("decimal(20,6)")
    deviation = F.col("spend") - F.col("median_spend")
    payments = materialize(
        card_payments(transactions).select("line_id", *account_key, "spend")
    ).rows
    medians = materialize(
        exact_median(payments, account_key, "spend")
        .where(F.col("total") >= min_payments)
        .select(*account_key, median.alias("median_spend"))
    ).rows
    abs_deviations = payments.join(medians, account_key).withColumn(
        "distance", F.abs(deviation)
    )
    account_stats = (
        exact_median(abs_deviations, [*account_key, "median_spend"], "distance")
        .where(median > 0)
        .select(*account_key, "median_spend", median.alias("median_deviation"))
    )
    return (
        payments.join(account_stats, account_key)
        .select(*payments.columns, "median_spend", "median_deviation")
        .where(deviation > threshold * F.col("median_deviation"))
        .withColumn("score", ratio(deviation, F.col("median_deviation")))
    )


def find_double_charges(
    transactions: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find payments that repeat an account, merchant and amount within ``within_seconds``."""
    charge_key = ["account_id", "merchant", "spend"]
    payments = get_merchant_payments(filter_dated(transactions)).select(
        "line_id", *charge_key, micros(F.col("datetime")).alias("at")
    )
    gap = F.col("at") - F.col("previous.at")
    return (
        OrderedRows.of(payments, charge_key, ["at", "line_id"])
        .scan(previous=previous_non_null(F.struct("line_id", "at")))
        .rows.where(gap <= within_seconds * MICROS_PER_SECOND)
        .select(
            "line_id",
            *charge_key,
            F.col("previous.line_id").alias("previous_line_id"),
            (gap / MICROS_PER_SECOND).alias("seconds_apart"),
        )
    )


def match_refunds(transactions: DataFrame, within_days: int = 90) -> DataFrame:
    """Match each refund to the latest earlier payment with the same account, merchant and amount.

    Falls back to the latest larger payment. Either match must be within ``within_days``.
    """
    merchant_key = ["account_id", "merchant"]
    is_refund = ~F.col("is_payment")
    events = materialize(
        with_merchant(filter_dated(transactions))
        .where(is_type("card") & (F.col("amount") != 0))
        .select(
            "line_id",
            *merchant_key,
            micros(F.col("datetime")).alias("at"),
            F.unix_date(F.to_date("datetime")).alias("day"),
            (F.col("amount") < 0).alias("is_payment"),
            F.abs("amount").alias("size"),
        )
        .where(is_refund | F.isnotnull("merchant"))
    ).rows
    refund_keys = events.where(is_refund).select(*merchant_key).distinct()
    join_condition = [
        F.col(f"event.{key}").eqNullSafe(F.col(f"shop.{key}")) for key in merchant_key
    ]
    events = materialize(
        events.alias("event").join(refund_keys.alias("shop"), join_condition, "semi")
    )

    # Sort refunds before payments with the same timestamp, so only strictly earlier payments match.
    order = ["at", "is_payment", "line_id"]
    payload = F.array("at", F.col("is_payment").cast("long"), "line_id", "day")
    refunds = (
        OrderedRows.of(events, [*merchant_key, "size"], order)
        .scan(full=previous_non_null(F.when(F.col("is_payment"), payload)))
        .rows.where(is_refund)
    )
    partial_matches = find_previous_greater(
        OrderedRows.of(events, merchant_key, order),
        is_refund,
        (F.col("size") * 10_000).cast("long"),
        payload,
    ).select(F.col("probe")[2].alias("line_id"), F.col("match").alias("partial"))

    def match_within_window(kind: str) -> Column:
        paid_at, _, line_id, paid_on = (F.col(kind)[i] for i in range(4))
        match = F.struct(
            F.lit(kind).alias("kind"), line_id.alias("line_id"), paid_on.alias("day")
        )
        return F.when(F.col("at") - paid_at <= within_days * MICROS_PER_DAY, match)

    return (
        refunds.join(partial_matches, "line_id", "left")
        .withColumn(
            "match",
            F.coalesce(match_within_window("full"), match_within_window("partial")),
        )
        .select(
            "line_id",
            "account_id",
            F.col("size").alias("refund"),
            F.col("match.line_id").alias("payment_line_id"),
            F.coalesce("match.kind", F.lit("none")).alias("match_kind"),
            (F.col("day") - F.col("match.day")).cast("int").alias("days_to_refund"),
        )
    )


def sessionize_payments(
    transactions: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Group each account's card payments into sessions with gaps of at most ``MAX_BURST_GAP``.

    ``existing_sessions`` are sessions built from other payments, to be extended and merged.
    Payments are pre-aggregated into time buckets of ``MAX_BURST_GAP``, since a bucket never spans
    two sessions. This bounds the number of rows per day in each account's window partition.
    """
    partial_sessions = (
        card_payments(filter_dated(transactions))
        .groupBy(
            "account_id",
            F.floor(micros(F.col("datetime")) / MAX_BURST_GAP).alias("slot"),
        )
        .agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            F.count("*").alias("payment_count"),
            F.sum("spend").alias("total_spend"),
        )
        .drop("slot")
    )
    if existing_sessions is not None:
        partial_sessions = partial_sessions.unionByName(existing_sessions)
    account_window = Window.partitionBy("account_id").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "gap", micros(F.col("started_at")) - micros(previous_max_end)
        )
        .withColumn(
            "run", F.count_if(F.col("gap") > MAX_BURST_GAP).over(account_window)
        )
        .groupBy("account_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("total_spend").alias("total_spend"),
        )
        .drop("run")
    )


def filter_bursts(
    sessions: DataFrame, min_payments: int = MIN_BURST_PAYMENTS
) -> DataFrame:
    """Keep the sessions from ``sessionize_payments`` with at least ``min_payments`` payments."""
    return sessions.where(F.col("payment_count") >= min_payments)


# ---------------------------------------------------------------------------------------------
# Merchants across all accounts: name clustering and frequent merchants
# ---------------------------------------------------------------------------------------------


def find_frequent_merchants(
    transactions: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Find merchants that account for at least ``min_percent`` of a month's card payments.

    Partial aggregation already reduces each popular merchant to one row per task, so the counts are
    exact and no sketch is needed.
    """
    counts = (
        get_merchant_payments(filter_dated(transactions))
        .groupBy(format_month("datetime").alias("month"), "merchant")
        .agg(F.count("*").alias("estimated_payments"))
    )
    monthly_totals = counts.groupBy("month").agg(
        F.sum("estimated_payments").alias("month_payments")
    )
    return (
        counts.join(monthly_totals, "month")
        .where(
            100 * F.col("estimated_payments") >= min_percent * F.col("month_payments")
        )
        .select("month", "merchant", "month_payments", "estimated_payments")
    )


def cluster_merchant_names(transactions: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster merchant names transitively at edit distance 1, under the most frequent spelling.

    Names shorter than ``min_length`` remain singletons, since one edit often turns a short name
    into a different real name.
    """
    names = materialize(
        get_merchant_payments(transactions)
        .groupBy("merchant")
        .agg(F.count("*").alias("payment_count"))
        .withColumn("node", _digest(F.col("merchant")))
    ).rows
    edges = materialize(
        _build_single_edit_edges(names.where(F.length("merchant") >= min_length))
    )
    clustered = names.join(connected_components(edges), "node", "left")
    members = materialize(
        clustered.withColumn("component", F.coalesce("component", "node"))
    ).rows
    frequency_order = F.struct(-F.col("payment_count"), "merchant")
    clusters = members.groupBy(F.col("component").alias("group")).agg(
        F.min_by("merchant", frequency_order).alias("standard_name"),
        F.count("*").alias("group_size"),
    )
    # A null-safe join key reshuffles the aggregate, which lets Spark split a skewed partition.
    return members.join(
        clusters, F.col("component").eqNullSafe(F.col("group")), "left"
    ).select("merchant", "standard_name", "group_size", "payment_count")


def _digest(text: Column) -> Column:
    """Hash text to a 16-byte MD5 digest, to avoid shuffling a long name once per character."""
    return F.unhex(F.md5(text))


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all names at edit distance 1, without enumerating every pair.

    Two names differ by a substitution when deleting the same position yields the same variant; all
    names that share a position and variant are linked to the one with the lowest node ID. Two names
    differ by an insertion when a deletion variant of one equals the other.
    """
    name, position = F.col("merchant"), F.col("place")
    deletion_variants = names.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(name)))
    ).select(
        F.col("node").alias("a"),
        position,
        _digest(F.overlay(name, F.lit(""), position, 1)).alias("rest"),
    )
    representatives = (
        deletion_variants.groupBy("place", "rest")
        .agg(F.min("a").alias("b"), F.count("*").alias("sharing"))
        .where(F.col("sharing") > 1)
    )
    full_names = names.select("node", "node").toDF("b", "rest")
    substitutions = deletion_variants.join(representatives, ["place", "rest"]).select(
        "a", "b"
    )
    insertions = deletion_variants.join(full_names, "rest").select("a", "b")
    return to_undirected_edges(substitutions.union(insertions))


# ---------------------------------------------------------------------------------------------
# Recurring payments, such as rent and subscriptions.
#
# Payments are pre-aggregated to one row per account, payee and day, which bounds window sizes.
# ---------------------------------------------------------------------------------------------

# Inclusive ranges of days between payments for a weekly or monthly cadence.
WEEKLY_GAP_DAYS = (6, 8)
MONTHLY_GAP_DAYS = (27, 34)

_PAYEE_KEY = ("account_id", "merchant")


def _lag_by_payee(name: str, offset: int = 1) -> Column:
    return F.lag(name, offset).over(Window.partitionBy(*_PAYEE_KEY).orderBy("date"))


def _aggregate_payment_days(transactions: DataFrame) -> DataFrame:
    """Return the last amount per account, payee and day, and the ``gap`` from the previous date."""
    return (
        with_merchant(filter_dated(transactions))
        .where((F.col("amount") < 0) & F.isnotnull("merchant"))
        .groupBy(*_PAYEE_KEY, F.to_date("datetime").alias("date"))
        .agg(F.max_by(-F.col("amount"), F.struct("datetime", "line_id")).alias("paid"))
        .withColumn("gap", F.datediff("date", _lag_by_payee("date")))
    )


def find_recurring_payments(transactions: DataFrame, min_days: int = 4) -> DataFrame:
    """Find each account's payees for which at least 75% of gaps fit a weekly or monthly cadence."""

    def most_gaps_between(gap_range: tuple[int, int]) -> Column:
        return 4 * F.count_if(F.col("gap").between(*gap_range)) >= 3 * F.count("gap")

    cadence = F.when(most_gaps_between(WEEKLY_GAP_DAYS), "weekly").when(
        most_gaps_between(MONTHLY_GAP_DAYS), "monthly"
    )
    next_due = F.when(F.col("cadence") == "weekly", F.date_add("last_date", 7))
    return (
        _aggregate_payment_days(transactions)
        .groupBy(*_PAYEE_KEY)
        .agg(
            cadence.alias("cadence"),
            F.count("*").alias("payment_days"),
            F.max("date").alias("last_date"),
            F.max_by("paid", "date").alias("last_amount"),
        )
        .where(F.isnotnull("cadence") & (F.col("payment_days") >= min_days))
        .withColumn("next_due", next_due.otherwise(F.add_months("last_date", 1)))
    )


def find_price_changes(transactions: DataFrame, stable_periods: int = 3) -> DataFrame:
    """Find weekly or monthly payments whose amount changed after ``stable_periods`` equal ones."""
    old_amount = F.col("old_amount")
    new_amount = F.col("new_amount")
    previous_amounts = [
        _lag_by_payee("paid", offset) for offset in range(1, stable_periods + 1)
    ]
    gaps = F.array(*[_lag_by_payee("gap", offset) for offset in range(stable_periods)])

    def all_gaps_between(gap_range: tuple[int, int]) -> Column:
        return F.forall(gaps, lambda days: days.between(*gap_range))

    cadence = F.when(all_gaps_between(WEEKLY_GAP_DAYS), "weekly").when(
        all_gaps_between(MONTHLY_GAP_DAYS), "monthly"
    )
    was_stable = F.size(F.array_distinct(F.array(*previous_amounts))) == 1
    return (
        _aggregate_payment_days(transactions)
        .select(
            *_PAYEE_KEY,
            F.col("date").alias("changed_on"),
            cadence.alias("cadence"),
            F.when(was_stable, previous_amounts[0]).alias("old_amount"),
            F.col("paid").alias("new_amount"),
        )
        .where(F.isnotnull("cadence") & (old_amount != new_amount))
        .withColumn(
            "change_percentage", percentage(new_amount - old_amount, old_amount)
        )
    )


# ---------------------------------------------------------------------------------------------
# Cardholder reviews of payments
# ---------------------------------------------------------------------------------------------

GENUINE_VERDICT = "genuine"
# Maps each alert type to the cardholder verdict that confirms it.
ALERT_VERDICTS = {"double_charge": "charged_twice", "unusual_spend": "wrong_amount"}


def join_latest_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return deduplicated card payments with the ``verdict`` of their latest review, or null.

    A review may reference any duplicate of a payment. The latest review applies even if it
    withdraws the verdict; timestamp ties resolve to the alphabetically last verdict.
    """
    review = F.struct("reviewed_at", "verdict")
    latest_reviews = reviews.groupBy("line_id").agg(F.max(review).alias("review"))
    return (
        typed_lines(lines)
        .where(is_card_payment() & ~F.col("malformed_time"))
        .join(latest_reviews, "line_id", "left")
        .groupBy(*DEDUP_KEY, "transaction_type")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("counterparty", "line_id").alias("counterparty"),
            F.max("review")["verdict"].alias("verdict"),
        )
        .drop("description")
    )


def compute_alert_metrics(payments: DataFrame) -> DataFrame:
    """Count raised, reviewed, confirmed and missed alerts per month and alert type.

    ``precision`` is the fraction of reviewed alerts that were confirmed, and ``recall`` the fraction
    of matching complaints that had an alert. Verdicts are subjective, so both are only estimates.
    """
    payments = materialize(payments).rows
    alerts = {
        "double_charge": find_double_charges(payments),
        "unusual_spend": unusual_spend(payments),
    }
    flagged = filter_dated(payments)
    for name, alert_df in alerts.items():
        flagged = flagged.join(
            alert_df.select("line_id", F.lit(True).alias(name)), "line_id", "left"
        )
    outcomes = [
        F.struct(
            F.lit(name).alias("alert"),
            F.isnotnull(name).alias("is_raised"),
            F.col("verdict").eqNullSafe(verdict).alias("is_complaint"),
        )
        for name, verdict in ALERT_VERDICTS.items()
    ]
    is_raised = F.col("is_raised")
    is_complaint = F.col("is_complaint")
    return (
        flagged.select("datetime", "verdict", F.inline(F.array(*outcomes)))
        .groupBy(format_month("datetime").alias("month"), "alert")
        .agg(
            F.count_if(is_raised).alias("raised"),
            F.count_if(is_raised & F.isnotnull("verdict")).alias("reviewed"),
            F.count_if(is_raised & is_complaint).alias("confirmed"),
            F.count_if(~is_raised & is_complaint).alias("missed"),
        )
        .withColumn("precision", F.try_divide("confirmed", "reviewed"))
        .withColumn(
            "recall", F.try_divide("confirmed", F.col("confirmed") + F.col("missed"))
        )
    )


def find_disputed_merchants(payments: DataFrame, z: float = 2.0) -> DataFrame:
    """Find merchants whose dispute rate is significantly above the overall rate.

    ``lowest_rate`` is the lower bound of the Wilson interval at ``z`` standard errors, so a merchant
    with few reviews needs a much higher rate to be reported than one with many.
    """
    n, rate = F.col("reviewed"), F.col("dispute_rate")
    merchant_stats = materialize(
        with_merchant(payments)
        .dropna(subset=["merchant", "verdict"])
        .groupBy("merchant")
        .agg(
            F.count("*").alias("reviewed"),
            F.count_if(F.col("verdict") != GENUINE_VERDICT).alias("disputed"),
        ),
        usual=F.try_divide(F.sum("disputed"), F.sum(n)),
    )
    margin = z * F.sqrt(rate * (1 - rate) * n + z**2 / 4)
    return (
        merchant_stats.rows.withColumn("dispute_rate", F.col("disputed") / n)
        .withColumn("lowest_rate", (F.col("disputed") + z**2 / 2 - margin) / (n + z**2))
        .withColumn("usual_rate", F.lit(merchant_stats.metrics["usual"]).cast("double"))
        .where(F.col("lowest_rate") > F.col("usual_rate"))
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's top ten merchants by card spend."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = get_top_merchants(cleanse(lines))
    return report.withColumn("total_spend", F.col("total_spend").cast("double"))


def run_recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly and monthly payments with their next due date."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = find_recurring_payments(cleanse(lines))
    return report.withColumn("last_amount", F.col("last_amount").cast("double"))


def run_recurring_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to previously stable recurring payments, such as a subscription price rise."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = find_price_changes(cleanse(lines))
    money_columns = ("old_amount", "new_amount")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_unusual_card_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card payments that are unusually large for their account."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = unusual_spend(cleanse(lines))
    money_columns = ("spend", "median_spend", "median_deviation")
    return report.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card payments that repeat the same merchant and amount within ten minutes."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = find_double_charges(cleanse(lines))
    return report.withColumn("spend", F.col("spend").cast("double"))


def run_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card refund to the payment it most likely reverses."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    report = match_refunds(cleanse(lines))
    return report.withColumn("refund", F.col("refund").cast("double"))


def run_merchant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each merchant name under the most frequent one."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return cluster_merchant_names(cleanse(lines))


def run_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants that account for at least 1% of a month's card payments."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return find_frequent_merchants(cleanse(lines))


def run_card_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both card alerts against cardholder verdicts, by month."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    reviews = spark.read.parquet(f"{data_dir}/line_reviews.parquet")
    return compute_alert_metrics(join_latest_reviews(lines, reviews))


def run_disputed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants whose reviewed payments are disputed significantly more than average."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    reviews = spark.read.parquet(f"{data_dir}/line_reviews.parquet")
    return find_disputed_merchants(join_latest_reviews(lines, reviews))
