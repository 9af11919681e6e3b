"""Aggregate activity across all accounts, and the GBP conversion needed to sum across currencies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_range, format_month
from tallyhouse.functions.money import zero_if_null, sum_where
from tallyhouse.functions.text import normalize_currency_code
from tallyhouse.ledger.cards import card_payments, with_merchant
from tallyhouse.ledger.transactions import cleanse, filter_dated

BASE_CURRENCY = "GBP"


def with_exchange_rate(
    rows: DataFrame, rates: DataFrame, as_of_date: Column
) -> DataFrame:
    """Add the ``rate_date`` and ``gbp_per_unit`` as of ``as_of_date`` for each row's ``currency``.

    GBP rows get a rate of 1 and a null date. Rates are forward-filled daily, which turns the as-of
    lookup into equi-joins against tables with at most one row per currency and day.
    """
    daily_rates = _build_daily_rates(rates)
    latest_rate_dates = daily_rates.groupBy("currency").agg(
        F.max("_day").alias("_last_day")
    )
    is_base_currency = F.col("currency") == BASE_CURRENCY
    lookup_date = F.when(
        as_of_date.isNotNull() & ~is_base_currency, F.least(as_of_date, "_last_day")
    )
    rows = rows.withColumn("currency", F.upper("currency"))
    return (
        rows.join(latest_rate_dates, "currency", "left")
        .withColumn("_day", lookup_date)
        .join(daily_rates, ["currency", "_day"], "left")
        .withColumn(
            "gbp_per_unit",
            F.when(is_base_currency, 1.0).otherwise(F.col("gbp_per_unit")),
        )
        .select(*rows.columns, "rate_date", "gbp_per_unit")
    )


def _build_daily_rates(rates: DataFrame) -> DataFrame:
    rate = F.col("gbp_per_unit")
    rate_date = F.col("rate_date")
    next_date = F.lead(rate_date).over(
        Window.partitionBy("currency").orderBy(rate_date)
    )
    return (
        rates.where((rate > 0) & (rate < float("inf")))
        .groupBy("currency", rate_date)
        .agg(F.max_by(rate, F.struct("published_at", rate)).alias("gbp_per_unit"))
        .withColumn("until", F.coalesce(F.date_sub(next_date, 1), rate_date))
        .withColumn("_day", F.explode(date_range(rate_date, F.col("until"))))
        .drop("until")
    )


def convert_to_gbp(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the exchange rate as of each transaction date and ``amount_gbp`` (null if no rate)."""
    return with_exchange_rate(transactions, rates, F.to_date("datetime")).withColumn(
        "amount_gbp", F.col("amount").cast("double") * F.col("gbp_per_unit")
    )


# ---------------------------------------------------------------------------------------------
# Activity aggregates across all accounts
# ---------------------------------------------------------------------------------------------

ROLLUP_LABEL = "(all)"

# An HLL sketch with 2^14 registers has a standard error of 0.8 percent and uses at most 16 kB.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_flow_cube(
    transactions: DataFrame, rates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build a cube of GBP inflows and outflows by month, home area and transaction type.

    Transactions are pre-aggregated per account to reduce the input to the accounts join and to the
    cube, which expands each row into eight grouping sets.
    """
    amount_gbp = F.col("amount_gbp")
    account_totals = (
        convert_to_gbp(filter_dated(transactions), rates)
        .groupBy(
            "account_id", format_month("datetime").alias("month"), "transaction_type"
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(amount_gbp.isNull()).alias("unconverted"),
            sum_where(amount_gbp > 0, amount_gbp).alias("money_in"),
            sum_where(amount_gbp < 0, -amount_gbp).alias("money_out"),
        )
    )
    dimensions = ["month", "home_area", "transaction_type"]
    return (
        account_totals.join(
            accounts.select("account_id", "home_area"), "account_id", "left"
        )
        .fillna("unknown", ["home_area"])
        .cube(*dimensions)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.count_distinct("account_id").alias("account_count"),
            *[
                F.sum(name).alias(name)
                for name in ("unconverted", "money_in", "money_out")
            ],
        )
        .fillna(ROLLUP_LABEL, dimensions)
    )


def estimate_spend_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of card payment amounts per currency, by month and overall."""
    approx_quantiles = F.percentile_approx(
        "spend", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        card_payments(filter_dated(transactions))
        .select(
            normalize_currency_code(F.col("currency")).alias("currency"),
            F.explode(F.array(format_month("datetime"), F.lit(ROLLUP_LABEL))).alias(
                "month"
            ),
            F.col("spend").cast("double"),
        )
        .groupBy("currency", "month")
        .agg(
            F.count("*").alias("payment_count"),
            *[approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def estimate_active_accounts(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct accounts and merchants over the trailing 30 days.

    Returns one row per active day. Each day is pre-aggregated to a count and two mergeable HLL
    sketches, so only those are replicated across its 30 windows.
    """
    day = F.col("day")
    return (
        with_merchant(filter_dated(transactions))
        .groupBy(F.to_date("datetime").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("account_id", HLL_LG_CONFIG_K).alias("accounts"),
            F.hll_sketch_agg("merchant", HLL_LG_CONFIG_K).alias("merchants"),
        )
        .withColumn("date", F.explode(date_range(day, F.date_add(day, 29))))
        .groupBy("date")
        .agg(
            F.max(day).alias("last_active_day"),
            F.sum("transactions").alias("transactions_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants_30d"),
        )
        .where(F.col("last_active_day") == F.col("date"))
        .drop("last_active_day")
    )


def flow_windows(
    transactions: DataFrame, days: int = 7, weight: Column | None = None
) -> DataFrame:
    """Aggregate counts and net amounts by currency and type over windows that slide by one day.

    A row with a ``weight`` of -1 retracts a transaction, so totals can be updated incrementally.
    """
    weight = F.lit(1) if weight is None else weight
    day = F.col("day")
    return (
        filter_dated(transactions)
        .groupBy(
            F.to_date("datetime").alias("day"),
            normalize_currency_code(F.col("currency")).alias("currency"),
            "transaction_type",
        )
        .agg(F.sum(weight).alias("count"), F.sum(weight * F.col("amount")).alias("net"))
        .withColumn(
            "window_start", F.explode(date_range(F.date_sub(day, days - 1), day))
        )
        .groupBy("window_start", "currency", "transaction_type")
        .agg(
            F.sum("count").alias("transaction_count"),
            zero_if_null(F.sum("net")).alias("net_amount"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from data_dir
# ---------------------------------------------------------------------------------------------


def run_transactions_in_gbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to GBP using the latest rate as of its date."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    rates = spark.read.parquet(f"{data_dir}/fx_rates.parquet")
    converted = convert_to_gbp(cleanse(lines), rates).select(
        "line_id",
        "account_id",
        "currency",
        "amount",
        "rate_date",
        "gbp_per_unit",
        "amount_gbp",
    )
    return converted.withColumn("amount", F.col("amount").cast("double"))


def run_flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflows and outflows by every combination of month, area and transaction type."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    rates = spark.read.parquet(f"{data_dir}/fx_rates.parquet")
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    return build_flow_cube(cleanse(lines), rates, accounts)


def run_approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of card payments by currency and month."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return estimate_spend_quantiles(cleanse(lines))


def run_approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts and merchants over each trailing 30-day window."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return estimate_active_accounts(cleanse(lines))
