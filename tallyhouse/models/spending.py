"""Spending models: category classification, account segmentation and anomaly detection."""

from datetime import date

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.ledger.cards import card_payments, with_merchant
from tallyhouse.ledger.transactions import cleanse, is_type
from tallyhouse.operators.selection import first_per_key
from tallyhouse.sources.scratch import materialize

PREDICTION_COLUMN = "predicted_category"

# Feature hashing keeps the vector size fixed regardless of data volume.
NUM_HASH_FEATURES = 2**17
_SMOOTHING = 0.01


def predict_categories(
    transactions: DataFrame, labels: DataFrame, test_from: date = date(2025, 3, 1)
) -> DataFrame:
    """Add a ``predicted_category`` to each card payment, using naive Bayes on merchant and amount.

    The model is trained only on labeled payments dated before ``test_from`` (``role`` train). If
    there are none, all predictions are null.
    """
    labels = labels.withColumnRenamed("spend_category", "tag")
    latest_labels_df = first_per_key(
        labels, ["line_id"], [F.desc("tagged_at"), F.asc_nulls_last("tag")]
    )
    role = F.when(F.isnull("tag"), "untagged").when(
        F.to_date("datetime") < test_from, "train"
    )
    is_train = F.col("role") == "train"
    payments = materialize(
        with_merchant(card_payments(transactions))
        .join(latest_labels_df, "line_id", "left")
        .withColumns({"role": role.otherwise("test"), "shop": _extract_merchant_text()})
        .select("line_id", "account_id", "tag", "role", "shop", "spend"),
        train=F.count_if(is_train),
    )
    output_cols = ["line_id", "account_id", "tag", "role"]
    if not payments.metrics["train"]:
        return payments.rows.select(
            *output_cols, F.lit(None).cast("string").alias(PREDICTION_COLUMN)
        )

    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        payments.rows.withColumn("terms", _extract_terms())
    )
    train_df = features_df.where(is_train)
    label_indexer = StringIndexer(inputCol="tag", outputCol="label").fit(train_df)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(label_indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=PREDICTION_COLUMN, labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(features_df)).select(
        *output_cols, PREDICTION_COLUMN
    )


def _extract_merchant_text() -> Column:
    """Return the merchant name, falling back to the description without its standard prefix."""
    stripped_description = F.regexp_replace(
        F.lower("description"), r"(?U)^\s*card transaction( at)?\s*", ""
    )
    return F.coalesce("merchant", stripped_description)


def _extract_terms() -> Column:
    """Extract the merchant name, its tokens, its first word's prefix and suffix, and a spend bucket.

    The prefix and suffix make the features robust to typos.
    """
    merchant = F.col("shop")
    first_word = F.substring_index(merchant, " ", 1)
    features = {
        "name": merchant,
        "start": F.left(first_word, F.lit(7)),
        "end": F.right(first_word, F.lit(7)),
        "size": F.floor(F.log2("spend")).cast("string"),
    }
    prefixed_terms = [
        F.concat(F.lit(f"{feature}="), value) for feature, value in features.items()
    ]
    return F.concat(F.split(merchant, " "), F.array(*prefixed_terms))


# ---------------------------------------------------------------------------------------------
# Account segmentation by transaction type mix.
#
# K-means runs over all accounts at normal parallelism. Spark's built-in KMeans initializes from rows
# sampled by position, so its clusters would depend on the partitioning. For deterministic results,
# this version initializes from a coarse histogram and computes centroids as exact decimal means.
# ---------------------------------------------------------------------------------------------

TRANSACTION_TYPES = ("card", "transfer_in", "transfer_out", "fee", "other")
SHARE_COLUMNS = [f"{name}_share" for name in TRANSACTION_TYPES]

# Shares sum to 1, so the grid has at most about 50,000 cells regardless of the number of accounts.
_GRID_STEPS = 20
_NUM_INITS = 10
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3


def segment_accounts(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each account's transaction type shares and its zero-based k-means ``segment``."""
    share_exprs = [
        (F.count_if(is_type(name)) / F.count("*")).alias(share_col)
        for name, share_col in zip(TRANSACTION_TYPES, SHARE_COLUMNS)
    ]
    accounts_df = materialize(transactions.groupBy("account_id").agg(*share_exprs)).rows
    mean_exprs = [
        F.avg(F.col(share_col).cast("decimal(13,12)")).cast("double")
        for share_col in SHARE_COLUMNS
    ]

    bin_exprs = [F.floor(F.col(share_col) * _GRID_STEPS) for share_col in SHARE_COLUMNS]
    histogram = np.array(
        sorted(accounts_df.groupBy(*bin_exprs).agg(F.count("*"), *mean_exprs).collect())
    )
    if not len(histogram):
        return accounts_df.withColumn("segment", F.lit(0))
    centroids = _fit_best_kmeans(
        histogram[:, -len(SHARE_COLUMNS) :],
        histogram[:, len(SHARE_COLUMNS)],
        num_segments,
    )

    for _ in range(_MAX_ITERATIONS):
        previous_centroids = centroids.copy()
        for segment, *centroid in (
            accounts_df.groupBy(_nearest_centroid(centroids)).agg(*mean_exprs).collect()
        ):
            centroids[segment] = centroid
        if np.abs(centroids - previous_centroids).max() < _TOLERANCE:
            break
    return accounts_df.withColumn("segment", _nearest_centroid(centroids))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to an account's shares; ties go to the lowest."""
    distances = F.array(
        *[
            sum(
                (F.col(share_col) - coord) ** 2
                for share_col, coord in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in centroids.tolist()
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_best_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run k-means++ several times on the histogram cells and return the lowest-inertia centroids."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < min(num_segments, len(cells)):
            seed_indices.append(
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(cells[seed_indices]).min(
                axis=1
            )
        centroids = cells[seed_indices]
        for _ in range(_MAX_ITERATIONS):
            assignments = squared_distances(centroids).argmin(axis=1)
            for segment in np.unique(assignments):
                in_segment = assignments == segment
                centroids[segment] = np.average(
                    cells[in_segment], axis=0, weights=weights[in_segment]
                )
        return centroids

    candidates = [fit() for _ in range(_NUM_INITS)]
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


# ---------------------------------------------------------------------------------------------
# Per-account transaction anomaly scoring.
#
# Each transaction is scored on its amount, hour and counterparty. Each score is a surprisal, in
# nats, relative to the account's other transactions. Estimates are smoothed with a global prior, so
# the first transactions of an account with little history do not all score as anomalies.
# ---------------------------------------------------------------------------------------------

# Weight of the global prior, as a pseudo-count of the account's own transactions. Of 5, 20 and 50,
# this value best predicted held-out transaction hours.
PRIOR_WEIGHT = 20

# Log amounts are modeled with a Student's t-distribution. The variance floor handles fixed amounts.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.05

# A counterparty with at least this share of an account's transactions gets a score of 0.
_REGULAR_SHARE = 0.02

ANOMALY_COMPONENTS = ("amount", "time", "counterparty")


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Return each transaction's three component scores, overall ``score`` and ``main_reason``.

    The overall score sums the components, each normalized by its mean over all transactions so that
    no single component dominates. Missing values contribute 0.
    """
    component_scores = {
        reason: F.col(f"{reason}_surprise") for reason in ANOMALY_COMPONENTS
    }
    mean_exprs = {
        reason: F.round(F.avg(score), 3) for reason, score in component_scores.items()
    }
    scored = materialize(_compute_component_scores(transactions), **mean_exprs)
    normalized = {
        reason: score / (scored.metrics[reason] or 1)
        for reason, score in component_scores.items()
    }
    candidates = [
        F.struct(score.alias("part"), F.lit(reason).alias("why"))
        for reason, score in normalized.items()
    ]
    return scored.rows.withColumns(
        {
            "score": sum(normalized.values()),
            "main_reason": F.greatest(*candidates)["why"],
        }
    )


def _compute_component_scores(transactions: DataFrame) -> DataFrame:
    features_df = materialize(
        with_merchant(transactions).select(
            "line_id",
            "account_id",
            "transaction_type",
            "merchant",
            F.hour("datetime").alias("hour"),
            F.log1p(F.abs("amount")).cast("decimal(8,6)").alias("size"),
        )
    ).rows
    profile_keys = ["account_id", "transaction_type"]
    hourly_df = materialize(
        features_df.groupBy(*profile_keys, "hour").agg(
            F.count("hour").alias("timed"),
            F.count("merchant").alias("named"),
            F.count("size").alias("sized"),
            F.sum("size").alias("total"),
            F.sum(F.col("size") * F.col("size")).alias("squares"),
        )
    ).rows
    merchant_keys = ["transaction_type", "merchant"]
    account_counts_df = features_df.groupBy("account_id", *merchant_keys).agg(
        F.count("*").alias("own_dealings")
    )
    global_counts_df = account_counts_df.groupBy(*merchant_keys).agg(
        F.sum("own_dealings").alias("all_dealings")
    )

    # Null-safe join keys match rows with no merchant and let Spark split skewed merchants and accounts.
    merchant_condition = [
        F.col(f"line.{key}").eqNullSafe(F.col(f"norm.{key}")) for key in merchant_keys
    ]
    profile_condition = [
        F.col(f"line.{key}").eqNullSafe(F.col(f"norm.{key}")) for key in profile_keys
    ]
    account_condition = F.col("line.account_id") == F.col("norm.account_id")
    merchant_counts_df = (
        account_counts_df.alias("line")
        .join(global_counts_df.alias("norm"), merchant_condition, "left")
        .select("line.*", "all_dealings")
    )
    account_profiles_df = _build_profiles(hourly_df, profile_keys, "own")
    enriched_df = (
        features_df.alias("line")
        .join(
            merchant_counts_df.alias("norm"),
            [account_condition, *merchant_condition],
            "left",
        )
        .select("line.*", "own_dealings", "all_dealings")
        .alias("line")
        .join(account_profiles_df.alias("norm"), profile_condition, "left")
        .select("line.*", *account_profiles_df.drop(*profile_keys).columns)
    )
    # Small enough to broadcast: one row per transaction type.
    global_profiles_df = F.broadcast(
        _build_profiles(hourly_df, ["transaction_type"], "all")
    )
    enriched_df = enriched_df.join(global_profiles_df, "transaction_type", "left")
    return enriched_df.select(
        "line_id",
        "account_id",
        zero_if_null(_amount_anomaly_score()).alias("amount_surprise"),
        zero_if_null(_hour_anomaly_score()).alias("time_surprise"),
        zero_if_null(_counterparty_anomaly_score()).alias("counterparty_surprise"),
    )


def _build_profiles(hourly_df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Aggregate per key into a struct of counts, sums and ``hours``, an hour-of-day histogram."""
    sum_exprs = [
        F.sum(metric).cast("double").alias(metric)
        for metric in ("timed", "named", "sized", "total", "squares")
    ]
    hour_counts = [
        F.sum(F.when(F.col("hour") == hour, F.col("timed"))) for hour in range(24)
    ]
    return hourly_df.groupBy(*keys).agg(
        F.struct(*sum_exprs, F.array(*hour_counts).alias("hours")).alias(name)
    )


def _amount_anomaly_score() -> Column:
    log_amount = F.col("size").cast("double")
    account_stats = F.col("own")
    global_stats = F.col("all")
    prior_mean = F.try_divide(global_stats.total, global_stats.sized)
    prior_variance = (
        F.try_divide(global_stats.squares, global_stats.sized) - prior_mean**2
    )
    n_others = account_stats.sized - 1
    total = account_stats.total - log_amount
    sum_squares = account_stats.squares - log_amount**2
    mean = F.try_divide(total + prior_mean, n_others + 1)
    squared_deviations = sum_squares - 2 * mean * total + n_others * mean**2
    variance = F.greatest(
        F.try_divide(squared_deviations + prior_variance, n_others + 1),
        F.lit(_MIN_VARIANCE),
    )
    squared_z_score = (log_amount - mean) ** 2 / variance
    return (
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(squared_z_score / _DEGREES_OF_FREEDOM)
    )


def _share(account_count: Column, global_count: Column, among: str) -> Column:
    """Return a value's leave-one-out frequency in the account, smoothed with the global prior."""
    prior_share = F.try_divide(global_count, F.col("all")[among])
    return (account_count - 1 + PRIOR_WEIGHT * prior_share) / (
        F.col("own")[among] - 1 + PRIOR_WEIGHT
    )


def _hour_anomaly_score() -> Column:
    """Score how rare the hour is for the account, relative to a uniform distribution over hours."""
    hour = F.col("hour")
    share = _share(F.get("own.hours", hour), F.get("all.hours", hour), among="timed")
    return F.greatest(-F.log(24 * share), F.lit(0.0))


def _counterparty_anomaly_score() -> Column:
    """Score how rare the counterparty is for the account, relative to ``_REGULAR_SHARE``."""
    share = _share(F.col("own_dealings"), F.col("all_dealings"), among="named")
    return F.when(
        F.isnotnull("merchant"), F.greatest(-F.log(share / _REGULAR_SHARE), F.lit(0.0))
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read input tables from a data directory
# ---------------------------------------------------------------------------------------------


def run_spend_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a spending category for each card payment, training on account holders' labels."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    labels = spark.read.parquet(f"{data_dir}/spend_labels.parquet")
    return predict_categories(cleanse(lines_df), labels)


def run_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by transaction type mix."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return segment_accounts(cleanse(lines_df))


def run_transaction_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, time and counterparty are for its account."""
    lines_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    return score_transactions(cleanse(lines_df))
