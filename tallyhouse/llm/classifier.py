"""A document quality classifier co-trained on two views: text content and metadata.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training", COLT 1998.
Training examples stay on the executors. The driver collects only the content view's coefficients,
the metadata view's counts, and a frequency table of margins for calibrating each view.

Both views are linear models, stored as coefficient arrays with the intercept first. During
training the array has one row per fold, fitted with that fold's labels held out.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.llm.common import (
    Words,
    count_distinct,
    sample_by_hash,
    resolve_majority_labels,
    pack_binary,
    iter_text_slices,
    unpack_binary,
)
from tallyhouse.llm.fitting import (
    LossEvaluation,
    fit_logistic,
    logit,
    minimise_lbfgs,
    sigmoid,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.storage import WriteResult

# Dimension of the hashed bag of words. It is sparse: each text stores only its non-empty buckets.
WORD_HASH_BUCKETS = 1 << 18
WORD_SHAPE_PATTERNS = (
    r"^\PL+$",  # no letters
    r"^\pL+$",  # only letters
    r"\p{Lu}.*\p{Lu}",  # two or more uppercase letters
    r"\pN",  # contains digits
    r"[^\pL\pN.,]",  # contains symbols
    r"[^\pL\pN]{2}",  # consecutive non-alphanumeric characters
    r"[.?!]$",  # sentence-ending punctuation
)
N_SHAPE_FEATURES = len(WORD_SHAPE_PATTERNS) + 5
INTERCEPT_PENALTY = 0.01
SHAPE_PENALTY = 1.0
WORD_PENALTY = 0.1
METADATA_COLUMNS = ("source", "lang", "n_chars")
METADATA_HASH_BUCKETS = 1 << 15
# Pseudo-count, in documents, that smooths each metadata value towards the class prior.
METADATA_SMOOTHING = 20.0
CALIBRATION_FOLDS = 5

_N_DENSE_FEATURES = 1 + N_SHAPE_FEATURES
# Pseudo-labels get an extra fold that is never held out.
_PSEUDO_LABEL_FOLD = CALIBRATION_FOLDS

MarginFunction = Callable[[pa.Array, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Content and metadata views, each predicting the calibrated log-odds that a document is good.

    ``pseudo_labels`` holds the number of pseudo-labels last used to train the content view and the
    metadata view, in that order.
    """

    metadata_columns: tuple[str, ...]
    prior: float
    content: np.ndarray
    metadata: np.ndarray
    pseudo_labels: tuple[int, int] = (0, 0)

    def log_odds(
        self, content: pa.Array, metadata: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        (content_logits,) = _compute_content_margins(content, self.content)
        (metadata_logits,) = _compute_metadata_margins(metadata, self.metadata)
        return content_logits, metadata_logits


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled and unlabelled documents, then predict the probability that each is good."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = co_train(documents, labels)
    scored = documents.select(
        "doc_id", score_quality(documents, model).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


@scratch_scope()
def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = 30_000,
    max_sample_bytes: int = 128 << 20,
    rounds: int = 3,
    offers_per_round: int = 5_000,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train a content classifier and a metadata classifier by exchanging pseudo-labels.

    The content view uses twelve text shape features and a bag of words hashed into 2^18 buckets.

    ``labels`` contains ``doc_id`` and ``quality`` (1 for good, 0 for bad). At most ``max_labelled``
    labels are used, sampled by hash. In each round, both views score all unlabelled documents. A
    prediction that reaches ``confidence`` is a candidate pseudo-label for the other view, unless
    that view predicts the opposite with the same confidence. The sample of candidates grows each
    round and is redrawn, so early mistakes can be dropped. Calibration uses only ground-truth
    labels. A sample is truncated if its word features would exceed ``max_sample_bytes``. These
    limits apply only to training.

    Null labels, labels for unknown or blank documents, and tied labels are ignored. Duplicate rows
    count once, and texts are never truncated. If either class has no labels, the model predicts a
    probability of 0.5. Columns other than ``doc_id``, ``text`` and the metadata are ignored.
    """
    examples = materialize(extract_features(docs, metadata_columns)).rows
    labelled = materialize(
        examples.select("doc_id", "draw", "n_bytes")
        .distinct()
        .join(resolve_majority_labels(labels, "quality"), "doc_id")
        .drop("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    labelled_sample = _take_bounded_sample(labelled, max_labelled, max_sample_bytes)
    labelled_sample = labelled_sample.withColumn("fold", row_number % CALIBRATION_FOLDS)
    train = materialize(
        _with_features(labelled_sample, examples).withColumn("weight", F.lit(1.0)),
        good=F.sum("label"),
    )
    if (train.metrics["good"] or 0) in (0, train.count):
        zero_coefs = np.zeros(
            (1, _N_DENSE_FEATURES + WORD_HASH_BUCKETS), np.float32
        ), np.zeros((1, 1 + METADATA_HASH_BUCKETS))
        return QualityModel(tuple(metadata_columns), 0.0, *zero_coefs)

    model = baseline = QualityModel(
        tuple(metadata_columns),
        prior=float(logit(train.metrics["good"] / train.count)),
        content=_calibrate(
            fit_content_model(train.rows),
            _compute_content_margins,
            "content",
            train.rows,
        ),
        metadata=_calibrate(
            _fit_metadata_model(train.rows),
            _compute_metadata_margins,
            "metadata",
            train.rows,
        ),
    )
    for round_no in range(1, rounds + 1):
        candidates = _generate_pseudo_labels(examples, model, confidence).join(
            labelled.rows, "draw", "anti"
        )
        pseudo_sample = _take_bounded_sample(
            materialize(candidates), round_no * offers_per_round, max_sample_bytes
        )
        pseudo_labels = materialize(
            _with_features(pseudo_sample, examples),
            for_content=F.count("for_content"),
            for_metadata=F.count("for_metadata"),
        )
        if not pseudo_labels.count:
            break
        content_coefs = baseline.content
        if pseudo_labels.metrics["for_content"]:
            content_fold_coefs = fit_content_model(
                _add_pseudo_labels(train, pseudo_labels, "for_content")
            )
            content_coefs = _calibrate(
                content_fold_coefs, _compute_content_margins, "content", train.rows
            )
        metadata_fold_coefs = _fit_metadata_model(
            _add_pseudo_labels(train, pseudo_labels, "for_metadata")
        )
        model = replace(
            model,
            content=content_coefs,
            metadata=_calibrate(
                metadata_fold_coefs, _compute_metadata_margins, "metadata", train.rows
            ),
            pseudo_labels=(
                pseudo_labels.metrics["for_content"],
                pseudo_labels.metrics["for_metadata"],
            ),
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> Column:
    """Return a struct column of ``score``, ``kept``, ``content_score`` and ``metadata_score``.

    The two views are assumed conditionally independent, so their log-odds are summed and the prior,
    which both include, is subtracted once. ``min_score`` is inclusive. Null or blank text scores 0
    and is never kept; null metadata is treated as an ordinary value. Texts are never truncated, and
    duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        features = _extract_content_features(texts)
        has_words = pc.binary_length(features.field("words")).to_numpy() > 0
        content_logits, metadata_logits = model.log_odds(features, metadata)
        score = sigmoid(content_logits + metadata_logits - model.prior) * has_words
        is_kept = has_words & (score >= min_score)
        return pa.StructArray.from_arrays(
            [
                score,
                is_kept,
                sigmoid(content_logits) * has_words,
                sigmoid(metadata_logits),
            ],
            ["score", "kept", "content_score", "metadata_score"],
        )

    schema = "score double, kept boolean, content_score double, metadata_score double"
    return F.arrow_udf(score_batch, schema)(
        "text", _hash_metadata_features(docs, model.metadata_columns)
    )


def extract_features(
    docs: DataFrame, metadata_columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return ``content`` and ``metadata`` features and a hash (``draw``) per non-blank document."""
    content_udf = F.arrow_udf(
        _extract_content_features, "shape array<float>, words binary"
    )
    metadata_buckets = _hash_metadata_features(docs, metadata_columns)
    return (
        docs.where(F.col("text").rlike(r"\S"))
        .select(
            "doc_id",
            content_udf("text").alias("content"),
            metadata_buckets.alias("metadata"),
        )
        .withColumn("draw", F.xxhash64("doc_id", "content", "metadata"))
        .withColumn("n_bytes", F.length("content.words"))
    )


# ---------------------------------------------------------------------------------------------
# Pseudo-labelling and calibration
# ---------------------------------------------------------------------------------------------


def _take_bounded_sample(
    candidates: WriteResult, max_rows: int, max_bytes: int
) -> DataFrame:
    sample = sample_by_hash(candidates.rows, candidates.count, max_rows, F.col("draw"))
    cumulative = sample.withColumn(
        "n_bytes", F.sum("n_bytes").over(Window.orderBy("draw"))
    )
    return cumulative.where(F.col("n_bytes") <= max_bytes).drop("n_bytes")


def _with_features(sample: DataFrame, examples: DataFrame) -> DataFrame:
    """Join features to a bounded sample, broadcasting it to avoid shuffling all the examples."""
    features = examples.select("draw", "content", "metadata")
    return features.join(F.broadcast(sample), "draw").dropDuplicates(["draw"])


def _generate_pseudo_labels(
    examples: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Return each view's confident predictions as labels for the other, dropping conflicts."""

    def score_batch(content: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.log_odds(content, metadata), ["text", "page"]
        )

    def confident_label(view: str) -> Column:
        log_odds = F.col("odds")[view]
        return F.when(
            F.abs(log_odds) >= float(logit(confidence)), (log_odds > 0).cast("int")
        )

    # Mark the UDF nondeterministic so Spark doesn't run it for both the filter and the projection.
    score_udf = F.arrow_udf(
        score_batch, "text double, page double"
    ).asNondeterministic()
    label_cols = F.col("for_content"), F.col("for_metadata")
    return (
        examples.withColumn("odds", score_udf("content", "metadata"))
        .withColumns(
            {
                "for_content": confident_label("page"),
                "for_metadata": confident_label("text"),
            }
        )
        .select("draw", "n_bytes", *label_cols)
        .where(F.least(*label_cols) == F.greatest(*label_cols))
        .distinct()
    )


def _add_pseudo_labels(
    train: WriteResult, pseudo_labels: WriteResult, label_col: str
) -> DataFrame:
    """Union true labels with pseudo-labels, whose total weight is at most half as large."""
    weight = 0.5 * train.count / max(train.count, pseudo_labels.metrics[label_col])
    pseudo_labelled = pseudo_labels.rows.where(F.isnotnull(label_col)).withColumns(
        {
            "label": F.col(label_col),
            "fold": F.lit(_PSEUDO_LABEL_FOLD),
            "weight": F.lit(weight),
        }
    )
    return train.rows.unionByName(pseudo_labelled.select(train.rows.columns))


def _calibrate(
    fold_coefs: np.ndarray, margin_fn: MarginFunction, view: str, train: DataFrame
) -> np.ndarray:
    """Average the per-fold models and apply Platt scaling fitted on out-of-fold margins."""

    def out_of_fold_margins(features: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            margin_fn(features, broadcast_coefs.value)[
                folds.to_numpy(), np.arange(len(folds))
            ]
        )

    broadcast_coefs = train.sparkSession.sparkContext.broadcast(fold_coefs)
    rounded_margin = F.round(
        F.arrow_udf(out_of_fold_margins, "double")(view, "fold"), 3
    ).alias("margin")
    margin_counts = (
        train.select(rounded_margin, "label").groupBy("margin", "label").count()
    )
    margin, y_true, counts = np.array(sorted(margin_counts.collect())).T
    broadcast_coefs.destroy()

    n_positive = counts @ y_true
    n_negative = counts @ (1 - y_true)
    smoothed_targets = np.where(
        y_true == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    mean = np.average(margin, weights=counts)
    std = margin.std() + 0.05
    # Treat a view that ranks worse than chance as uninformative instead of inverting its scores.
    is_informative = (counts * y_true) @ (margin - mean) > 0
    design_matrix = np.c_[np.ones(len(margin)), is_informative * (margin - mean) / std]
    intercept, scale = fit_logistic(
        design_matrix, smoothed_targets, counts, penalty=0.01
    )
    calibrated = fold_coefs.mean(axis=0, keepdims=True) * float(scale / std)
    calibrated[:, 0] += intercept - scale * mean / std
    return calibrated


# ---------------------------------------------------------------------------------------------
# Content view: logistic regression on shape and bag-of-words features
# ---------------------------------------------------------------------------------------------


def fit_content_model(examples: DataFrame, tolerance: float = 1e-7) -> np.ndarray:
    """Fit one row of coefficients per fold on a materialized, bounded sample.

    ``examples`` must have ``content``, ``label``, ``weight`` and ``fold`` columns. Folds are fitted
    concurrently, each in a single task that reads the sample once and iterates in memory.
    """

    def fit_fold(fold: int) -> np.ndarray:
        train = examples.where(F.col("fold") != fold).select(
            "content", "label", "weight"
        )
        fit_partition = partial(_fit_ridge_logistic, tolerance=tolerance)
        (result,) = (
            train.coalesce(1).mapInArrow(fit_partition, "coefficients binary").collect()
        )
        return np.frombuffer(result.coefficients, np.float32)

    fit_tasks = [partial(fit_fold, fold) for fold in range(CALIBRATION_FOLDS)]
    return np.array(run_concurrently(examples.sparkSession, *fit_tasks))


def _fit_ridge_logistic(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Fit ridge logistic regression, penalising the shape features as if they were standardised."""
    blocks = [
        (
            _ContentMatrix(batch["content"]),
            np.array(batch["label"]),
            np.array(batch["weight"]),
        )
        for batch in batches
    ]
    dense = np.concatenate([matrix.dense for matrix, _, _ in blocks])
    standardisation = np.diag(dense.std(axis=0) + 0.05)
    standardisation[0] = dense.mean(axis=0)
    penalties = np.r_[INTERCEPT_PENALTY, np.full(N_SHAPE_FEATURES, SHAPE_PENALTY)]
    penalty_matrix = standardisation.T * penalties @ standardisation
    total_weight = sum(weight.sum() for _, _, weight in blocks)
    sum_squares = sum(
        matrix.transposed_times(weight * matrix.scales) for matrix, _, weight in blocks
    )

    def evaluate_loss(coefficients: np.ndarray) -> LossEvaluation:
        gradient = np.r_[
            penalty_matrix @ coefficients[:_N_DENSE_FEATURES],
            WORD_PENALTY * coefficients[_N_DENSE_FEATURES:],
        ]
        loss, hessian = (gradient * coefficients).sum() / 2, np.zeros(
            penalty_matrix.shape
        )
        for matrix, y_true, weight in blocks:
            log_odds = matrix.times(coefficients)
            prob = sigmoid(log_odds)
            loss += (weight * (np.logaddexp(0, log_odds) - y_true * log_odds)).sum()
            gradient += matrix.transposed_times(weight * (prob - y_true))
            hessian += matrix.dense.T * (weight * prob * (1 - prob)) @ matrix.dense
        # Precondition shape features with their exact Hessian, words with a diagonal approximation.
        word_hessian_diag = (
            hessian[0, 0] / total_weight * sum_squares[_N_DENSE_FEATURES:]
            + WORD_PENALTY
        )

        def precondition(vector: np.ndarray) -> np.ndarray:
            dense_part = np.linalg.solve(
                hessian + penalty_matrix, vector[:_N_DENSE_FEATURES]
            )
            return np.r_[dense_part, vector[_N_DENSE_FEATURES:] / word_hessian_diag]

        return LossEvaluation(loss, gradient, precondition)

    fitted_coefs = minimise_lbfgs(
        evaluate_loss,
        np.zeros(_N_DENSE_FEATURES + WORD_HASH_BUCKETS),
        tolerance * total_weight,
    )
    yield pa.record_batch({"coefficients": [fitted_coefs.astype(np.float32).tobytes()]})


class _ContentMatrix:
    """Design matrix of texts: an intercept, shape features and an L2-normalised binary bag of words."""

    def __init__(self, content: pa.Array):
        shape_features = (
            pc.list_flatten(content.field("shape"))
            .to_numpy()
            .reshape(-1, N_SHAPE_FEATURES)
        )
        self.dense = np.c_[np.ones(len(shape_features)), shape_features]
        buckets, offsets = unpack_binary(content.field("words"), np.int32)
        self.slots = buckets.astype(np.intp)
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.scales = 1 / np.sqrt(np.maximum(self.sizes, 1))

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        has_words = self.sizes > 0
        word_coefs = coefficients[_N_DENSE_FEATURES:].take(self.slots)
        sums[has_words] = np.add.reduceat(
            word_coefs, self.starts[has_words], dtype=np.float64
        )
        return (self.dense * coefficients[:_N_DENSE_FEATURES]).sum(
            axis=1
        ) + sums * self.scales

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        bucket_sums = np.bincount(
            self.slots, np.repeat(vector * self.scales, self.sizes), WORD_HASH_BUCKETS
        )
        return np.r_[vector @ self.dense, bucket_sums]


def _compute_content_margins(content: pa.Array, coefficients: np.ndarray) -> np.ndarray:
    return np.array(list(map(_ContentMatrix(content).times, coefficients)))


def _extract_content_features(batch: pa.Array) -> pa.Array:
    """Extract ``shape`` features (log length, word patterns, repetition) and hashed ``words``."""
    feature_chunks = []
    for _, texts in iter_text_slices(batch):
        words = Words.split(texts)
        n_words = np.maximum(words.count(), 1)
        n_chars = np.maximum(words.total(pc.utf8_length(words.spellings)), 1)
        counts = [
            words.total(pc.match_substring_regex(words.spellings, pattern))
            for pattern in WORD_SHAPE_PATTERNS
        ]
        repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
            np.diff(words.rows, prepend=-1) == 0
        )
        counts += [
            words.count(repeats_previous),
            words.count(words.in_repeated_windows(3)),
        ]
        n_distinct = count_distinct(words.rows, words.ids, len(texts))
        columns = [
            np.log1p(words.count()),
            np.log(n_chars / n_words),
            np.log1p(n_distinct) / np.log1p(n_words),
            *[count / n_words for count in counts],
        ]
        shape_matrix = np.column_stack(columns).astype(np.float32)
        row_offsets = np.arange(len(texts) + 1)
        shape_features = pa.ListArray.from_arrays(
            row_offsets * N_SHAPE_FEATURES, shape_matrix.ravel()
        )

        flat_indices = np.sort(
            words.rows * WORD_HASH_BUCKETS
            + (words.hashes.view(np.int64) & (WORD_HASH_BUCKETS - 1))
        )
        unique_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        buckets = (unique_indices % WORD_HASH_BUCKETS).astype(np.int32)
        bag_of_words = pack_binary(
            buckets, np.searchsorted(unique_indices, row_offsets * WORD_HASH_BUCKETS)
        )
        feature_chunks.append(
            pa.StructArray.from_arrays(
                [shape_features, bag_of_words], ["shape", "words"]
            )
        )
    return pa.concat_arrays(feature_chunks)


# ---------------------------------------------------------------------------------------------
# Metadata view: naive Bayes on hashed values
# ---------------------------------------------------------------------------------------------


def _fit_metadata_model(examples: DataFrame) -> np.ndarray:
    """For each fold, estimate each metadata bucket's log-likelihood ratio from the other folds."""
    bucket_weights = (
        examples.select(F.explode("metadata").alias("slot"), "fold", "label", "weight")
        .groupBy("label", "fold", "slot")
        .agg(F.sum("weight").alias("weight"))
    )
    counts = np.zeros((2, CALIBRATION_FOLDS + 1, 1 + METADATA_HASH_BUCKETS))
    for label, fold, bucket, weight in bucket_weights.collect():
        counts[label, fold, 1 + bucket] = weight
    negatives, positives = (
        counts.sum(axis=1, keepdims=True) - counts[:, :CALIBRATION_FOLDS]
    )
    prior = ((positives.sum(axis=1) + 1) / ((positives + negatives).sum(axis=1) + 2))[
        :, None
    ]
    positive_evidence = np.log1p(positives / (METADATA_SMOOTHING * prior))
    return positive_evidence - np.log1p(negatives / (METADATA_SMOOTHING * (1 - prior)))


def _compute_metadata_margins(
    metadata: pa.Array, coefficients: np.ndarray
) -> np.ndarray:
    buckets = pc.list_flatten(metadata).to_numpy().reshape(len(metadata), -1)
    return coefficients[:, :1] + coefficients[:, 1 + buckets].sum(axis=2)


def _hash_metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket, first binning numeric values by powers of two."""
    buckets = []
    for name in columns:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(F.pmod(F.hash(F.lit(name), value), F.lit(METADATA_HASH_BUCKETS)))
    return F.array(*buckets)
