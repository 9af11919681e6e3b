"""Language identification with interpolated Kneser-Ney character n-gram models.

Each word is lower-cased, stripped of non-letters and padded as ``^word$``. A language model
predicts each character from the previous four in the word (Chen and Goodman, "An empirical study
of smoothing techniques for language modeling", 1998). A text is assigned the language with the
lowest cross-entropy in bits per character, and is rejected if that value exceeds the language's
calibrated threshold.

Spark counts and smooths the n-grams of all training texts without pruning. The most frequent
n-grams, up to a byte budget, form the head, which is broadcast as sorted arrays of hashes. The rest
form the tail. Words that need tail weights are deferred, and each block of texts fetches the
weights it needs through a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.common import Words, concat_ranges, iter_text_slices
from tallyhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from tallyhouse.sources.storage import write_parquet

NGRAM_ORDER = 5
UNDETERMINED_LANG = "und"
# Base probability of any character, used as the lowest-order distribution.
UNIFORM_PROBABILITY = 2.0**-16
CALIBRATION_FOLDS = 10
# Model variants are trained together: one per held-out fold, plus a final one on all texts.
N_VARIANTS = CALIBRATION_FOLDS + 1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Higher than any frequency level, so the empty context, which every n-gram needs, is in the head.
_ROOT_LEVEL = 1024
_MODEL_ARRAYS_SCHEMA = "lang string, is_context boolean, keys binary, values binary"
_PREDICTION_SCHEMA = (
    "found struct<lang_pred: string, score: double, rejected: boolean, "
    "cross_entropy: double, runner_up_entropy: double>"
)
_SCORED_SCHEMA = (
    "variant int, has_letter boolean, n_chars double, bits array<double>, "
    "put_aside string, block long, wanted array<long>"
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using models trained on an 80% split."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    models = train_language_models(documents.where(~is_held_out))
    input_df = documents.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_language(input_df, models, keep=["doc_id", "held_out"]).select(
        "doc.*", "found.*"
    )


class HashTable(NamedTuple):
    """A lookup table of value rows keyed by sorted 64-bit hashes, queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "HashTable":
        return cls(np.empty(0, np.uint64), np.empty((0, width), np.float32))

    def extended(self, weights: pa.Table) -> "HashTable":
        """Return a copy of this table with the ``key`` and ``weight`` of each given row added."""
        keys = np.r_[self.keys, weights["key"].to_numpy().view(np.uint64)]
        new_values = (
            pc.list_flatten(weights["weight"])
            .to_numpy()
            .reshape(-1, self.values.shape[1])
        )
        sort_order = np.argsort(keys, kind="stable")
        return HashTable(
            keys[sort_order], np.r_[self.values, new_values].take(sort_order, axis=0)
        )

    def holds(self, query_keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, query_keys, "right") > np.searchsorted(
            self.keys, query_keys
        )

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full((len(query_keys), self.values.shape[1]), default)
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        result = self.values.take(indices, axis=0)
        result[self.keys[indices] != query_keys] = default
        return result


@dataclass(frozen=True)
class LanguageModel:
    """The head of one language's model: discounted n-gram masses and context backoff weights."""

    lang: str
    masses: HashTable
    backoffs: HashTable
    # Whether each variant had any training text for this language.
    trained: np.ndarray
    typical_bits: float = 0.0
    max_bits: float = float(-np.log2(UNIFORM_PROBABILITY))

    def probabilities(self, grams: "Grams") -> np.ndarray:
        """Return the probability of each n-gram's last character, with one column per variant."""
        result = np.empty((len(grams), len(self.trained)))
        probability = np.full((1, 1), UNIFORM_PROBABILITY)
        for level in grams.orders:
            backoff = self.backoffs.get(level.contexts, 1.0).take(
                level.context_of, axis=0
            )
            probability = backoff * probability.take(level.shorter, axis=0)
            probability += self.masses.get(level.keys, 0.0)
            result[level.complete] = probability.take(level.complete_at, axis=0)
        return result


class _NgramLevel(NamedTuple):
    """Sorted suffix and context hashes for one n-gram order, with the indices that link them."""

    keys: np.ndarray
    contexts: np.ndarray
    context_of: np.ndarray
    shorter: np.ndarray
    # The n-grams whose full length equals this order, and their indices into ``keys``.
    complete: np.ndarray
    complete_at: np.ndarray


class Grams:
    """A batch of n-grams, indexed once for lookup in every language model.

    Each input row is a character followed by its history in reverse order, zero-padded. Many
    n-grams share a suffix, so suffixes are deduplicated and each is looked up once.
    """

    def __init__(self, grams: np.ndarray):
        hashes, contexts = _hash_ngrams(grams)
        self.lengths = np.count_nonzero(grams, axis=1)
        self.orders = []
        prev_ids = np.zeros(len(grams), np.intp)
        for order in range(NGRAM_ORDER):
            rows = np.flatnonzero(self.lengths > order)
            keys, suffix_ids = np.unique(hashes[order, rows], return_inverse=True)
            examples = np.empty(len(keys), np.intp)
            examples[suffix_ids] = rows
            context_index = np.unique(contexts[order, examples], return_inverse=True)
            is_full = self.lengths[rows] == order + 1
            self.orders.append(
                _NgramLevel(
                    keys,
                    *context_index,
                    prev_ids[examples],
                    rows[is_full],
                    suffix_ids[is_full],
                )
            )
            prev_ids[rows] = suffix_ids

    def __len__(self) -> int:
        return len(self.lengths)

    def beyond(self, heads: list[LanguageModel]) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the n-grams missing from every head, and the tail keys they need."""
        needs_tail = np.zeros(len(self), bool)
        tail_keys = []
        for level in self.orders:
            missing = np.arange(len(level.keys))
            contexts = level.contexts
            for head in heads:
                missing = missing[~head.masses.holds(level.keys[missing])]
                contexts = contexts[~head.backoffs.holds(contexts)]
            needs_tail[level.complete] = np.isin(
                level.complete_at, missing, kind="table"
            )
            tail_keys += [level.keys[missing], contexts]
        return needs_tail, np.unique(np.concatenate(tail_keys)).view(np.int64)


class LanguageModels(NamedTuple):
    """Model heads sorted by language, and a DataFrame of the remaining tail weights, if any."""

    heads: list[LanguageModel]
    tail: DataFrame | None = None


def train_language_models(
    docs: DataFrame, head_bytes: int = 32 << 20, false_rejection_rate: float = 0.001
) -> LanguageModels:
    """Train one model per ``lang`` value on the full text of all labelled documents.

    No n-grams are pruned. Each broadcast holds at most ``head_bytes`` of them, plus one context
    per language. This limit affects performance but not results.

    Rejection thresholds are calibrated by cross-validation: every text is scored by models
    trained without its fold. A language's threshold is the midpoint between its texts' median
    cross-entropy under their own language and under the runner-up, raised if more than
    ``false_rejection_rate`` of them would exceed it. Only correctly classified texts are used.
    A language with none, e.g. because all its texts are in one fold, falls back to the uniform
    baseline of 16 bits per character, which rejects almost nothing.

    Rows with a null ``lang`` or a text without letters do not contribute, and duplicate rows are
    counted each time. Other columns are ignored. With no usable training data, ``heads`` is empty.
    """
    # Assign folds by text hash so that exact duplicates cannot leak across folds.
    labelled_df = docs.where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select(
        F.col("lang").cast("string"),
        F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)).cast("int").alias("fold"),
        "text",
    )
    counts = labelled_df.mapInArrow(
        _count_ngrams, "lang string, gram string, n array<long>"
    )
    path = new_scratch_path(docs.sparkSession, "language-models")
    with scratch_scope():
        weights = write_parquet(_smooth_ngram_counts(counts), path).rows
        thresholds = _calibrate(
            labelled_df, _split(weights, N_VARIANTS, head_bytes), false_rejection_rate
        )

    # After calibration, only the last variant (trained on all texts) is needed.
    heads, tail = _split(
        weights.withColumn("weight", F.slice("weight", -1, 1)), 1, head_bytes
    )
    return LanguageModels(
        [replace(head, **thresholds.get(head.lang, {})) for head in heads], tail
    )


def identify_language(
    docs: DataFrame,
    models: LanguageModels,
    text_col: str = "text",
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns in a ``doc`` struct and the prediction in a ``found`` struct.

    ``lang_pred`` is the predicted language; ties go to the language that sorts first.
    ``cross_entropy`` and ``runner_up_entropy`` are the bits per character under the best and
    second-best languages. A text is ``rejected`` if its cross-entropy exceeds the predicted
    language's threshold. ``score`` is a confidence from 0 to 1 that decreases near that threshold
    or when another language is close. Null texts and texts without letters are labelled ``und``
    with a score of 0 and rejected. If there are no models, all other texts are also ``und`` with
    a score of 0, but are not rejected.

    Texts are never truncated. Each input row produces one output row, duplicate rows get the same
    prediction, and empty input produces empty output.
    """
    input_df = docs.select(
        F.struct(*keep).alias("doc"),
        F.col(text_col).alias("text"),
        F.lit(0).alias("variant"),
    )
    return _predict_languages(
        input_df, docs.sparkSession.sparkContext.broadcast(models.heads), models.tail
    )


# ---------------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------------


def _smooth_ngram_counts(counts: DataFrame) -> DataFrame:
    """Compute Kneser-Ney weights for every order from the counts of the longest n-grams.

    ``weight`` has one value per variant: the n-gram's discounted probability mass or, if
    ``is_context`` is true, the context's backoff weight. ``level`` is a log-scale bucket of the
    total frequency across all languages, and ``key`` is the hash of the characters.
    """
    gram = F.col("gram")
    n = F.col("n")
    discount = F.col("discount")
    total = F.col("total")
    variants = range(N_VARIANTS)
    count_sums = F.array(*[F.sum(n[v]) for v in variants])
    n_nonzero = F.array(*[F.count_if(n[v] > 0) for v in variants])
    occurrence_counts = materialize(
        counts.groupBy("lang", "gram")
        .agg(count_sums.alias("n"))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.length(gram))))
        .groupBy("lang", F.right(gram, F.col("order")).alias("gram"))
        .agg(count_sums.alias("n"))
    ).rows
    # Lower orders use continuation counts (distinct preceding characters) instead of raw counts.
    continuation_counts = (
        occurrence_counts.where(F.length(gram) > 1)
        .groupBy("lang", F.substring(gram, 2, NGRAM_ORDER).alias("gram"))
        .agg(n_nonzero.alias("follows"))
    )
    grams = occurrence_counts.join(
        continuation_counts.hint("merge"), ["lang", "gram"], "left"
    ).select(
        "lang",
        "gram",
        F.length(gram).alias("order"),
        F.left(gram, F.length(gram) - 1).alias("context"),
        F.element_at(n, -1).alias("frequency"),
        F.coalesce("follows", n).alias("n"),
    )
    singletons, doubletons = (
        [F.count_if(n[v] == count) for v in variants] for count in (1, 2)
    )
    discounts = grams.groupBy("lang", "order").agg(
        F.array(
            *[(n1 + 1) / (n1 + 2 * n2 + 2) for n1, n2 in zip(singletons, doubletons)]
        ).alias("discount")
    )

    # The collect_list is bounded: a context has at most one n-gram per letter of the alphabet.
    contexts = (
        grams.groupBy("lang", "order", "context")
        .agg(
            count_sums.alias("total"),
            n_nonzero.alias("kinds"),
            F.sum("frequency").alias("frequency"),
            F.collect_list(F.struct("gram", "frequency", "n")).alias("grams"),
        )
        .join(F.broadcast(discounts), ["lang", "order"])
    )
    backoff = F.struct(
        F.lit(True).alias("is_context"),
        F.col("context").alias("gram"),
        "frequency",
        F.transform(
            "kinds",
            lambda k, v: F.when(k > 0, k * discount[v] / total[v]).otherwise(1.0),
        ).alias("weight"),
    )
    masses = F.transform(
        "grams",
        lambda entry: F.struct(
            F.lit(False).alias("is_context"),
            entry["gram"].alias("gram"),
            entry["frequency"].alias("frequency"),
            F.transform(
                entry["n"],
                lambda k, v: F.when(k > 0, (k - discount[v]) / total[v]).otherwise(0.0),
            ).alias("weight"),
        ),
    )
    frequency = F.sum("frequency").over(Window.partitionBy("is_context", "gram"))
    level = F.when(gram == "", _ROOT_LEVEL).otherwise(F.floor(16 * F.log2(frequency)))
    return (
        contexts.select("lang", F.inline(F.concat(F.array(backoff), masses)))
        .withColumn("weight", F.col("weight").cast("array<float>"))
        .withColumn("level", level)
        .withColumn("key", F.arrow_udf(_compute_ngram_keys, "long")(gram))
        .drop("frequency", "gram")
    )


def _split(weights: DataFrame, n_variants: int, head_bytes: int) -> LanguageModels:
    """Split weights into heads, holding as many whole levels as fit in ``head_bytes``, and a tail.

    Suffixes and contexts are at least as frequent as their n-gram. So if an n-gram is in any
    language's head, the heads contain every weight needed to score it in every language.
    """
    # Safe to collect: there are at most 1,025 levels.
    levels = sorted(weights.groupBy("level").count().collect(), reverse=True)
    cumulative_bytes = accumulate(count * (8 + 4 * n_variants) for _, count in levels)
    over_budget = (
        level for (level, _), size in zip(levels, cumulative_bytes) if size > head_bytes
    )
    tail_level = min(next(over_budget, -1), _ROOT_LEVEL - 1)
    empty_table = HashTable.empty(n_variants)

    def pack_sorted_arrays(rows: pa.Table) -> pa.Table:
        keys, values = empty_table.extended(rows)
        group_key = rows.select(["lang", "is_context"])[:1].to_pydict()
        return pa.table(
            group_key | {"keys": [keys.tobytes()], "values": [values.tobytes()]}
        )

    arrays_df = (
        weights.where(F.col("level") > tail_level)
        .groupBy("lang", "is_context")
        .applyInArrow(pack_sorted_arrays, _MODEL_ARRAYS_SCHEMA)
    )
    tables = {
        (lang, is_context): HashTable(
            np.frombuffer(keys, np.uint64),
            np.frombuffer(values, np.float32).reshape(-1, n_variants),
        )
        for lang, is_context, keys, values in arrays_df.collect()
    }
    heads = []
    for lang in sorted({lang for lang, _ in tables}):
        # The empty context sorts first, and its backoff weight is 1 in an untrained variant.
        backoffs = tables[lang, True]
        trained = backoffs.values[0] < 1
        heads.append(
            LanguageModel(
                lang, tables.get((lang, False), empty_table), backoffs, trained
            )
        )
    tail = weights.where(F.col("level") <= tail_level).drop("level")
    return LanguageModels(heads, tail if tail_level >= 0 else None)


def _calibrate(
    labelled_df: DataFrame, fold_models: LanguageModels, false_rejection_rate: float
) -> dict[str, dict[str, float]]:
    """Estimate each language's ``typical_bits`` and ``max_bits`` from out-of-fold scores."""
    heads_bc = labelled_df.sparkSession.sparkContext.broadcast(fold_models.heads)
    input_df = labelled_df.select(
        F.struct("lang").alias("doc"), "text", F.col("fold").alias("variant")
    )
    # Rounding reduces cardinality, so the exact percentiles need little memory.
    bits = F.round("found.cross_entropy", 2)
    runner_up_bits = F.round("found.runner_up_entropy", 2)
    median_bits = F.median(bits)
    midpoint = (median_bits + F.coalesce(F.median(runner_up_bits), 2 * median_bits)) / 2
    thresholds = (
        _predict_languages(input_df, heads_bc, fold_models.tail)
        .where(F.col("doc.lang") == F.col("found.lang_pred"))
        .where(bits.isNotNull())
        .groupBy("doc.lang")
        .agg(
            median_bits,
            F.greatest(midpoint, F.percentile(bits, 1 - false_rejection_rate) + 0.01),
        )
        .collect()
    )
    heads_bc.destroy()
    return {
        lang: {"typical_bits": median, "max_bits": threshold}
        for lang, median, threshold in thresholds
    }


def _hash_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams and of their contexts, with one row per order."""
    hashes, contexts = np.zeros((2, NGRAM_ORDER, len(grams)), np.uint64)
    hashes[0] = grams[:, 0]
    for order in range(1, NGRAM_ORDER):
        hashes[order] = hashes[order - 1] * _HASH_MULTIPLIER + grams[:, order]
        contexts[order] = contexts[order - 1] * _HASH_MULTIPLIER + grams[:, order]
    return hashes, contexts


def _hash_full_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram at its full length. The empty n-gram hashes to 0."""
    hashes, _ = _hash_ngrams(grams)
    return hashes[np.count_nonzero(grams, axis=1) - 1, np.arange(len(grams))]


def _compute_ngram_keys(grams: pa.Array) -> pa.Array:
    reversed_grams = (
        pc.utf8_reverse(grams).to_numpy(zero_copy_only=False).astype(f"U{NGRAM_ORDER}")
    )
    return pa.array(
        _hash_full_ngrams(reversed_grams.view(np.uint32).reshape(-1, NGRAM_ORDER)).view(
            np.int64
        )
    )


def _extract_ngrams(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``vocab``, and each target character's n-gram and word IDs."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocab), r"[^\pL\pM]+", "")
    padded = "".join(pc.binary_join_element_wise("^", letters, "$", "").to_numpy(False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(letters).to_numpy() + 2
    word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    positions = np.arange(len(code_points)) - (np.cumsum(lengths) - lengths)[word_ids]

    hashes = code_points.astype(np.uint64)
    for lag in range(1, NGRAM_ORDER):
        hashes *= _HASH_MULTIPLIER
        hashes[lag:] += code_points[:-lag] * (positions[lag:] >= lag)
    targets = np.flatnonzero((positions > 0) & (lengths > 2)[word_ids])
    gram_ids, unique_hashes = pd.factorize(hashes[targets], size_hint=1 << 16)
    examples = np.empty((len(unique_hashes), 1), np.int64)
    examples[gram_ids, 0] = targets
    lags = np.arange(NGRAM_ORDER)
    grams = code_points[np.maximum(examples - lags, 0)] * (lags <= positions[examples])
    return grams, gram_ids, word_ids[targets]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences of the longest n-grams per language and variant."""
    for batch in batches:
        for lang, rows in (
            batch.select(["lang"]).to_pandas().groupby("lang").indices.items()
        ):
            folds = batch["fold"].to_numpy()[rows]
            for row_slice, texts in iter_text_slices(batch["text"].take(rows)):
                words = Words.split(texts)
                grams, gram_ids, word_ids = _extract_ngrams(words.spellings)
                shape = CALIBRATION_FOLDS, len(words.spellings)
                flat_indices = folds[row_slice][words.rows] * shape[1] + words.ids
                fold_counts = np.bincount(
                    flat_indices, minlength=np.prod(shape)
                ).reshape(shape)
                total_counts = fold_counts.sum(axis=0, dtype=np.float64)
                counts = np.empty((len(grams), N_VARIANTS), np.int64)
                for variant, word_counts in enumerate(
                    [*(total_counts - fold_counts), total_counts]
                ):
                    counts[:, variant] = np.bincount(
                        gram_ids, word_counts[word_ids], len(grams)
                    )
                reversed_grams = grams.view(f"U{NGRAM_ORDER}").ravel().tolist()
                offsets = np.arange(len(grams) + 1, dtype=np.int32) * N_VARIANTS
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": pc.utf8_reverse(pa.array(reversed_grams, pa.string())),
                        "n": pa.ListArray.from_arrays(offsets, counts.ravel()),
                    }
                )


# ---------------------------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------------------------


def _predict_languages(
    df: DataFrame, heads_bc: Broadcast, tail: DataFrame | None
) -> DataFrame:
    """Score each row's ``text`` with its model ``variant`` and return ``doc`` and ``found``."""

    def build_schema(ddl: str) -> StructType:
        return StructType([df.schema["doc"], *StructType.fromDDL(ddl)])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                variants = batch["variant"][row_slice]
                block_id = block_id + 1
                scored, tail_keys = _score_texts(
                    texts, heads_bc.value, variants.to_numpy(), has_tail
                )
                # Store the tail keys for the whole block on its first row.
                key_offsets = np.r_[0, np.full(len(texts), len(tail_keys))]
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][row_slice],
                        "variant": variants,
                        **scored,
                        "block": np.full(len(texts), block_id),
                        "wanted": pa.ListArray.from_arrays(key_offsets, tail_keys),
                    }
                )

    def predict_without_tail(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _select_best_language(scored, heads_bc.value)
            for scored in score_batches(batches)
        )

    def predict_with_tail(block: pa.Table, tail_weights: pa.Table) -> pa.Table:
        models = [_extend_model(head, tail_weights) for head in heads_bc.value]
        predictions = []
        for scored in block.combine_chunks().to_batches():
            deferred_words = scored["put_aside"].cast(pa.string())
            tail_scores, _ = _score_texts(
                deferred_words, models, scored["variant"].to_numpy(), has_tail=False
            )
            predictions.append(
                _select_best_language(
                    scored, models, tail_scores["bits"].flatten().to_numpy()
                )
            )
        return pa.Table.from_batches(predictions)

    if not (has_tail := tail is not None):
        return df.mapInArrow(predict_without_tail, build_schema(_PREDICTION_SCHEMA))
    # Neither the join nor the cogroup is skewed: a block is a few megabytes of text and requests
    # each key once, and the tail contains no frequent keys.
    scored_df = materialize(
        df.mapInArrow(score_batches, build_schema(_SCORED_SCHEMA))
    ).rows
    requested_keys = scored_df.select(
        F.col("block").alias("asker"), F.explode("wanted").alias("key")
    )
    weights_by_block = requested_keys.join(tail.hint("shuffle_hash"), "key").groupBy(
        "asker"
    )
    blocks = scored_df.drop("wanted").groupBy("block")
    return blocks.cogroup(weights_by_block).applyInArrow(
        predict_with_tail, build_schema(_PREDICTION_SCHEMA)
    )


def _extend_model(head: LanguageModel, tail_weights: pa.Table) -> LanguageModel:
    weights = tail_weights.filter(pc.equal(tail_weights["lang"], head.lang))
    masses = weights.filter(pc.invert(weights["is_context"]))
    backoffs = weights.filter(weights["is_context"])
    return replace(
        head,
        masses=head.masses.extended(masses),
        backoffs=head.backoffs.extended(backoffs),
    )


def _score_texts(
    texts: pa.Array, models: list[LanguageModel], variants: np.ndarray, has_tail: bool
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return each text's negative log-likelihood (``bits``) per language, and the tail keys needed.

    If ``has_tail`` is true, words that may need tail weights are deferred to the ``put_aside``
    column and excluded from ``bits``.
    """
    words = Words.split(texts)
    vocab_size = len(words.spellings)
    gram_codes, gram_ids, word_ids = _extract_ngrams(words.spellings)
    grams = Grams(gram_codes)
    is_deferred = np.zeros(len(words.ids), bool)
    tail_keys = np.empty(0, np.int64)
    if has_tail:
        needs_tail, tail_keys = grams.beyond(models)
        is_deferred = (
            np.bincount(word_ids[needs_tail[gram_ids]], minlength=vocab_size) > 0
        )[words.ids]

    # Score each distinct (word, variant) pair only once.
    lengths = np.bincount(word_ids, minlength=vocab_size)
    rows = words.rows[~is_deferred]
    token_ids = words.ids[~is_deferred].astype(np.int64)
    token_to_pair, pairs = pd.factorize(token_ids * N_VARIANTS + variants[rows])
    pair_words, pair_variants = np.divmod(pairs, N_VARIANTS)
    pair_lengths = lengths[pair_words]
    char_to_pair = np.repeat(np.arange(len(pairs)), pair_lengths)
    char_gram_ids = gram_ids[
        concat_ranges((np.cumsum(lengths) - lengths)[pair_words], pair_lengths)
    ]
    char_variants = np.repeat(pair_variants, pair_lengths)
    text_bits = np.zeros((len(texts), len(models)))
    for model_idx, model in enumerate(models):
        bits = -np.log2(model.probabilities(grams))
        char_bits = bits.take(char_gram_ids * bits.shape[1] + char_variants)
        pair_bits = np.bincount(char_to_pair, char_bits, len(pairs))
        text_bits[:, model_idx] = np.bincount(
            rows, pair_bits[token_to_pair], len(texts)
        )

    row_bounds = np.arange(len(texts) + 1)
    deferred_words = pa.ListArray.from_arrays(
        np.searchsorted(words.rows[is_deferred], row_bounds),
        words.spellings.take(words.ids[is_deferred]),
    )
    scored = {
        "has_letter": pc.match_substring_regex(texts, r"\pL"),
        "n_chars": pa.array(np.maximum(words.total(lengths), 1)),
        "bits": pa.ListArray.from_arrays(row_bounds * len(models), text_bits.ravel()),
        "put_aside": pc.binary_join(deferred_words, " "),
    }
    return scored, tail_keys


def _select_best_language(
    scored: pa.RecordBatch,
    models: list[LanguageModel],
    tail_bits: np.ndarray | float = 0.0,
) -> pa.RecordBatch:
    """Select each text's lowest cross-entropy language and apply its rejection threshold."""
    has_letter, n_chars, variants = (
        scored[name].to_numpy(zero_copy_only=False)
        for name in ("has_letter", "n_chars", "variant")
    )
    text_bits = (scored["bits"].flatten().to_numpy() + tail_bits).reshape(
        len(scored), len(models)
    )
    # Pad with two columns of infinity so that a best and a runner-up value always exist.
    entropies = np.full((len(scored), len(models) + 2), np.inf)
    for model_idx, model in enumerate(models):
        is_scorable = has_letter & model.trained[variants]
        entropies[is_scorable, model_idx] = (text_bits[:, model_idx] / n_chars)[
            is_scorable
        ]
    lowest, runner_up = np.sort(entropies, axis=1)[:, :2].T
    has_match = np.isfinite(lowest)
    best_idx = entropies[has_match].argmin(axis=1)

    typical_bits = np.array([model.typical_bits for model in models])[best_idx]
    threshold = np.array([model.max_bits for model in models])[best_idx]
    fit = 0.5 + 0.5 * np.tanh(
        2 * (threshold - lowest[has_match]) / (threshold - typical_bits)
    )
    # Characters are highly correlated, so scale the evidence by the square root of the length.
    margins = (entropies[has_match] - lowest[has_match, None]) * np.sqrt(
        n_chars[has_match, None]
    )

    lang_pred = np.full(len(scored), UNDETERMINED_LANG, object)
    score = np.zeros(len(scored))
    rejected = ~has_letter
    lang_pred[has_match] = np.array([model.lang for model in models], object)[best_idx]
    score[has_match] = fit / np.exp2(-margins).sum(axis=1)
    rejected[has_match] = lowest[has_match] > threshold
    columns = {
        "lang_pred": pa.array(lang_pred, pa.string()),
        "score": score,
        "rejected": rejected,
        "cross_entropy": pa.array(lowest, mask=~has_match),
        "runner_up_entropy": pa.array(runner_up, mask=np.isinf(runner_up)),
    }
    predictions = pa.record_batch(columns).to_struct_array()
    return pa.record_batch({"doc": scored["doc"], "found": predictions})
