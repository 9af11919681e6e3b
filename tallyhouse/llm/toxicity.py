"""Score documents for toxicity by matching their clauses against a weighted grammar.

The grammar (``toxic_grammar``) models how insults and threats are targeted, negated and quoted. The
insult lexicon, in any language, and the feature weights are learned from labels with Spark:

1. Count words and stems in toxic and clean documents, and select the predictive ones as candidates.
2. Run the grammar over those documents. A candidate is credited with a toxic document only as far
   as no stronger cue explains it, and is retained if that outweighs its occurrences in clean ones.
3. Fit the weights of the grammar's features (``findings``) to each document's strongest clause.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache
from math import log, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import (
    Words,
    sample_by_hash,
    resolve_majority_labels,
    concat_ranges,
    iter_text_slices,
)
from tallyhouse.llm.fitting import fit_logistic, logit, sigmoid
from tallyhouse.llm.toxic_grammar import (
    FUNCTION_WORDS,
    KNOWN_CUES,
    PRIOR_WEIGHTS,
    CONTEXT_WINDOW,
    Symbol,
    find_best_match,
)
from tallyhouse.sources.scratch import materialize, scratch_scope

# A wildcard entry such as "idiot*" matches the stem plus a suffix of one to five letters.
MIN_STEM, MAX_ENDING = 4, 5
# Priors: one entry in 3,000 is a cue, and a cue makes a toxic document 30 times as likely.
CUE_ODDS, CUE_LIFT = 1 / 3000, 30.0
# Pseudo-count, in documents, given to an entry's probability from before the grammar was run.
PRIOR_DOCUMENTS = 2.0
MIN_CHANCE, MAX_CHANCE = 0.25, 0.98

_PUNCTUATION = "".join(
    w for words in FUNCTION_WORDS.values() for w in words if not w.isalpha()
)
_CLAUSE_TYPE = pa.struct(
    {
        "cue": pa.string(),
        "entry": pa.string(),
        "findings": pa.list_(pa.string()),
        "chance": pa.float64(),
        "unexplained": pa.float64(),
    }
)
_CLAUSES_SCHEMA = (
    "array<struct<cue: string, entry: string, findings: array<string>, "
    "chance: double, unexplained: double>>"
)


class Clause(NamedTuple):
    """A matched clause. ``unexplained`` is the probability that no stronger clause is toxic."""

    cue: str
    entry: str
    findings: tuple[str, ...]
    chance: float
    unexplained: float


def _build_seed_lexicon() -> dict[str, tuple[Symbol, float]]:
    return {word: cue_info for cue_info, words in KNOWN_CUES.items() for word in words}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of (symbol, probability) per cue, plus feature weights. Usable without training."""

    lexicon: Mapping[str, tuple[Symbol, float]] = field(
        default_factory=_build_seed_lexicon
    )
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the labels, then score every document for toxicity."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    prediction = score_toxicity(train_toxicity(documents, labels))
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "verdict.score",
        "verdict.predicted",
        F.size("verdict.clauses").alias("n_clauses"),
        F.get("verdict.clauses", 0)["cue"].alias("strongest_cue"),
    )


def score_toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a struct of ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``clauses``.

    Only the strongest clause per cue word is kept, and the score is the probability that at least
    one of those is toxic (noisy-OR). Null, empty and unmatched texts therefore score 0. Texts are
    never truncated, and identical texts get identical scores.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        matcher = _Matcher(model)
        matches = [
            doc
            for _, texts in iter_text_slices(batch)
            for doc in matcher.clauses(texts)
        ]
        scores = np.array(
            [1.0 - prod(1 - clause.chance for clause in doc) for doc in matches]
        )
        columns = [
            scores,
            (scores >= 0.5).astype(np.int32),
            pa.array(matches, pa.list_(_CLAUSE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "predicted", "clauses"])

    return F.arrow_udf(
        score_batch, f"score double, predicted int, clauses {_CLAUSES_SCHEMA}"
    )(text)


@scratch_scope()
def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000
) -> ToxicityModel:
    """Learn the lexicon and weights from the ``text`` of ``docs`` and ``toxic`` in ``labels``.

    At most ``max_labelled`` labels are used, sampled by hash. This also bounds the lexicon size, as
    a learned entry must occur in several sampled documents, most of them toxic.

    Null labels, labels for unknown documents and tied votes are ignored. Duplicate rows are not
    deduplicated. Returns the untrained model unless there are words from both toxic and clean
    documents. Other columns are ignored.
    """
    doc_ids = docs.select("doc_id").distinct()
    resolved_labels = materialize(
        resolve_majority_labels(labels, "toxic").join(doc_ids, "doc_id")
    )
    sample_df = sample_by_hash(
        resolved_labels.rows, resolved_labels.count, max_labelled, F.xxhash64("doc_id")
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .drop("doc_id")
    )
    if (candidates := _find_candidate_cues(labelled_df)) is None:
        return ToxicityModel()

    # Seed violence verbs are never reclassified as insults, however predictive they are alone.
    violence_verbs = {
        word: info
        for word, info in _build_seed_lexicon().items()
        if info[0] == Symbol.VIOLENCE
    }
    model = ToxicityModel(_build_seed_lexicon() | candidates | violence_verbs)
    clauses = score_toxicity(model)["clauses"].alias("clauses")
    matched = materialize(labelled_df.select("label", clauses))
    model = replace(model, lexicon=_reweight_lexicon(model.lexicon, matched.rows))
    return replace(model, weights=_fit_weights(model, matched.rows))


# ---------------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------------


def _find_candidate_cues(
    labelled_df: DataFrame,
) -> dict[str, tuple[Symbol, float]] | None:
    """Find words and stems that are significantly overrepresented in toxic documents.

    Duplicates of a toxic text would make all of its rare words look predictive, so a word's toxic
    count is capped at its number of distinct contexts, estimated by a 64-bit linear counting sketch.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    word = F.col("word")
    sums = {"toxic": F.sum(toxic), "clean": F.sum(clean)}
    sum_exprs = [total.alias(name) for name, total in sums.items()]
    n_contexts = F.round(-64 * F.ln(1 - F.bit_count(F.bit_or("contexts")) / 64))
    word_counts = materialize(
        labelled_df.mapInArrow(
            _count_words, "word string, toxic long, clean long, contexts long"
        )
        .groupBy(word)
        .agg(
            F.least(F.sum(toxic), n_contexts).alias("toxic"),
            F.sum(clean).alias("clean"),
        ),
        **sums,
    )
    if not (word_counts.metrics["toxic"] and word_counts.metrics["clean"]):
        return None

    base_odds = word_counts.metrics["toxic"] / word_counts.metrics["clean"]
    log_normalizer = log((1 + CUE_LIFT * base_odds) / (1 + base_odds))
    cue_log_odds = (
        log(CUE_ODDS) + toxic * log(CUE_LIFT) - (toxic + clean) * log_normalizer
    )
    probability = (
        (toxic + 1) / (toxic + clean + 2) * (0.5 + 0.5 * F.tanh(cue_log_odds / 2))
    )
    candidates_df = (
        word_counts.rows.withColumn("entry", F.explode(_get_lexicon_keys(word)))
        .groupBy("entry")
        .agg(
            *sum_exprs,
            F.max(F.when(word != F.col("entry"), toxic).otherwise(0)).alias(
                "commonest"
            ),
        )
        # A stem needs support beyond its most frequent word, or "loser" would also flag "loses".
        .withColumn("toxic", toxic - F.col("commonest"))
        .where(probability >= MIN_CHANCE)
        .select("entry", probability * MAX_CHANCE)
    )
    return {
        entry: (Symbol.INSULT, prob) for entry, prob in sorted(candidates_df.collect())
    }


def _get_lexicon_keys(word: Column) -> Column:
    """Return every lexicon key a word could match: the word itself and its wildcard stems."""
    stems = [
        F.when(stem_length >= MIN_STEM, F.concat(F.left(word, stem_length), F.lit("*")))
        for stem_length in (
            F.length(word) - suffix_length for suffix_length in range(1, MAX_ENDING + 1)
        )
    ]
    return F.array_compact(F.array(word, *stems))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies and a sketch of its toxic contexts."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            tokens = _tokenize(texts)
            labels = batch["label"][rows].to_numpy()
            word_doc_pairs = np.sort(tokens.ids.astype(np.int64) << 32 | tokens.rows)
            word_doc_pairs = word_doc_pairs[np.diff(word_doc_pairs, prepend=-1) > 0]
            bins = 2 * (word_doc_pairs >> 32) + labels[word_doc_pairs.astype(np.uint32)]
            clean, toxic = (
                np.bincount(bins, minlength=2 * len(tokens.spellings)).reshape(-1, 2).T
            )

            toxic_positions = np.flatnonzero(labels[tokens.rows])
            has_previous = np.diff(tokens.rows, prepend=-1)[toxic_positions] == 0
            context_hashes = tokens.windows(3)[0][toxic_positions - has_previous].view(
                np.int64
            )
            contexts = np.zeros(len(tokens.spellings), np.int64)
            np.bitwise_or.at(
                contexts, tokens.ids[toxic_positions], 1 << (context_hashes & 63)
            )
            word_counts = pa.record_batch(
                {
                    "word": tokens.spellings,
                    "toxic": toxic,
                    "clean": clean,
                    "contexts": contexts,
                }
            )
            yield word_counts.filter(
                _lookup_function_symbols(tokens.spellings) == Symbol.WORD
            )


def _reweight_lexicon(
    lexicon: Mapping, matched_df: DataFrame
) -> dict[str, tuple[Symbol, float]]:
    """Reweight entries by their asserted matches, dropping words that merely co-occur with cues."""
    is_asserted = ~F.arrays_overlap("findings", F.lit(["negated", "reported"]))
    entries_df = matched_df.sparkSession.createDataFrame(
        pa.table({"entry": list(lexicon)})
    )
    entry_stats_df = (
        matched_df.select("label", F.inline("clauses"))
        .where(is_asserted)
        .withColumn("entry", F.explode(_get_lexicon_keys(F.col("cue"))))
        .join(F.broadcast(entries_df), "entry")
        .groupBy("entry")
        .agg(
            F.round(F.sum(F.col("label") * F.col("unexplained")), 6),
            F.sum(1 - F.col("label")),
        )
    )
    reweighted = dict(lexicon)
    seed_lexicon = _build_seed_lexicon()
    for entry, toxic_credit, n_clean in entry_stats_df.collect():
        symbol, prior = lexicon[entry]
        posterior = (toxic_credit + PRIOR_DOCUMENTS * prior) / (
            toxic_credit + n_clean + PRIOR_DOCUMENTS
        )
        reweighted[entry] = symbol, min(posterior, MAX_CHANCE)
    return {
        entry: info
        for entry, info in reweighted.items()
        if info[1] >= MIN_CHANCE or entry in seed_lexicon
    }


def _fit_weights(model: ToxicityModel, matched_df: DataFrame) -> dict[str, float]:
    """Adjust the prior weights by logistic regression on each document's strongest clause."""
    feature_names = list(model.weights)

    def select_strongest(batch: pa.Array) -> pa.Array:
        best = [
            max(filter(None, map(featurize, clauses)), default=None)
            for clauses in batch.to_pylist()
        ]
        return pa.array(
            best, pa.struct({"log_odds": pa.float64(), "found": pa.list_(pa.bool_())})
        )

    def featurize(clause: dict) -> tuple[float, list[bool]] | None:
        if clause["entry"] not in model.lexicon:
            return None
        features, (_, probability) = clause["findings"], model.lexicon[clause["entry"]]
        log_odds = logit(probability) + sum(map(model.weights.get, features))
        return round(log_odds, 1), [name in features for name in feature_names]

    strongest = F.arrow_udf(select_strongest, "log_odds double, found array<boolean>")(
        "clauses"
    )
    clauses_df = matched_df.select(strongest.alias("clause"), "label").select(
        "clause.*", "label"
    )
    grouped = clauses_df.groupBy(clauses_df.columns)
    # Safe to collect: a few hundred log-odds values times the combinations of 5 features and a label.
    count_rows = sorted(
        row for row in grouped.count().collect() if row.log_odds is not None
    )
    if not count_rows:
        return dict(model.weights)
    offset, design_matrix, targets, counts = (
        np.array(column, np.float64) for column in zip(*count_rows)
    )
    deltas = fit_logistic(design_matrix, targets, counts, penalty=1.0, offset=offset)
    return {
        name: model.weights[name] + float(delta)
        for name, delta in zip(feature_names, deltas)
    }


# ---------------------------------------------------------------------------------------------
# Matching
# ---------------------------------------------------------------------------------------------


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase word and punctuation tokens, with a pilcrow for each newline."""
    chunks = Words.split(pc.replace_substring(texts, "\n", " ¶ "))
    lowercased = pc.utf8_lower(chunks.spellings)
    # Most chunks are purely alphabetic, so only run the regexes on the rest.
    is_mixed = pc.invert(pc.utf8_is_alpha(lowercased))
    mixed = lowercased.filter(is_mixed)
    for pattern, replacement in (
        (r"\bwon['’]t\b", "will not"),
        (r"n['’]t\b", " not"),
        (rf"[^\pL\pM\pN{_PUNCTUATION}]+", " "),
        (f"[{_PUNCTUATION}]", r" \0 "),
    ):
        mixed = pc.replace_substring_regex(mixed, pattern, replacement)
    parts = Words.split(pc.replace_with_mask(lowercased, is_mixed, mixed))
    n_parts = parts.count()
    sizes = n_parts[chunks.ids]
    ids = parts.ids[concat_ranges((np.cumsum(n_parts) - n_parts)[chunks.ids], sizes)]
    return Words(parts.spellings, ids, np.repeat(chunks.rows, sizes), len(texts))


def _lookup_indices(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(words, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )


def _lookup_function_symbols(words: pa.Array) -> np.ndarray:
    symbol_by_word = {
        word: symbol for symbol, group in FUNCTION_WORDS.items() for word in group
    }
    symbols = np.array([*symbol_by_word.values(), Symbol.WORD], np.int8)
    return symbols[_lookup_indices(words, list(symbol_by_word))]


class _Matcher:
    """Runs the grammar only on clauses that contain a lexicon word, since no others can match."""

    def __init__(self, model: ToxicityModel):
        self._entries = list(model.lexicon)
        # Index -1 is a sentinel for out-of-vocabulary words.
        self._symbols = np.array(
            [*(s for s, _ in model.lexicon.values()), Symbol.WORD], np.int8
        )
        self._weights = np.r_[
            logit(np.array([p for _, p in model.lexicon.values()])), -np.inf
        ]
        self._match = lru_cache(1 << 14)(
            lambda *clause: find_best_match(*clause, model.weights)
        )

    def clauses(self, texts: pa.Array) -> Iterator[list[Clause]]:
        """Yield, for each text, the strongest clause per cue word in descending order of score."""
        tokens = _tokenize(texts)
        entry_indices = self._look_up(tokens.spellings)
        function_symbols = _lookup_function_symbols(tokens.spellings)
        symbols = np.where(
            function_symbols == Symbol.WORD,
            self._symbols[entry_indices],
            function_symbols,
        )[tokens.ids]
        is_quoted = _compute_quote_mask(tokens, symbols)

        best_by_text = [{} for _ in range(len(texts))]
        for positions in _find_clauses_with_cues(tokens, symbols):
            start = positions[0]
            clause_symbols = tuple(symbols[positions].tolist())
            weights = tuple(
                self._weights[entry_indices[tokens.ids[positions]]].tolist()
            )
            # Prepend the opening quote to a clause that starts inside a quotation.
            n_prefix = int(is_quoted[start])
            if match := self._match(
                (Symbol.QUOTE,) * n_prefix + clause_symbols, (0.0,) * n_prefix + weights
            ):
                best_by_cue, word_id = (
                    best_by_text[tokens.rows[start]],
                    tokens.ids[positions[match.cue - n_prefix]],
                )
                best_by_cue[word_id] = max(match, best_by_cue.get(word_id, match))
        for best_by_cue in best_by_text:
            sort_keys = [
                (-m.log_odds, tokens.spellings[w].as_py(), w)
                for w, m in best_by_cue.items()
            ]
            text_clauses, unexplained = [], 1.0
            for _, cue, word_id in sorted(sort_keys):
                log_odds, _, features = best_by_cue[word_id]
                entry = self._entries[entry_indices[word_id]]
                probability = float(sigmoid(log_odds))
                text_clauses.append(
                    Clause(cue, entry, features, probability, unexplained)
                )
                unexplained *= 1 - probability
            yield text_clauses

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word's highest-weighted exact or stem entry, or -1 if none."""
        stems = [entry[:-1] if entry.endswith("*") else " " for entry in self._entries]
        best = _lookup_indices(words, self._entries)
        for suffix_length in range(1, MAX_ENDING + 1):
            stem_indices = _lookup_indices(
                pc.utf8_slice_codeunits(words, 0, -suffix_length), stems
            )
            best = np.where(
                self._weights[stem_indices] > self._weights[best], stem_indices, best
            )
        return best


def _compute_quote_mask(tokens: Words, symbols: np.ndarray) -> np.ndarray:
    """Return whether a quotation is open before each token.

    Quotes on a line with an odd number of them are rewritten to ``PAUSE`` in ``symbols``, in place.
    """
    quote_positions = np.flatnonzero(symbols == Symbol.QUOTE)
    toggles = np.zeros(len(symbols) + 1, bool)
    if len(quote_positions):
        line_breaks = np.flatnonzero(
            (_lookup_indices(tokens.spellings, ["¶"]) == 0)[tokens.ids]
        )
        line_ids = tokens.rows[quote_positions] + np.searchsorted(
            line_breaks, quote_positions
        )
        is_paired = np.bincount(line_ids)[line_ids] % 2 == 0
        (
            symbols[quote_positions[~is_paired]],
            toggles[quote_positions[is_paired] + 1],
        ) = (Symbol.PAUSE, True)
    return np.logical_xor.accumulate(toggles)


def _find_clauses_with_cues(tokens: Words, symbols: np.ndarray) -> list[np.ndarray]:
    """Return token positions per clause with a cue, capping plain-word runs at ``CONTEXT_WINDOW``."""
    cue_positions = np.flatnonzero(
        (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
    )
    if not len(cue_positions):
        return []
    bounds = np.sort(
        np.r_[0, np.flatnonzero(symbols == Symbol.END) + 1, np.cumsum(tokens.count())]
    )
    end_indices = np.unique(np.searchsorted(bounds, cue_positions, "right"))
    starts = bounds[end_indices - 1]
    sizes = bounds[end_indices] - bounds[end_indices - 1]
    positions = concat_ranges(starts, sizes)
    anchors = np.where(
        symbols[positions] != Symbol.WORD, positions, np.repeat(starts - 1, sizes)
    )
    positions = positions[positions - np.maximum.accumulate(anchors) <= CONTEXT_WINDOW]
    return np.split(positions, np.searchsorted(positions, starts[1:]))
