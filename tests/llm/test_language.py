import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language
from tallyhouse.llm.language import (
    NGRAM_ORDER,
    UNIFORM_PROBABILITY,
    identify_language,
    train_language_models,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, SYLLABLES, prose


def extract_longest_ngrams(text):
    words = ["".join(filter(str.isalpha, word.lower())) for word in text.split()]
    padded_words = [f"^{word}$" for word in words if word]
    return [
        word[max(end - NGRAM_ORDER, 0) : end]
        for word in padded_words
        for end in range(2, len(word) + 1)
    ]


def reference_cross_entropy(training_text, text):
    counts = Counter(extract_longest_ngrams(training_text))
    suffixes = {gram[start:] for gram in counts for start in range(len(gram) - 1)}
    counts.update(gram[1:] for gram in suffixes)

    def probability(gram):
        if not gram:
            return UNIFORM_PROBABILITY
        count_of_counts = Counter(
            n for other, n in counts.items() if len(other) == len(gram)
        )
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not context_counts:
            return probability(gram[1:])
        backoff_mass = discount * len(context_counts) * probability(gram[1:])
        return (max(counts[gram] - discount, 0) + backoff_mass) / sum(context_counts)

    return np.mean(
        [-math.log2(probability(gram)) for gram in extract_longest_ngrams(text)]
    )


def predict_languages(spark, models, texts):
    df = spark.createDataFrame(enumerate(texts), "n long, text string").coalesce(1)
    predictions_df = identify_language(df, models).select("doc.n", "found")
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def training_rows():
    return [(prose(n, 40, lang), lang) for lang in SYLLABLES for n in range(60)]


@pytest.fixture(scope="module")
def models(spark, training_rows):
    return train_language_models(
        spark.createDataFrame(training_rows, "text string, lang string")
    )


def test_cross_entropy_matches_recursive_reference(spark, models, training_rows):
    training_text = " ".join(text for text, lang in training_rows if lang == "north")
    texts = [prose(900, 8), "Karimo, KAXQ-sen 12 tu"]
    expected = [reference_cross_entropy(training_text, text) for text in texts]
    entropies = [
        prediction.cross_entropy
        for prediction in predict_languages(spark, models, texts)
    ]
    assert entropies == pytest.approx(expected)


@pytest.mark.parametrize("head_bytes", [0, 20_000])
def test_results_are_independent_of_head_size(spark, models, training_rows, head_bytes):
    training_df = spark.createDataFrame(
        training_rows, "text string, lang string"
    ).coalesce(2)
    split_models = train_language_models(training_df, head_bytes)
    # Synthetic texts with seen, unseen and no n-grams, including one duplicate.
    texts = [
        *(prose(902, 30, lang) for lang in SYLLABLES),
        "kaxq 日本",
        "kaxq 日本",
        "12",
        None,
    ]
    expected = [
        pytest.approx(tuple(prediction))
        for prediction in predict_languages(spark, models, texts)
    ]
    assert [
        tuple(prediction)
        for prediction in predict_languages(spark, split_models, texts)
    ] == expected
    tables = [
        table for head in split_models.heads for table in (head.masses, head.backoffs)
    ]
    empty_context_bytes = 12 * len(split_models.heads)
    assert (
        sum(t.keys.nbytes + t.values.nbytes for t in tables)
        <= head_bytes + empty_context_bytes
    )
    assert models.tail is None and split_models.tail.where(F.col("key") == 0).isEmpty()
    assert [head.max_bits for head in split_models.heads] == [
        head.max_bits for head in models.heads
    ]


def test_accepts_known_languages_and_rejects_unknown_language(spark, models):
    unknown_text = "why would anybody hyphenate wryly through fifty awkward myths"
    texts = [prose(901, 30, lang) for lang in SYLLABLES]
    *known_preds, unknown_pred = predict_languages(
        spark, models, [*texts, unknown_text]
    )
    assert [prediction.lang_pred for prediction in known_preds] == list(SYLLABLES)
    assert all(
        prediction.score > 0.9 and not prediction.rejected for prediction in known_preds
    )
    assert (
        unknown_pred.rejected
        and unknown_pred.score < 0.5
        and unknown_pred.lang_pred in SYLLABLES
    )


def test_rare_language_is_calibrated_regardless_of_fold_assignment(
    spark, training_rows
):
    rows = [row for row in training_rows if row[1] != "east"] + training_rows[-10:]
    in_first_fold = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    models = train_language_models(
        docs.where((F.col("lang") != "east") | ~in_first_fold)
    )
    # The second text is synthetic junk in the rare language's script.
    valid_pred, junk_pred = predict_languages(
        spark, models, [prose(903, 30, "east"), "дыщу кюфы вэхю дани"]
    )
    assert (valid_pred.lang_pred, valid_pred.rejected) == ("east", False)
    assert (junk_pred.lang_pred, junk_pred.rejected) == ("east", True)
    assert junk_pred.cross_entropy < -math.log2(UNIFORM_PROBABILITY)


def test_probabilities_sum_to_one_and_ties_break_alphabetically(spark):
    training_df = spark.createDataFrame(
        [(prose(1), "b"), (prose(1), "a")], "text string, lang string"
    )
    (model,) = train_language_models(training_df.where(F.col("lang") == "a")).heads
    seen_grams = {
        gram[start:]
        for gram in extract_longest_ngrams(prose(1))
        for start in range(len(gram))
    }
    assert len(model.masses.keys) == len(seen_grams)
    grams = np.tile([0, *map(ord, "rak^")], (int(1 / UNIFORM_PROBABILITY), 1)).astype(
        np.uint32
    )
    grams[:, 0] = np.arange(1, len(grams) + 1)
    assert model.probabilities(language.Grams(grams)).sum() == pytest.approx(1)
    assert (
        predict_languages(spark, train_language_models(training_df), [prose(2)])[
            0
        ].lang_pred
        == "a"
    )


@pytest.mark.parametrize("head_bytes", [1000, 1 << 20])
def test_edge_case_rows_get_trained_language_unless_they_have_no_letters(
    odd_documents, head_bytes
):
    models = train_language_models(odd_documents, head_bytes)
    assert identify_language(odd_documents.limit(0), models).collect() == []
    predictions_df = identify_language(odd_documents, models)
    rows = predictions_df.select("doc.doc_id", "found").collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for doc_id, prediction in rows:
        if doc_id in (0, 1, 2, 4):
            assert tuple(prediction) == ("und", 0.0, True, None, None)
        else:
            assert (
                prediction.lang_pred in ("north", "south")
                and 0 <= prediction.score <= 1
            )


def test_empty_training_set_does_not_reject_text_with_letters(spark, no_documents):
    models = train_language_models(no_documents)
    assert models.heads == []
    assert tuple(predict_languages(spark, models, ["word"])[0])[:3] == (
        "und",
        0.0,
        False,
    )


def test_identifies_language_of_held_out_sample_documents(spark, medium_dir):
    labelled_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions_df = language.document_languages(spark, medium_dir).join(
        labelled_df.drop("text"), "doc_id"
    )
    held_out = predictions_df.where(F.col("held_out")).collect()
    assert len(held_out) > 100
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in held_out])
        >= 0.98
    )
