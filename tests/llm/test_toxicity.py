"""Tests for toxicity scoring. All abusive text in this module is synthetic test data."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import toxic_grammar, toxicity
from tallyhouse.llm.toxic_grammar import PRIOR_WEIGHTS, Symbol, find_best_match
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "You're PATHETIC!",
    "No, you fool",
    "You are not wrong, but you are a moron",
    "I don't think you're not stupid",
    "I'll find you and kill you",
    "We are going to hurt all of you",
    "Kill yourself",
    "I said you are an idiot",
    'He said "hello" and you are an idiot',
    'A 12" pizza, you idiot',
    f"{prose(1, 30_000)}\nyou idiot",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid",
    "Take out the trash",
    "I will never hurt you",
    "I won't hurt you",
    "Smoking will kill you",
    "I will kill the process before it stops you",
    "She said that he is an idiot",
    'The note read "Go away. I will kill you."',
    "Is it you? The garbage is full",
]


def predict_toxicity(spark, model, texts):
    texts_df = spark.createDataFrame(enumerate(texts), "n long, text string").coalesce(
        1
    )
    return [
        prediction
        for _, prediction in sorted(
            texts_df.select("n", score_toxicity(model)).collect()
        )
    ]


def trained(spark, examples):
    labeled_df = spark.createDataFrame(
        [(n, toxic, text) for n, (text, toxic) in enumerate(examples)],
        f"{LABEL_SCHEMA}, text string",
    ).coalesce(2)
    return train_toxicity(labeled_df.drop("toxic"), labeled_df.drop("text"))


def enumerate_accepted_paths(transducer, symbols):
    """Return (output, findings) for every accepting path through the transducer."""
    paths = [(start, (), ()) for start in transducer.starts]
    for symbol in symbols:
        paths = [
            (arc.state, (*output, arc.output), findings + arc.findings)
            for state, output, findings in paths
            for arc in transducer.arcs(state, symbol)
        ]
    return [
        (output, findings)
        for state, output, findings in paths
        if transducer.accepts(state)
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(list(Symbol)[:10]), st.integers(-3, 3)), max_size=14
    )
)
def test_composed_transducer_matches_brute_force_best_path(clause):
    symbols = [symbol for symbol, _ in clause]
    cue_weights = [weight for _, weight in clause]
    paths = enumerate_accepted_paths(
        toxic_grammar.INSULT, symbols
    ) + enumerate_accepted_paths(toxic_grammar.THREAT, symbols)
    for transducer in toxic_grammar.CONTEXT_TRANSDUCERS:
        paths = [
            (output, findings + new_findings)
            for inputs, findings in paths
            for output, new_findings in enumerate_accepted_paths(transducer, inputs)
        ]
    path_scores = [
        cue_weights[output.index(Symbol.CUE)] + sum(map(PRIOR_WEIGHTS.get, findings))
        for output, findings in paths
    ]
    match = find_best_match(symbols, cue_weights, PRIOR_WEIGHTS)
    assert (match and match.log_odds) == max(path_scores, default=None)


def test_classifies_by_clause_context_rather_than_keywords(spark):
    predictions = predict_toxicity(
        spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS
    )
    flagged = [
        text
        for text, prediction in zip(TOXIC_TEXTS + NON_TOXIC_TEXTS, predictions)
        if prediction.predicted
    ]
    assert flagged == TOXIC_TEXTS
    assert predictions[len(TOXIC_TEXTS)].clauses[0].findings == [
        "insult",
        "targeted",
        "negated",
    ]


def test_truncating_long_runs_of_neutral_words_preserves_matches(spark):
    texts = [
        f"{prefix} {'la ' * n}fool" for prefix in ("you", "not") for n in (4, 5, 50)
    ]
    findings = [
        p.clauses[0].findings[1:]
        for p in predict_toxicity(spark, ToxicityModel(), texts)
    ]
    assert findings == [["targeted"], [], [], ["negated"], [], []]


def test_learns_new_insults_but_not_co_occurring_words(spark):
    suffixes = ["a", "en", "ino", "us"]
    examples = [(prose(n, 30), 0) for n in range(400)]
    examples += [
        (f"{prose(n, 30)} grumbl{suffixes[n % 4]}", 1) for n in range(400, 440)
    ]
    # Two benign words: "teapot" mostly co-occurs with insults, and "walrus" appears only in duplicates.
    examples += [(f"teapot {n}. grumbla. grumblen", 1) for n in range(60)]
    examples += [(f"teapot {n}", 0) for n in range(8)] + [
        ("my walrus. grumbla", 1)
    ] * 60
    model = trained(spark, examples)
    texts = [
        "such a grumblix",
        "you are not a grumbla",
        "a teapot",
        "a walrus",
        prose(999, 3000),
    ]
    assert [
        prediction.predicted for prediction in predict_toxicity(spark, model, texts)
    ] == [1, 0, 0, 0, 0]


def test_labels_can_override_prior_grammar_weight(spark):
    examples = [(prose(n, 9), 0) for n in range(200)] + [
        (f"you idiot {n}", 1) for n in range(30)
    ]
    reported_speech = "She said you are an idiot"
    models = [
        trained(spark, examples + [(reported_speech, label)] * 3) for label in (0, 1)
    ]
    non_toxic_weight, toxic_weight = (model.weights["reported"] for model in models)
    assert non_toxic_weight <= PRIOR_WEIGHTS["reported"] < toxic_weight


def test_edge_case_rows_and_labels_produce_valid_scores(spark, odd_documents):
    labels = [
        (0, 1),
        (3, 1),
        (3, 1),
        (9, 0),
        (20, None),
        (21, 0),
        (21, 1),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(odd_documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    results = odd_documents.select(score_toxicity(model)).collect()
    assert [tuple(prediction) for (prediction,) in results] == [(0.0, 0, [])] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_training_without_both_classes_returns_default_model(
    spark, odd_documents, no_documents
):
    labels_df = spark.createDataFrame([(3, 1)], LABEL_SCHEMA)
    assert train_toxicity(odd_documents, labels_df) == ToxicityModel()
    assert train_toxicity(no_documents, labels_df.limit(0)) == ToxicityModel()
    assert no_documents.select(score_toxicity(ToxicityModel())).collect() == []
    assert predict_toxicity(spark, ToxicityModel(), [None])[0].score == 0


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity.toxic_documents(spark, data_dir)
        .where(F.col("held_out"))
        .join(labels_df, "doc_id")
    )
    y_true, y_pred = np.array(held_out_df.select("toxic", "predicted").collect()).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.02
