import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import classifier
from tallyhouse.llm.classifier import co_train, score_quality
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, junk, prose
from tests.support import settings


def test_sparse_fit_matches_dense_newton_method_for_each_fold(spark):
    rows = [
        (n, junk(n) if n % 4 == 0 else prose(n, 12), "north", "a", 1) for n in range(60)
    ]
    doc_id = F.col("doc_id")
    training_cols = {
        "label": ((doc_id % 4 > 0) != (doc_id % 11 == 0)).cast("int"),
        "weight": 1 + doc_id % 3 / 2,
        "fold": (doc_id % 6).cast("int"),
    }
    examples = classifier.extract_features(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).withColumns(training_cols)
    materialized_df = spark.createDataFrame(examples.toArrow())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        fold_coefs = classifier.fit_content_model(materialized_df, tolerance=1e-10)

    train_rows = materialized_df.select("content.*", *training_cols).collect()
    shape_features = np.array([row.shape for row in train_rows])
    word_bags = [np.frombuffer(row.words, np.int32) for row in train_rows]
    word_indices = np.unique(np.concatenate(word_bags))
    word_features = np.array(
        [np.isin(word_indices, bag) / np.sqrt(len(bag)) for bag in word_bags]
    )
    labels, weights, folds = (
        np.array([row[name] for row in train_rows]) for name in training_cols
    )
    l2_penalty = np.r_[0.01, np.ones(12), np.full(len(word_indices), 0.1)]
    for fold, coefs in enumerate(fold_coefs):
        train_features = shape_features[folds != fold]
        design = np.c_[
            np.ones(60),
            (shape_features - train_features.mean(0)) / (train_features.std(0) + 0.05),
            word_features,
        ]
        train_weights = weights * (folds != fold)
        expected_coefs = np.zeros(len(l2_penalty))
        for _ in range(15):
            probs = 1 / (1 + np.exp(-design @ expected_coefs))
            hessian = design.T * (
                train_weights * probs * (1 - probs)
            ) @ design + np.diag(l2_penalty)
            gradient = (
                design.T @ (train_weights * (probs - labels))
                + l2_penalty * expected_coefs
            )
            expected_coefs -= np.linalg.solve(hessian, gradient)
        margins = (
            coefs[0]
            + shape_features @ coefs[1:13]
            + word_features @ coefs[13 + word_indices]
        )
        assert margins == pytest.approx(design @ expected_coefs, abs=0.005)
        assert np.count_nonzero(coefs[13:]) <= len(word_indices)


def test_text_view_learns_unlabelled_keywords_from_metadata_pseudo_labels(spark):
    # Synthetic spam. In both sources, unlabelled documents use different keywords to labelled ones.
    keywords = {True: ["casino", "garden"], False: ["payday", "violin"]}
    rows = [
        (
            n,
            f"{prose(n, 10)} {keywords[n < 300][n % 2]}",
            "north",
            ["farm", "press"][n % 2],
            70,
        )
        for n in range(700)
    ]
    docs = spark.createDataFrame(rows[:600], DOCUMENT_SCHEMA).coalesce(2)
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(300)], "doc_id long, quality int"
    )
    test_df = spark.createDataFrame(rows[600:], DOCUMENT_SCHEMA).withColumn(
        "source", F.lit("new")
    )

    def compute_accuracy(model):
        predictions = test_df.select(
            "doc_id", score_quality(test_df, model)["kept"]
        ).collect()
        return np.mean([is_kept == bool(n % 2) for n, is_kept in predictions])

    co_trained = co_train(docs, labels, rounds=1)
    assert co_trained.pseudo_labels[0] > 250
    assert (
        compute_accuracy(co_train(docs, labels, rounds=0)) < 0.7
        and compute_accuracy(co_trained) > 0.97
    )


def test_classifier_predicts_held_out_labels(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    is_held_out = F.col("doc_id") % 3 == 0
    model = co_train(docs, labels.where(~is_held_out))
    predictions_df = docs.select(
        "doc_id", score_quality(docs, model)["kept"].alias("kept")
    )
    by_quality = predictions_df.join(labels.where(is_held_out), "doc_id").groupBy(
        "quality"
    )
    keep_rate = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.1


def test_learns_labels_that_depend_only_on_keywords(spark):
    # Synthetic spam: normal prose plus one keyword of the same length as its non-spam counterpart.
    keywords = [["casino", "payday", "jewels"], ["garden", "violin", "bridge"]]
    rows = [
        (n, f"{prose(n)} {keywords[n % 2][n % 3]}", "north", "a", 500)
        for n in range(1500)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(1200)], "doc_id long, quality int"
    )
    model = co_train(docs, labels, rounds=1)
    unlabelled_df = docs.where(F.col("doc_id") >= 1200)
    predictions = unlabelled_df.select(
        "doc_id", score_quality(docs, model)["kept"]
    ).collect()
    assert sum(is_kept == bool(n % 2) for n, is_kept in predictions) >= 0.97 * len(
        predictions
    )


def test_metadata_view_learns_unlabelled_sources_from_text_pseudo_labels(spark):
    sources = {"press": prose, "farm": junk, "new press": prose, "new farm": junk}
    rows = [
        (100 * source_idx + n, make_text(100 * source_idx + n), "north", source, 500)
        for source_idx, (source, make_text) in enumerate(sources.items())
        for n in range(60)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    labels = docs.where(F.col("doc_id") < 200).select(
        "doc_id", (F.col("source") == "press").cast("int").alias("quality")
    )

    def get_metadata_scores(model):
        score = score_quality(docs, model)["metadata_score"]
        return dict(docs.select("source", score).distinct().collect())

    baseline = co_train(docs, labels, rounds=0)
    co_trained = co_train(docs, labels)
    assert get_metadata_scores(baseline)["new farm"] == pytest.approx(0.5, abs=0.05)
    scores = get_metadata_scores(co_trained)
    assert scores["new farm"] < 0.15 and scores["new press"] > 0.85
    assert co_trained.pseudo_labels[1] > 60


def test_edge_case_rows_and_labels_produce_valid_scores(spark, odd_documents):
    clean_rows = [(100 + n, prose(n), "north", "a", 1) for n in range(30)]
    junk_rows = [(200 + n, junk(n), "north", "a", 1) for n in range(15)]
    docs = odd_documents.unionByName(
        spark.createDataFrame(clean_rows + junk_rows, DOCUMENT_SCHEMA), True
    )
    label_rows = [(row[0], int(row[0] < 200)) for row in clean_rows + junk_rows]
    label_rows += [(20, None), (21, 0), (21, 1), (None, 0), (999, 1), (100, 1)]
    model = co_train(
        docs, spark.createDataFrame(label_rows, "doc_id long, quality int"), rounds=1
    )
    scored_rows = docs.select("doc_id", score_quality(docs, model)).collect()
    predictions = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) + 45
    assert [tuple(predictions[n])[:2] for n in range(3)] == [(0.0, False)] * 3
    assert all(0 <= prediction.score <= 1 for prediction in predictions.values())
    assert predictions[20].kept and predictions[None].kept and not predictions[200].kept


def test_single_class_labels_keep_all_non_blank_texts(spark, odd_documents):
    model = co_train(
        odd_documents, spark.createDataFrame([(3, 0)], "doc_id long, quality int")
    )
    dropped_df = odd_documents.where(~score_quality(odd_documents, model)["kept"])
    assert sorted(row.doc_id for row in dropped_df.collect()) == [0, 1, 2]


def test_empty_input_returns_no_predictions(spark, no_documents):
    model = co_train(
        no_documents, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert no_documents.select(score_quality(no_documents, model)).collect() == []
