import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import whitening
from tallyhouse.llm.whitening import (
    iter_eigenpairs,
    fit_whitening,
    compute_polar_factor,
    whiten,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
EIGENVALUES = [0, 1e-9, 1, 1 + 1e-13, 1 + 1e-7, 2, 3, 1e6]


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T, rotation


def test_polar_factor_equals_matrix_sign_when_ill_conditioned():
    eigenvalues = np.logspace(-12, 0, 20) * np.tile([1, 1, -1, -1], 5)
    assert compute_polar_factor(np.diag(eigenvalues)) == pytest.approx(
        np.diag(np.sign(eigenvalues))
    )
    matrix, rotation = make_matrix_with_spectrum(eigenvalues[10:])
    matrix_sign = rotation * np.sign(eigenvalues[10:]) @ rotation.T
    assert compute_polar_factor(matrix) == pytest.approx(matrix_sign, abs=1e-8)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(EIGENVALUES), min_size=1, max_size=12), st.booleans())
def test_eigenpairs_with_repeated_clustered_and_zero_eigenvalues(spectrum, rotated):
    matrix = (
        make_matrix_with_spectrum(spectrum)[0]
        if rotated
        else np.diag(np.array(spectrum, float))
    )
    eigenvalues, eigenvectors = map(np.array, zip(*iter_eigenpairs(matrix)))
    tolerance = {"abs": 1e-12 * max(spectrum), "rel": 0}
    assert eigenvalues == pytest.approx(sorted(spectrum, reverse=True), **tolerance)
    assert eigenvectors @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, **tolerance
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(spectrum)), abs=1e-12
    )


def test_whitening_matches_numpy_eigensolver(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 24)) @ rng.normal(size=(24, 24)) + 1e8
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), VECTOR_SCHEMA
    ).repartition(3)
    model = fit_whitening(vectors_df, n_components=5)
    actual = np.array(
        [row.whitened for row in sorted(whiten(vectors_df, model).collect())]
    )

    centred = points - points.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 400)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-6:-1]
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )
    assert model.explained == pytest.approx(eigenvalues[:-6:-1] / eigenvalues.sum())
    assert np.cov(actual.T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


def test_invalid_vectors_are_ignored_and_zero_variance_components_are_zero(spark):
    invalid = [
        None,
        [],
        [1.0, None, 0.0],
        [np.nan, 0.0, 0.0],
        [-np.inf, 0.0, 0.0],
        [1.0] * 5000,
    ]
    valid = [[0.0, 0.0, 7.0], [0.0, 0.0, 7.0], [6.0, 8.0, 7.0], [6.0, 8.0, 7.0]]
    vectors_df = spark.createDataFrame(
        [(None, v) for v in valid + invalid], VECTOR_SCHEMA
    ).coalesce(2)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["vector", "whitened", "length"], F.lit("clash"))
    )
    model = fit_whitening(vectors_df, n_components=8)
    assert (model.moments.n, *model.explained) == pytest.approx((4, 1, 0, 0))
    expected = [pytest.approx([sign, 0, 0]) for sign in (-1, -1, 1, 1)] + [None] * 6
    assert [row.whitened for row in whiten(vectors_df, model).collect()] == expected


def test_whitening_handles_single_vector_and_empty_input(spark):
    single_df = spark.createDataFrame([(1, [2.0, 3.0])], VECTOR_SCHEMA).coalesce(1)
    model = fit_whitening(single_df)
    assert (
        whiten(single_df, model).first().whitened == model.explained.tolist() == [0, 0]
    )
    assert (
        fit_whitening(single_df.limit(0)) is None
        and whiten(single_df, None).first().whitened is None
    )


def test_whitened_sample_embeddings_have_identity_covariance(spark, medium_dir):
    vectors_df = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    moments = whitening.moments(
        whiten(vectors_df, fit_whitening(vectors_df)), "whitened"
    )
    assert moments.n == vectors_df.count()
    assert moments.covariance == pytest.approx(np.eye(len(moments.mean)), abs=1e-9)
