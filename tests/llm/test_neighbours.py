import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import neighbours
from tallyhouse.llm.common import collect_sample
from tallyhouse.llm.neighbours import CentroidGraph, build_index, search

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def recall_at_k(results, points, k=5):
    similarities = l2_normalize(points) @ l2_normalize(points).T
    assert [row.score for row in results] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in results], abs=1e-12
    )
    np.fill_diagonal(similarities, -2)
    return np.mean(
        [row.vec_id in np.argsort(-similarities[row.query_id])[:k] for row in results]
    )


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(0)
    # Skew the data so that a third of the points fall in one cluster.
    cluster_ids = np.maximum(rng.integers(-20, 40, 3000), 0)
    points = rng.normal(size=(40, 16))[cluster_ids] + 0.25 * rng.normal(size=(3000, 16))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), VECTOR_SCHEMA
    ).coalesce(2)
    index = build_index(vectors_df, recall=0.98, list_size=32)
    results = search(
        index, vectors_df.where(F.col("vec_id") % 20 == 0), tile_rows=24
    ).collect()

    assert sorted((row.query_id, row.rank) for row in results) == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 6)
    ]
    assert recall_at_k(results, points) >= 0.93 and index.measured_recall >= 0.98
    assert index.postings.count() == 3000 < index.list_sizes.sum()
    assert index.list_sizes.max() < 4 * index.list_sizes.mean()
    probed_lists = neighbours._select_probe_lists(
        index.graph,
        index.list_sizes > 5,
        l2_normalize(points),
        index.n_nearest,
        index.ratio,
    )
    assert len(probed_lists.flatten()) / 3000 < 0.25 * len(index.list_sizes)


def test_exact_search_has_full_recall_on_low_recall_index(spark):
    points = np.random.default_rng(2).normal(size=(1500, 24))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), VECTOR_SCHEMA
    ).coalesce(2)
    index = build_index(vectors_df, recall=0.2, list_size=16, max_replicas=1)
    queries_df = vectors_df.where(F.col("vec_id") % 50 == 0)
    approx_rows, exact_rows = (
        search(index, queries_df, exact=exact).collect() for exact in (False, True)
    )
    assert (
        len(exact_rows) == 150
        and recall_at_k(approx_rows, points) < recall_at_k(exact_rows, points) == 1
    )


def test_collect_sample_matches_full_sort_and_limit(spark):
    df = spark.range(200_000)
    sort_key = F.xxhash64("id")
    assert (
        collect_sample(df, 200_000, 500, sort_key)
        == df.orderBy(sort_key).limit(500).toArrow()
    )


def test_centroid_graph_finds_nearest_centroid():
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(2000, 12)))
    points = l2_normalize(rng.normal(size=(300, 12)))
    nearest, distances = CentroidGraph(centroids).nearest(points, 16)
    assert np.mean(nearest[:, 0] == (points @ centroids.T).argmax(axis=1)) > 0.98
    assert (np.diff(distances) >= 0).all() and all(
        len(set(row)) == 16 for row in nearest
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (9, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (1, [0.0, -1.0]),
    ]
    rows += [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [nan, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(14, [infinity, 1.0]), (15, []), (16, [1.0, 0.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["lists", "score", "rank", "list"], F.lit("x"))
    )
    results = sorted(map(tuple, search(build_index(vectors_df), vectors_df).collect()))
    assert {query_id for query_id, *_ in results} == {1, 3, 5, 9} and len(results) == 12
    assert results[-3:] == [(9, 1, 3, 1.0), (9, 2, 5, 1.0), (9, 3, 1, 0.0)]


def test_identical_vectors_are_ranked_by_id(spark):
    vectors_df = spark.createDataFrame(
        [(n, [0.3, 0.7, 0.1]) for n in range(600)], VECTOR_SCHEMA
    ).coalesce(2)
    result_df = search(
        build_index(vectors_df), vectors_df.where(F.col("vec_id") == 2), tile_rows=100
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3, 4, 5]


def test_pruning_duplicate_vectors_does_not_change_results(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(900, 8))
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), VECTOR_SCHEMA
    ).coalesce(2)
    index = build_index(vectors_df, list_size=32)
    assert index.postings.count() == 900
    assert neighbours._settle_ties(index, 5).postings.count() == 600 + 6

    results = sorted(search(index, vectors_df).collect())
    monkeypatch.setattr(neighbours, "_settle_ties", lambda index, k: index)
    assert results == sorted(search(index, vectors_df).collect())
    assert [row.vec_id for row in results[:5]] == [3, 6, 9, 12, 15]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1)
    result_df = search(build_index(vectors_df), vectors_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(spark.read.parquet(f"{data_dir}/embeddings.parquet").collect())
    results = neighbours.nearest_embeddings(spark, data_dir).collect()
    assert len(results) == 5 * len(rows[::50])
    assert recall_at_k(results, np.array([row.embedding for row in rows])) >= 0.9
