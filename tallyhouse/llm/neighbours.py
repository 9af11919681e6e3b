"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Based on Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search",
NeurIPS 2021. Only the centroid graph is held in memory. Vectors near a cluster boundary are
replicated to the posting lists of adjacent clusters. Each query searches the graph for its nearest
centroids and prunes those whose distance exceeds a given multiple of the closest one's. The probe
count and pruning ratio are tuned by measuring recall against brute-force search. Posting lists and
queries are cogrouped into tiles of bounded size and scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import collect_sample
from tallyhouse.sources.scratch import materialize

GRAPH_DEGREE = 24
MIN_PROBES = 4
MIN_SAMPLE_PER_LIST = 16
POINT_BATCH_SIZE = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = build_index(embeddings, k=5)
    return search(index, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


class CentroidGraph:
    """Nearest-neighbour graph of unit centroids, with a few long-range edges for connectivity."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        n_centroids = len(centroids)
        strides = 4 ** np.arange(GRAPH_DEGREE // 3)
        self.edges = np.empty((n_centroids, min(GRAPH_DEGREE, n_centroids)), np.int64)
        for start in range(0, n_centroids, POINT_BATCH_SIZE):
            nodes = np.arange(start, min(start + POINT_BATCH_SIZE, n_centroids))
            scores = self.centroids[nodes] @ self.centroids.T
            np.put_along_axis(
                scores, (nodes[:, None] + strides) % n_centroids, np.inf, axis=1
            )
            self.edges[nodes] = np.argsort(-scores, axis=1)[:, : self.edges.shape[1]]

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the ``beam_width`` nearest centroids of each point by batched best-first search.

        Returns the centroid indices and their distances, nearest first.
        """
        n_centroids = len(self.centroids)
        beam_width = min(beam_width, n_centroids)
        points = points.astype(np.float32)
        entry_nodes = np.arange(beam_width) * n_centroids // beam_width
        beam = np.tile(entry_nodes, (len(points), 1))
        scores = points @ self.centroids[entry_nodes].T
        expanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), n_centroids), bool)
        visited[:, entry_nodes] = True
        while len(active := np.flatnonzero(~expanded.all(axis=1))):
            best = np.where(expanded[active], -np.inf, scores[active]).argmax(axis=1)
            expanded[active, best] = True
            neighbours = self.edges[beam[active, best]]
            new_scores = np.einsum(
                "pd,pnd->pn", points[active], self.centroids[neighbours]
            )
            new_scores[visited[active[:, None], neighbours]] = -np.inf
            visited[active[:, None], neighbours] = True
            top_indices = np.argsort(
                -np.hstack([scores[active], new_scores]), kind="stable"
            )[:, :beam_width]
            for state, new in (
                (beam, neighbours),
                (scores, new_scores),
                (expanded, new_scores == -np.inf),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_indices, axis=1
                )
        return beam, _cosine_to_distance(scores)


@dataclass(frozen=True)
class VectorIndex:
    """Inverted index whose ``postings`` store each vector once, with its assigned ``lists``."""

    graph: CentroidGraph
    postings: DataFrame
    list_sizes: np.ndarray
    n_nearest: int
    ratio: float
    measured_recall: float


def build_index(
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    list_size: int = 128,
    max_replicas: int = 4,
    closure_ratio: float = 1.2,
    max_sample_values: int = 1 << 22,
    n_tuning_queries: int = 256,
) -> VectorIndex | None:
    """Index each ``embedding`` by ``vec_id``, tuned for the target ``recall`` at ``k``.

    Centroids are fitted on a sample of at most ``max_sample_values`` scalars, with one centroid per
    ``list_size`` vectors if the sample is large enough. Each vector is assigned to up to
    ``max_replicas`` lists within ``closure_ratio`` times the distance to its nearest centroid.
    Recall is measured against a brute-force search of all rows for ``n_tuning_queries`` sampled
    vectors.

    Rows with a null id are skipped, as are vectors that are null or zero, contain a null or
    non-finite value, or do not have the most common dimension. Returns ``None`` if no rows remain.
    Duplicate rows count once, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    id_lengths = valid_vectors.select(
        "vec_id", F.size("embedding").alias("length")
    ).distinct()
    length_counts = id_lengths.groupBy("length").count()
    if not (
        most_common := length_counts.orderBy(F.col("count").desc(), "length").first()
    ):
        return None
    dimensions, n_vectors = most_common
    valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
    sample_rows = max(max_sample_values // dimensions, 1)
    sample = collect_sample(valid_vectors, n_vectors, sample_rows, F.xxhash64("vec_id"))
    n_lists = max(
        min(-(-n_vectors // list_size), len(sample) // MIN_SAMPLE_PER_LIST), 1
    )
    centroids = _fit_balanced_centroids(
        _l2_normalize(_to_scaled_matrix(sample["embedding"])), n_lists
    )
    graph = CentroidGraph(np.unique(np.round(centroids, 6), axis=0))
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign_lists(embeddings: pa.Array) -> pa.Array:
        assignments = []
        for start in range(0, len(embeddings), POINT_BATCH_SIZE):
            points = _l2_normalize(
                _to_scaled_matrix(embeddings[start : start + POINT_BATCH_SIZE])
            )
            assignments.append(
                _assign_closure_lists(
                    broadcast_graph.value, points, max_replicas, closure_ratio
                )
            )
        return pa.concat_arrays(assignments)

    postings = materialize(
        valid_vectors.withColumn(
            "lists", F.arrow_udf(assign_lists, "array<int>")("embedding")
        )
    )
    list_sizes = _compute_list_sizes(graph, postings.rows)

    # Split the allowed recall loss evenly between the probe limit and distance-ratio pruning.
    ranks, ratios = _measure_probe_requirements(
        graph, postings.rows, sample[:n_tuning_queries], k
    )
    n_nearest = max(
        int(np.quantile(ranks, (1 + recall) / 2, method="higher")), MIN_PROBES
    )
    ratio = float(np.quantile(ratios, (1 + recall) / 2, method="higher")) + 1e-4
    measured_recall = float(np.mean((ranks <= n_nearest) & (ratios <= ratio)))
    return VectorIndex(
        graph, postings.rows, list_sizes, n_nearest, ratio, measured_recall
    )


def search(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 5,
    tile_rows: int = 2048,
    exact: bool = False,
) -> DataFrame:
    """Search the index for the ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties are broken by smaller id. Queries that fail the
    indexing checks produce no rows, and the result is empty if ``index`` is ``None``. Large or
    frequently probed lists are split so each task holds about ``tile_rows`` vectors and as many
    queries.

    The first pass probes the nearest eighth of each query's lists. The second pass probes the rest
    and emits only matches that reach the first pass's ``k``-th score, so intermediate results do
    not multiply with the probe count. Identical vectors are pruned up front to avoid scoring large
    duplicate groups against themselves. With ``exact``, the second pass probes all remaining lists,
    giving full recall.
    """
    spark = queries.sparkSession
    if index is None:
        return _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    index = _settle_ties(index, k)
    broadcast_routing = spark.sparkContext.broadcast(
        (index.graph, index.list_sizes > k)
    )
    n_nearest, ratio = index.n_nearest, index.ratio

    def route_queries(embeddings: pa.Array) -> pa.Array:
        probes = []
        for start in range(0, len(embeddings), POINT_BATCH_SIZE):
            points = _l2_normalize(
                _to_scaled_matrix(embeddings[start : start + POINT_BATCH_SIZE])
            )
            probes.append(
                _select_probe_lists(*broadcast_routing.value, points, n_nearest, ratio)
            )
        return pa.concat_arrays(probes)

    routed_queries = materialize(
        _filter_valid_vectors(queries)
        .where(F.size("embedding") == index.graph.centroids.shape[1])
        .dropDuplicates(["vec_id"])
        .withColumn("lists", F.arrow_udf(route_queries, "array<int>")("embedding"))
    ).rows
    nearest_lists = F.slice("lists", 1, F.ceil(F.size("lists") / 8).cast("int"))
    first_pass = routed_queries.withColumns(
        {"lists": nearest_lists, "to_reach": F.lit(None).cast("double")}
    )
    first_matches = materialize(
        _rank_top_k(_scan_lists(index, first_pass, k, tile_rows), k)
    ).rows
    score_thresholds = first_matches.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("to_reach")
    )
    probe_lists = (
        F.sequence(F.lit(0), F.lit(len(index.list_sizes) - 1)) if exact else "lists"
    )
    second_pass = routed_queries.withColumn(
        "lists", F.array_except(probe_lists, nearest_lists)
    )
    second_matches = _scan_lists(
        index, second_pass.join(score_thresholds, "vec_id", "left"), k, tile_rows
    )
    return _rank_top_k(first_matches.drop("rank").unionByName(second_matches), k)


def _compute_list_sizes(graph: CentroidGraph, postings: DataFrame) -> np.ndarray:
    list_counts = (
        postings.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    sizes = np.zeros(len(graph.centroids), np.int64)
    sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return sizes


def _settle_ties(index: VectorIndex, k: int) -> VectorIndex:
    """Prune duplicate vectors that cannot be in any query's top ``k``, leaving results unchanged.

    Identical vectors have equal scores and ties are broken by smaller id, so only the ``k + 1``
    smallest ids are needed (one may be the query's own). Spark also applies the rank limit on the
    map side, so large duplicate groups are reduced before the shuffle.
    """
    duplicate_window = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy(
        "vec_id"
    )
    pruned_postings = materialize(
        index.postings.withColumn("turn", F.dense_rank().over(duplicate_window))
        .where(F.col("turn") <= k + 1)
        .drop("turn")
    ).rows
    return replace(
        index,
        postings=pruned_postings,
        list_sizes=_compute_list_sizes(index.graph, pruned_postings),
    )


def _scan_lists(
    index: VectorIndex, routed_queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` per tile of each query's ``lists`` that score at least ``to_reach``."""
    spark = routed_queries.sparkSession
    queries_by_list = routed_queries.withColumn("list", F.explode("lists")).drop(
        "lists"
    )
    postings_by_list = index.postings.withColumn("list", F.explode("lists")).drop(
        "lists"
    )

    # Safe to collect: one row per list, and the sample size limit bounds the number of lists.
    query_counts = queries_by_list.groupBy("list").count().toArrow()
    tile_layout = {
        "list": query_counts["list"],
        "n_blocks": -(-query_counts["count"].to_numpy() // tile_rows),
        "n_pages": index.list_sizes[query_counts["list"].to_numpy()] // tile_rows + 1,
    }
    grouped_sides = []
    for side, salt_col, n_salts_col, replica_col, n_replicas_col in (
        (queries_by_list, "block", "n_blocks", "page", "n_pages"),
        (postings_by_list, "page", "n_pages", "block", "n_blocks"),
    ):
        grouped_sides.append(
            side.join(F.broadcast(spark.createDataFrame(pa.table(tile_layout))), "list")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), n_salts_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(n_replicas_col) - 1))
            )
            .drop(n_salts_col, n_replicas_col)
            .groupBy("list", "page", "block")
        )

    def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_indices, match_indices, scores = _find_top_matches(queries, candidates, k)
        matches = pa.table(
            [
                queries["vec_id"].take(query_indices),
                candidates["vec_id"].take(match_indices),
                pa.array(scores),
            ],
            ["query_id", "vec_id", "score"],
        )
        return matches.filter(
            scores >= queries["to_reach"].fill_null(-np.inf).to_numpy()[query_indices]
        )

    return (
        grouped_sides[0]
        .cogroup(grouped_sides[1])
        .applyInArrow(score_tile, _MATCH_SCHEMA)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return vectors.where(F.col("vec_id").isNotNull() & is_valid_vector).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ranked matches per query, deduplicating those found in several lists."""
    rank_window = Window.partitionBy("query_id").orderBy(
        F.col("score").desc(), "vec_id"
    )
    rank = F.dense_rank().over(rank_window).alias("rank")
    ranked = matches.select("query_id", rank, *matches.columns[1:])
    return ranked.where(F.col("rank") <= k).distinct()


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by exact powers of two so squares cannot overflow."""
    rows = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(
        rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1], out=rows
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-30)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between unit vectors, clamped above zero for safe division."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-6))


def _fit_balanced_centroids(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit ``n_lists`` centroids by recursively bisecting the points with size-balanced 2-means."""
    if n_lists == 1:
        return _l2_normalize(points.mean(axis=0, keepdims=True))
    n_left_lists = n_lists // 2
    left_size = len(points) * n_left_lists // n_lists
    split_axis = points[0] - points[(points @ points[0]).argmin()]
    for _ in range(8):
        left_mask = np.zeros(len(points), bool)
        left_mask[np.argsort(points @ split_axis, kind="stable")[:left_size]] = True
        split_axis = (
            np.where(left_mask, -1 / left_size, 1 / (len(points) - left_size)) @ points
        )
    left_centroids = _fit_balanced_centroids(points[left_mask], n_left_lists)
    return np.vstack(
        [
            left_centroids,
            _fit_balanced_centroids(points[~left_mask], n_lists - n_left_lists),
        ]
    )


def _to_list_array(lists: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(mask.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, lists[mask].astype(np.int32))


def _assign_closure_lists(
    graph: CentroidGraph, points: np.ndarray, max_replicas: int, closure_ratio: float
) -> pa.Array:
    """Assign each point to its nearest list and to non-redundant lists within ``closure_ratio``.

    A list is redundant if its centroid is closer to an already selected centroid than to the point
    (the relative neighbourhood graph rule), since a query that probes one will usually probe both.
    """
    lists, distances = graph.nearest(points, 6 * max_replicas)
    centroids = graph.centroids[lists]
    centroid_distances = _cosine_to_distance(centroids @ centroids.transpose(0, 2, 1))
    selected = np.zeros(lists.shape, bool)
    selected[:, 0] = True
    for rank in range(1, lists.shape[1]):
        is_redundant = (
            selected & (centroid_distances[:, rank] < distances[:, rank, None])
        ).any(axis=1)
        within_ratio = distances[:, rank] <= closure_ratio * distances[:, 0]
        selected[:, rank] = (
            within_ratio & ~is_redundant & (selected.sum(axis=1) < max_replicas)
        )
    return _to_list_array(lists, selected)


def _select_probe_lists(
    graph: CentroidGraph,
    has_enough_vectors: np.ndarray,
    points: np.ndarray,
    n_nearest: int,
    ratio: float,
) -> pa.Array:
    """Select the lists to probe for each point: up to ``n_nearest`` within the distance ``ratio``.

    Always includes the ``MIN_PROBES`` nearest lists, and all lists up to and including the first
    one that has enough vectors.
    """
    # The tail of the beam is unreliable, so use a beam wider than the number of lists needed.
    beam_width = n_nearest + GRAPH_DEGREE
    lists, distances = graph.nearest(points, beam_width)
    while (
        beam_width < len(has_enough_vectors)
        and not has_enough_vectors[lists].any(axis=1).all()
    ):
        beam_width *= 2
        lists, distances = graph.nearest(points, beam_width)
    selected = distances <= ratio * distances[:, :1]
    selected[:, n_nearest:] = False
    selected[:, :MIN_PROBES] = True
    selected |= (
        np.cumsum(has_enough_vectors[lists], axis=1) - has_enough_vectors[lists] == 0
    )
    return _to_list_array(lists, selected)


def _find_top_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query row indices, candidate row indices and cosines for each query's top ``k``."""
    if not len(queries) or not len(candidates):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"])
    candidate_ids, unique_rows = np.unique(
        candidates["vec_id"].to_numpy(), return_index=True
    )
    candidate_vectors = _to_scaled_matrix(candidates["embedding"])[unique_rows]
    query_norms = np.sqrt((query_vectors**2).sum(axis=1))
    candidate_norms = np.sqrt((candidate_vectors**2).sum(axis=1))

    matches = []
    for start in range(0, len(query_vectors), 32):
        chunk = slice(start, start + 32)
        approx_scores = (
            query_vectors[chunk]
            @ candidate_vectors.T
            / candidate_norms
            / query_norms[chunk, None]
        )
        approx_scores[query_ids[chunk, None] == candidate_ids] = -np.inf
        kth = max(len(candidate_ids) - k, 0)
        query_indices, match_indices = np.nonzero(
            approx_scores > np.partition(approx_scores, kth)[:, kth, None] - 1e-9
        )
        query_indices += start
        # Matmul rounding depends on position, so rescore each pair to make identical vectors tie.
        dot_products = (
            query_vectors[query_indices] * candidate_vectors[match_indices]
        ).sum(axis=1)
        scores = dot_products / (
            query_norms[query_indices] * candidate_norms[match_indices]
        )
        order = np.lexsort((match_indices, -scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        matches.append(
            (query_indices[top_k], unique_rows[match_indices[top_k]], scores[top_k])
        )
    return tuple(np.concatenate(column) for column in zip(*matches))


def _measure_probe_requirements(
    graph: CentroidGraph, postings: DataFrame, tuning_queries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe count and distance ratio needed to retrieve each ground-truth neighbour."""
    tuning_queries = tuning_queries.sort_by("vec_id")

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                candidates = batch[start : start + 2048]
                query_indices, match_indices, scores = _find_top_matches(
                    tuning_queries, candidates, k
                )
                yield pa.record_batch(
                    {
                        "query_id": tuning_queries["vec_id"].to_numpy()[query_indices],
                        "vec_id": candidates["vec_id"].take(match_indices),
                        "score": scores,
                        "lists": candidates["lists"].take(match_indices),
                    }
                )

    ground_truth = _rank_top_k(
        postings.mapInArrow(brute_force_search, f"{_MATCH_SCHEMA}, lists array<int>"), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(1), np.ones(1)
    distances = _cosine_to_distance(
        _l2_normalize(_to_scaled_matrix(tuning_queries["embedding"]))
        @ graph.centroids.T
    )
    ratios = distances / distances.min(axis=1, keepdims=True)
    query_indices = np.searchsorted(
        tuning_queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    lists = ground_truth["lists"].combine_chunks()
    neighbour_indices = pc.list_parent_indices(lists).to_numpy()
    required_ratios = np.full(len(ground_truth), np.inf)
    np.minimum.at(
        required_ratios,
        neighbour_indices,
        ratios[query_indices[neighbour_indices], lists.flatten().to_numpy()],
    )
    return (ratios[query_indices] <= required_ratios[:, None]).sum(
        axis=1
    ), required_ratios
