"""Near-duplicate detection with b-bit MinHash LSH, verified by exact Jaccard similarity.

1. Sketch each text once and deduplicate texts that have identical shingle sets.
2. Bucket the sets by LSH band. Sets that match on a whole band become candidate pairs.
3. Filter candidates within each task using the two low bits of each MinHash value, corrected for
   random collisions (Li and König, "b-Bit Minwise Hashing", WWW 2010). A parity bitmap gives a
   lower bound on the symmetric difference, which then prunes pairs just below the threshold.
4. In the first pass, verify only a spanning forest of the remaining pairs in each block of a
   bucket, so a cluster of n near duplicates needs about n exact comparisons.
5. In the second pass, check all candidates that are still in different components, so no edge that
   would merge two components is skipped, regardless of bucket size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import (
    MAX_SLICE_ROWS,
    Words,
    get_bytes_and_offsets,
    join_skewed_group_stats,
    splitmix64_mix,
    iter_text_slices,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.session import MAX_BROADCAST_KEYS
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 5
NUM_PERMUTATIONS = 256
BITS_PER_MINHASH = 2
# Use the longest LSH bands that miss a pair at the similarity threshold with at most this rate.
MAX_FALSE_NEGATIVE_RATE = 1e-4
# Prune candidates whose estimate is more than this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 5
PARITY_BITS_PER_SHINGLE = 4
PAIR_BATCH_SIZE = 100_000

# A shingle key packs the row index within a text slice into the high bits and the hash into the
# low bits, so a single sort orders by both.
_HASH_BITS = np.uint64(64 - (MAX_SLICE_ROWS - 1).bit_length())
_HASH_MASK = (np.uint64(1) << _HASH_BITS) - np.uint64(1)
_MINHASH_MULTIPLIERS = splitmix64_mix(
    np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
).astype(np.uint32) | np.uint32(1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at an 85% Jaccard similarity threshold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents, min_percent=85)


def drop_near_duplicates(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are never
    near duplicates and are retained. The final deduplication by text only runs on repeated ids.
    """
    is_kept = F.col("kept")
    flagged_ids = materialize(
        group_near_duplicates(docs, min_percent)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), F.bool_and(is_kept).alias("kept"))
        .where(~is_kept | (F.col("n_rows") > 1)),
        repeated=F.count_if(is_kept),
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        if flagged_ids.count <= MAX_BROADCAST_KEYS:
            ids = F.broadcast(ids)
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unique_docs = filter_docs_by_id(flagged_ids.rows, "anti")
    if not flagged_ids.metrics["repeated"]:
        return unique_docs
    repeated_docs = filter_docs_by_id(flagged_ids.rows.where(is_kept), "semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def group_near_duplicates(
    docs: DataFrame, min_percent: int = 80, block_size: int = 1024
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    A shingle is five consecutive words after ASCII lowercasing; a shorter text is one shingle.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the document has that id). Each task compares at most about
    ``2 * block_size`` sets at a time; ``block_size`` does not affect the result.

    Null or blank texts have no shingles and never match. Rows with a null id never match and are
    kept. Each id is assumed to identify one text, and duplicate rows get the same result.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        texts.mapInArrow(
            partial(
                _compute_sketches, band_length=choose_band_length(min_percent / 100)
            ),
            "doc_id long, n_shingles long, digest binary, bands array<long>, "
            "signature binary, parity binary",
        )
    ).rows
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = materialize(
        sketches.where(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("n_docs"),
            *[
                F.first(name).alias(name)
                for name in ("n_shingles", "bands", "signature", "parity")
            ],
        )
    ).rows

    clusters = _cluster_shingle_sets(sets, texts, min_percent, block_size)
    duplicate_groups = (
        sets.select("digest", "node", "n_docs")
        .join(clusters, "node", "left")
        .where((F.col("n_docs") > 1) | F.col("first_id").isNotNull())
        .select("digest", "n_docs", F.coalesce("first_id", "node").alias("first_id"))
    )
    component_id = F.coalesce(F.when(is_eligible, F.col("first_id")), "doc_id")
    return join_skewed_group_stats(
        sketches, duplicate_groups, "digest", "n_docs"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def choose_band_length(similarity: float) -> int:
    """Return the longest LSH band that meets ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    valid_lengths = [
        length
        for length in range(1, 17)
        if (1 - similarity**length) ** (NUM_PERMUTATIONS // length)
        <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_lengths, default=1)


def _cluster_shingle_sets(
    sets: DataFrame, texts: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Map each ``node`` that matches another set to its component's smallest id, ``first_id``."""
    node_buckets = sets.select("node", F.explode("bands").alias("bucket"))
    candidate_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    buckets = (
        F.broadcast(candidate_buckets.rows)
        if candidate_buckets.count <= MAX_BROADCAST_KEYS
        else candidate_buckets.rows
    )
    members = materialize(node_buckets.join(buckets, "bucket")).rows

    # First pass: each band partitions a large cluster differently, which connects its blocks.
    block = F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("size") / block_size))
    blocks = members.select(
        "node",
        F.col("node").alias("component"),
        F.xxhash64("bucket", block).alias("tile"),
    )
    forest = materialize(_likely_pairs(blocks, sets, min_percent, forest_only=True))
    edges = materialize(
        _verify_candidate_pairs(forest.rows, forest.count, texts, min_percent)
    )
    components = materialize(connected_components(edges)).rows

    # Second pass: check the remaining candidates that span different components.
    tiles = _build_pending_tiles(members, components, block_size)
    unverified_pairs = _likely_pairs(tiles, sets, min_percent, forest_only=False).join(
        forest.rows, ["a", "b"], "left_anti"
    )
    if (remaining := materialize(unverified_pairs)).count:
        new_edges = _verify_candidate_pairs(
            remaining.rows, remaining.count, texts, min_percent
        )
        if (new_edges := materialize(new_edges)).count:
            star_edges = components.where(F.col("node") != F.col("component")).toDF(
                "a", "b"
            )
            components = connected_components(
                materialize(star_edges.unionByName(new_edges.rows))
            )

    component_stats = components.groupBy("component").agg(
        F.min("node").alias("first_id"), F.count("*").alias("n_sets")
    )
    return join_skewed_group_stats(
        components, component_stats, "component", "n_sets"
    ).select("node", "first_id")


def _build_pending_tiles(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Partition each bucket into two-block tiles that cover all its cross-component pairs.

    Members of the bucket's largest component go into separate blocks, numbered after the others.
    Those blocks are not paired with each other, which avoids quadratic work on large clusters.
    """
    labelled_members = materialize(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    ).rows
    n_largest = F.col("largest.count")
    n_other = F.col("total") - F.col("largest.count")
    pending_buckets = (
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .where(n_other > 0)
    )

    n_other_blocks = F.ceil(n_other / block_size)
    n_largest_blocks = F.ceil(n_largest / block_size)
    in_largest = F.col("component") == F.col("largest.component")
    member_hash = F.xxhash64("bucket", "node")
    block = F.when(
        in_largest, n_other_blocks + F.pmod(member_hash, n_largest_blocks)
    ).otherwise(F.pmod(member_hash, n_other_blocks))
    n_partners = F.when(in_largest, n_other_blocks).otherwise(
        n_other_blocks + n_largest_blocks
    )
    tile = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        join_skewed_group_stats(labelled_members, pending_buckets, "bucket", "total")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .where(F.col("partner") != block)
        .select("node", "component", tile.alias("tile"))
    )


def _likely_pairs(
    tiles: DataFrame, sets: DataFrame, min_percent: int, forest_only: bool
) -> DataFrame:
    """Return the cross-component pairs ``a < b`` in each tile that pass the sketch filters."""
    member = F.struct("component", "node", "n_shingles", "signature", "parity")
    return (
        tiles.join(sets.select("node", "n_shingles", "signature", "parity"), "node")
        .repartition("tile")
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .mapInArrow(
            partial(
                _compare_sketches, min_percent=min_percent, forest_only=forest_only
            ),
            "a long, b long",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, n_pairs: int, texts: DataFrame, min_percent: int
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, shuffling only the texts they reference."""
    candidate_ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    if 2 * n_pairs <= MAX_BROADCAST_KEYS:
        candidate_ids = F.broadcast(candidate_ids)
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
    candidate_texts = materialize(candidate_texts.dropDuplicates(["doc_id"])).rows
    return (
        pairs.join(candidate_texts.toDF("a", "text_a"), "a")
        .join(candidate_texts.toDF("b", "text_b"), "b")
        .mapInArrow(partial(_compare_texts, min_percent=min_percent), "a long, b long")
    )


def _compute_shingle_keys(texts: pa.Array) -> np.ndarray:
    """Return the distinct shingles of each text as sorted, packed (row index, hash) keys."""
    words = Words.split(pc.ascii_lower(texts))
    hashes, is_complete = words.windows(SHINGLE_WORDS)
    is_shingle = is_complete | (np.diff(words.rows, prepend=-1) > 0)
    keys = (words.rows[is_shingle].astype(np.uint64) << _HASH_BITS) | (
        hashes[is_shingle] & _HASH_MASK
    )
    keys.sort()
    return np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], band_length: int
) -> Iterator[pa.RecordBatch]:
    n_bands = NUM_PERMUTATIONS // band_length
    for batch in batches:
        # Use small slices so the hashes stay in the CPU cache across all permutations.
        for rows, texts in iter_text_slices(batch["text"], max_bytes=1 << 20):
            keys = _compute_shingle_keys(texts)
            row_indices = (keys >> _HASH_BITS).astype(np.int64)
            hashes = keys & _HASH_MASK
            sizes = np.bincount(row_indices, minlength=len(texts))
            non_empty = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[non_empty]

            digest = np.zeros((len(texts), 2), np.uint64)
            digest[non_empty, 0] = np.add.reduceat(splitmix64_mix(hashes), starts)
            digest[non_empty, 1] = np.add.reduceat(splitmix64_mix(~hashes), starts)

            hashes32 = hashes.astype(np.uint32)
            permuted = np.empty_like(hashes32)
            permutation_mins = [
                np.minimum.reduceat(
                    np.multiply(hashes32, multiplier, out=permuted), starts
                )
                for multiplier in _MINHASH_MULTIPLIERS
            ]
            minhashes = np.zeros((len(texts), NUM_PERMUTATIONS), np.uint64)
            minhashes[non_empty] = np.stack(permutation_mins, axis=1)
            # Rehash with the permutation index so low bits of unequal values match only by chance.
            minhashes = splitmix64_mix(
                minhashes
                + (np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << np.uint64(32))
            )
            bands = (
                minhashes[:, : n_bands * band_length]
                .reshape(-1, band_length)
                .sum(axis=1)
            )
            bit_planes = [
                minhashes.astype(np.uint8) >> bit & 1 for bit in range(BITS_PER_MINHASH)
            ]
            signature = np.packbits(np.hstack(bit_planes), axis=1)

            # Bitmap widths are powers of two, so a wider bitmap can be XOR-folded to a narrower one.
            min_bits = np.maximum(PARITY_BITS_PER_SHINGLE * sizes, 256)
            widths = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
            bit_offsets = np.r_[0, np.cumsum(widths)]
            bit_positions = bit_offsets[row_indices] + (
                hashes.astype(np.int64) & (widths - 1)[row_indices]
            )
            hit_counts = np.zeros(bit_offsets[-1], np.uint8)
            np.add.at(hit_counts, bit_positions, np.uint8(1))

            row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": sizes,
                    "digest": _to_binary_array(digest, 16 * row_offsets),
                    "bands": pa.ListArray.from_arrays(
                        n_bands * row_offsets, bands.view(np.int64)
                    ),
                    "signature": _to_binary_array(
                        signature, signature.shape[1] * row_offsets
                    ),
                    "parity": _to_binary_array(
                        np.packbits(hit_counts & 1), bit_offsets // 8
                    ),
                }
            )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from packed signatures shaped (pair, bit plane, machine word)."""
    n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
        axis=1
    )
    collision_prob = 2.0**-BITS_PER_MINHASH
    return (1 - n_mismatches / NUM_PERMUTATIONS - collision_prob) / (1 - collision_prob)


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], min_percent: int, forest_only: bool
) -> Iterator[pa.RecordBatch]:
    threshold = min_percent / 100
    collision_prob = 2.0**-BITS_PER_MINHASH
    match_prob = collision_prob + (1 - collision_prob) * threshold
    std_error = np.sqrt(match_prob * (1 - match_prob) / NUM_PERMUTATIONS) / (
        1 - collision_prob
    )
    for batch in batches:
        members = batch["members"].flatten()
        tiles = pc.list_parent_indices(batch["members"]).to_numpy()
        components, nodes, sizes = (
            members.field(index).to_numpy() for index in range(3)
        )
        signature_bytes = get_bytes_and_offsets(members.field("signature"))[0]
        signatures = signature_bytes.view(np.uint64).reshape(
            -1, BITS_PER_MINHASH, NUM_PERMUTATIONS // 64
        )

        # Members are sorted by component, so pair each with those in the tile's later components.
        run_ids = np.cumsum(
            np.r_[0, (np.diff(tiles) != 0) | (components[1:] != components[:-1])]
        )
        run_ends = np.searchsorted(run_ids, run_ids, side="right")
        pair_counts = np.searchsorted(tiles, tiles, side="right") - run_ends
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIR_BATCH_SIZE)) + 1
        )

        forest = np.empty((0, 2), np.int64)
        weights = np.empty(0)
        for chunk in np.split(np.arange(len(nodes)), split_points):
            left = np.repeat(chunk, pair_counts[chunk])
            right = run_ends[left] + np.arange(len(left)) - np.searchsorted(left, left)
            estimate = estimate_similarity(signatures[left], signatures[right])
            passes_minhash = estimate >= threshold - MARGIN_STANDARD_ERRORS * std_error
            left = left[passes_minhash]
            right = right[passes_minhash]

            total_size = sizes[left] + sizes[right]
            min_diff = _symmetric_difference_lower_bound(
                members.field("parity"), left, right
            )
            passes_parity = 100 * (total_size - min_diff) >= min_percent * (
                total_size + min_diff
            )
            pairs = np.sort(np.c_[nodes[left], nodes[right]][passes_parity], axis=1)
            if forest_only:
                pairs = np.r_[forest, pairs]
                weights = np.r_[weights, 1 - (min_diff / total_size)[passes_parity]]
                in_forest = _maximum_spanning_forest(pairs, weights)
                forest = pairs[in_forest]
                weights = weights[in_forest]
            else:
                yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})
        yield pa.record_batch({"a": forest[:, 0], "b": forest[:, 1]})


def _symmetric_difference_lower_bound(
    parity: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the size of the symmetric difference of each pair of shingle sets.

    Each shingle flips one bit of its set's parity bitmap. Shared shingles cancel under XOR, so
    each differing bit implies at least one shingle that is in only one of the sets.
    """
    data, offsets = get_bytes_and_offsets(parity)
    data = data.view(np.uint64)
    starts = offsets[:-1] // 8
    widths = np.diff(offsets) // 8
    common_widths = np.minimum(widths[left], widths[right])
    lower_bounds = np.zeros(len(left), np.int64)
    for width in np.unique(common_widths):
        pair_indices = np.flatnonzero(common_widths == width)
        set_indices, endpoints = np.unique(
            np.r_[left[pair_indices], right[pair_indices]], return_inverse=True
        )
        folded = np.empty((len(set_indices), width), np.uint64)
        for source_width in np.unique(widths[set_indices]):
            has_width = widths[set_indices] == source_width
            bitmaps = data[
                starts[set_indices[has_width], None] + np.arange(source_width)
            ]
            folded[has_width] = np.bitwise_xor.reduce(
                bitmaps.reshape(len(bitmaps), -1, width), axis=1
            )
        for chunk in np.array_split(
            np.arange(len(pair_indices)), 1 + (len(pair_indices) * int(width) >> 19)
        ):
            diff_bits = (
                folded[endpoints[chunk]] ^ folded[endpoints[len(pair_indices) + chunk]]
            )
            lower_bounds[pair_indices[chunk]] = np.bitwise_count(diff_bits).sum(axis=1)
    return lower_bounds


def _maximum_spanning_forest(edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the edge mask of a maximum spanning forest, using vectorized Borůvka's algorithm."""
    order = np.lexsort((edges[:, 1], edges[:, 0], -weights))
    nodes, endpoints = np.unique(edges[order].ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    tree_ids = np.arange(len(nodes))
    in_forest = np.zeros(len(edges), bool)
    while (crosses_trees := endpoints[:, 0] != endpoints[:, 1]).any():
        order = order[crosses_trees]
        endpoints = endpoints[crosses_trees]
        active_trees, first_seen = np.unique(endpoints.ravel(), return_index=True)
        in_forest[order[first_seen // 2]] = True
        parent = tree_ids.copy()
        parent[active_trees] = endpoints.ravel()[first_seen ^ 1]
        parent = np.where(
            (parent[parent] == tree_ids) & (tree_ids < parent), tree_ids, parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return in_forest


def _compare_texts(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts_a in iter_text_slices(batch["text_a"]):
            texts_b = pa.concat_arrays([batch["text_b"][rows]])
            keys = np.sort(
                np.r_[_compute_shingle_keys(texts_a), _compute_shingle_keys(texts_b)]
            )
            pair_indices = (keys >> _HASH_BITS).astype(np.int64)
            intersection = np.bincount(
                pair_indices[1:][keys[1:] == keys[:-1]], minlength=len(texts_a)
            )
            union = np.bincount(pair_indices, minlength=len(texts_a)) - intersection
            yield batch.select(["a", "b"])[rows].filter(
                100 * intersection >= min_percent * union
            )


# Brute-force DuckDB reference query for ``near_duplicate_documents``. For small tables only.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
), windows AS (
    SELECT doc_id, n, place, concat_ws(' ', word, lead(word, 1) OVER onward,
        lead(word, 2) OVER onward, lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM windows WHERE place = 1 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlaps_by_pair AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM overlaps_by_pair JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
