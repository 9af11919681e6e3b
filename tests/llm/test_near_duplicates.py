import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import common, near_duplicates
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, split_words


def build_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(rows, min_percent):
    shingles = {doc_id: build_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= min_percent * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), min(clusters[n]) == n) for n in shingles
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"typo{rng.randrange(3)}"
    return " ".join(words)


def make_near_threshold_duplicates():
    rng = random.Random(5)
    texts = [
        apply_random_edits(prose(0, 200), rng.randrange(7), rng) for _ in range(150)
    ]
    chain = [prose(1, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts += chain + [prose(2)] * 40 + [prose(seed) for seed in range(3, 40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "block_size"), [(85, 1024), (80, 3)])
def test_clusters_match_brute_force(spark, percent, block_size):
    rows = make_near_threshold_duplicates()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clusters_df = group_near_duplicates(docs, percent, block_size)
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, percent
    )


def test_second_pass_alone_finds_all_edges_without_broadcast(spark, monkeypatch):
    original_likely_pairs = near_duplicates._likely_pairs

    def skip_forest_pass(tiles, sets, min_percent, forest_only):
        pairs = original_likely_pairs(tiles, sets, min_percent, forest_only)
        return pairs.limit(0) if forest_only else pairs

    monkeypatch.setattr(near_duplicates, "_likely_pairs", skip_forest_pass)
    monkeypatch.setattr(common, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(common, "MAX_HOT_KEYS", 10)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", 0)
    rows = make_near_threshold_duplicates()[:100]
    clusters_df = group_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 85, 4
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(rows, 85)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(24)]
    rows = [
        (1, " ".join(words)),  # 20 shingles
        (2, " ".join(words[:21]).upper()),  # 17 shared with doc 1
        (3, " ".join(words[4:])),  # 16 shared with doc 1
        (4, "Short  TEXT"),
        (5, "short\ntext"),
        (6, "É"),
        (7, "é"),
        (8, ""),
        (9, ""),
    ]
    clusters_df = group_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 85
    )
    assert [row.component_id for row in sorted(clusters_df.collect())] == [
        1,
        1,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_packed_signatures_estimate_similarity_without_bias():
    rng = random.Random(1)
    pairs = [
        (prose(n, 200), apply_random_edits(prose(n, 200), n % 30, rng))
        for n in range(120)
    ]
    batch = pa.record_batch(
        {"doc_id": range(240), "text": [t for pair in pairs for t in pair]}
    )
    (sketch,) = near_duplicates._compute_sketches([batch], band_length=8)
    signatures = (
        common.get_bytes_and_offsets(sketch["signature"])[0]
        .view(np.uint64)
        .reshape(240, 2, -1)
    )
    shingle_pairs = [(build_shingles(a), build_shingles(b)) for a, b in pairs]
    errors = near_duplicates.estimate_similarity(signatures[::2], signatures[1::2])
    errors -= [len(a & b) / len(a | b) for a, b in shingle_pairs]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05

    left_indices = np.arange(0, 240, 2)
    lower_bound = near_duplicates._symmetric_difference_lower_bound(
        sketch["parity"], left_indices, left_indices + 1
    )
    assert (lower_bound <= [len(a ^ b) for a, b in shingle_pairs]).all()


def test_preserves_columns_and_deduplicates_edge_case_rows(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert sorted(
        map(repr, (tuple(row)[:5] for row in deduplicated_df.collect()))
    ) == sorted(map(repr, set(EDGE_CASE_DOCUMENTS)))


def test_empty_input_returns_no_clusters(no_documents):
    assert group_near_duplicates(no_documents).collect() == []


def test_sample_documents_match_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(near_duplicates.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    actual = near_duplicates.near_duplicate_documents(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
