import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import sampling
from tallyhouse.llm.sampling import (
    mix_documents,
    plan_mix,
    assign_round_robin_weights,
    shuffle_into_shards,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, prose, split_words
from tests.support import get_physical_plan, settings


def reference_sampling_targets(source_sizes):
    """Allocate a 150% budget by weight, capping sources at 2x and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        unit_share = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        shares = {
            source: unit_share * weight for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return shares | capped_targets
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


@pytest.fixture
def stored_documents(spark, odd_documents, tmp_path):
    """Write edge-case documents and sources of skewed sizes to tmp_path, and return the rows."""
    extra_rows = [
        (100 + n, prose(n, 400), None, f"s{math.isqrt(n) // 2}", 0) for n in range(300)
    ]
    docs_df = odd_documents.unionByName(
        spark.createDataFrame(extra_rows, DOCUMENT_SCHEMA), True
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    return EDGE_CASE_DOCUMENTS + extra_rows


def test_sizes_and_targets_match_reference(spark, stored_documents, tmp_path):
    source_sizes = Counter()
    for _, text, _, source, _ in stored_documents:
        source_sizes[source] += len(split_words(text))
    targets = reference_sampling_targets(source_sizes)
    results = sampling.source_mix(spark, str(tmp_path)).collect()
    assert Counter(row[:3] for row in results) == Counter(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, _, source, _ in stored_documents
    )
    assert [row.target for row in results] == pytest.approx(
        [targets[row.source] for row in results]
    )
    for source, target in targets.items():
        source_rows = [row for row in results if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_shard_report_columns_match_reference(spark, stored_documents, tmp_path):
    results = sampling.document_shards(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in stored_documents]
    assert Counter((*row[:4], row.grown_shard) for row in results) == Counter(
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    )
    shard_sizes = Counter(row.shard for row in results)
    assert sorted(shard_sizes.values()) == sorted(
        Counter(n % 40 for n in range(len(results))).values()
    )
    assert sorted((row.shard, row.slot) for row in results) == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]


def test_caps_targets_and_redistributes_excess(spark):
    # Weights are 3, 1, 2, 3 for B, a, é, null. With a 1,500-word budget, B and null hit the 2x cap.
    word_counts = {"B": 50, "a": 500, "é": 400, None: 50}
    rows = [
        (n, "w " * 10, source)
        for source, size in word_counts.items()
        for n in range(size // 10)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan_df = plan_mix(
        docs_df, assign_round_robin_weights(docs_df), budget=1.5, max_epochs=2
    )
    totals = plan_df.groupBy("source").agg(F.max("target"), F.sum("taken")).collect()
    expected = {"B": 100, "a": 500, "é": 800, None: 100}
    assert {source: target for source, target, _ in totals} == pytest.approx(expected)
    assert {source: taken for source, _, taken in totals} == expected


def test_skewed_source_balances_word_and_document_counts_regardless_of_partitioning(
    spark,
):
    id_col = F.col("id")
    docs_df = spark.range(3000).select(
        id_col.alias("doc_id"),
        F.repeat(
            F.lit("w "), (1 + F.pmod(F.hash(id_col), F.lit(20)) ** 2).cast("int")
        ).alias("text"),
        F.when(id_col % 2 == 0, "hot")
        .otherwise((id_col % 10).cast("string"))
        .alias("source"),
    )
    plan, repartitioned_plan = (
        plan_mix(df, assign_round_robin_weights(df), 0.9, 2, block_size=100).toPandas()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert dict(zip(plan.doc_id, plan.copies)) == dict(
        zip(repartitioned_plan.doc_id, repartitioned_plan.copies)
    )
    assert len(plan) == 3000
    for _, group in plan.groupby("source"):
        target = group.target.max()
        epochs = group.target.max() / group.source_size.max()
        assert abs(group.taken.sum() - target) < 30
        assert abs(group.copies.sum() - epochs * len(group)) < 3
        assert set(group.copies) <= {math.floor(epochs), math.ceil(epochs)}


def test_cube_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(3)
    inclusion_probs = rng.uniform(0.05, 0.95, 80)
    balancing_vars = np.array(
        [np.ones(80), np.r_[np.zeros(5), np.full(15, 7), rng.integers(1, 900, 60)]]
    )
    samples = np.array(
        [
            sampling.run_cube_flight_phase(inclusion_probs, balancing_vars, rng)
            for _ in range(600)
        ]
    )
    assert np.allclose(samples @ balancing_vars.T, balancing_vars @ inclusion_probs)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= sampling.LANDING_SIZE
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.08


def test_mix_replicates_edge_case_rows_as_planned(odd_documents):
    weights_df = assign_round_robin_weights(odd_documents)
    plan_rows = plan_mix(odd_documents, weights_df, 1.5, 2).collect()
    mixed_df = mix_documents(odd_documents, weights_df, 1.5, 2)
    assert mixed_df.dtypes == odd_documents.dtypes
    assert sum(row.n_rows for row in plan_rows) == len(EDGE_CASE_DOCUMENTS)
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert doc_counts == Counter(
        {row.doc_id: row.copies * row.n_rows for row in plan_rows}
    )
    assert (doc_counts[21], doc_counts[None], doc_counts[20]) == (4, 2, 2)


def test_large_budget_skips_unweighted_or_empty_sources_and_caps_the_rest(spark):
    rows = [(1, "a b", "kept"), (2, "c d", "unlisted"), (3, None, "blank")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights_df = spark.createDataFrame(
        [("kept", 1), ("blank", 1)], "source string, weight int"
    )
    plan_df = plan_mix(docs_df, weights_df, budget=10, max_epochs=3).select(
        "doc_id", "target", "taken"
    )
    assert sorted(map(tuple, plan_df.collect())) == [
        (1, 6.0, 6),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix_and_shards(no_documents):
    assert (
        mix_documents(
            no_documents, assign_round_robin_weights(no_documents), 1.5, 2
        ).collect()
        == []
    )
    assert shuffle_into_shards(no_documents, 4).collect() == []


def test_shards_have_exact_sizes_contiguous_slots_and_random_order(spark):
    df = spark.range(0, 9000, numPartitions=2).union(
        spark.range(9000, 10_003, numPartitions=5)
    )
    sharded = shuffle_into_shards(df, 10).toPandas()
    assert sorted(sharded["id"]) == list(range(10_003))
    for shard, shard_rows in sharded.groupby("shard"):
        assert sorted(shard_rows.slot) == list(range(1001 if shard < 3 else 1000))
    assert sharded.corr()["id"].drop("id").abs().max() < 0.04
    adjacent_same_shard_rate = (sharded.sort_values("id").shard.diff() == 0).mean()
    assert adjacent_same_shard_rate == pytest.approx(0.1, abs=0.015)


def test_shards_are_independent_of_input_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sampling, "SENDER_ROWS", 300)
    for name, ids in (("a", range(1000)), ("b", range(1000, 1100))):
        pq.write_table(
            pa.table({"id": ids}), tmp_path / f"{name}.parquet", row_group_size=70
        )
    df = spark.read.parquet(str(tmp_path))
    first_df, second_df = (shuffle_into_shards(df, 4, stored=True) for _ in range(2))
    expected = sorted(first_df.collect())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert sorted(second_df.collect()) == expected
    assert sorted(row[1:] for row in expected) == [
        (n // 275, n % 275) for n in range(1100)
    ]
    with pytest.raises(ValueError, match="filtered"):
        shuffle_into_shards(df.where(F.col("id") > 5), 4, stored=True)


def test_shuffle_matrix_has_exact_marginals_and_uniform_shuffle_distribution():
    sender_sizes = np.array([2, 0, 1, 2])
    receiver_sizes = np.array([3, 0, 2])
    outcome_counts = Counter()
    for seed in range(2000):
        rows = [
            sampling.sample_shuffle_matrix_row(sender_sizes, receiver_sizes, n, seed)
            for n in range(4)
        ]
        matrix = np.array(rows)
        assert (matrix.sum(axis=1) == sender_sizes).all() and (
            matrix.sum(axis=0) == receiver_sizes
        ).all()
        outcome_counts[tuple(matrix[:, 0])] += 1
    for column, count in outcome_counts.items():
        expected_prob = math.prod(map(math.comb, sender_sizes, column)) / math.comb(
            5, 3
        )
        assert count / 2000 == pytest.approx(expected_prob, abs=0.035)


def test_hypergeometric_draw_supports_populations_in_the_trillions():
    population = np.array([3 * 10**12, 0, 10**12, 5])
    sample_counts = sampling.draw_hypergeometric(
        population, 10**12, np.random.default_rng(0)
    )
    assert sample_counts.sum() == 10**12 and (sample_counts <= population).all()
    assert sample_counts[0] == pytest.approx(0.75e12, rel=1e-5)


def test_shuffles_edge_case_rows_into_more_shards_than_rows(odd_documents):
    results = shuffle_into_shards(
        odd_documents.withColumn("shard", F.lit("old")), 40
    ).collect()
    assert Counter(tuple(row)[:5] for row in results) == Counter(EDGE_CASE_DOCUMENTS)
    assert sorted((row.shard, row.slot) for row in results) == [
        (n, 0) for n in range(len(results))
    ]


def test_sharding_sample_documents_uses_one_exchange_and_is_deterministic(
    spark, small_dir
):
    first_df, second_df = (sampling.document_shards(spark, small_dir) for _ in range(2))
    assert get_physical_plan(first_df).count("Exchange") == 1
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_duplicate_rows_are_reported_with_per_row_word_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sampling, "REPEATS_AT_ONCE", 3)
    rows = (
        [(1, "one two three", "a")] * 7
        + [(None, "four five", None)] * 3
        + [(2, None, "a")]
    )
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = sampling.source_mix(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.size) for row in results) == {
        (1, 3): 7,
        (None, 2): 3,
        (2, 0): 1,
    }
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in results)
