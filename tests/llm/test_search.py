import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import search
from tallyhouse.llm.search import build_index
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_TEXTS, prose

QUERY_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(
        search.TERM_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def brute_force_search(docs, queries, k):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in docs
        if doc_id is not None
    ]
    doc_terms = [(doc_id, tf, tf.total()) for doc_id, tf in doc_terms if tf]
    n_docs = len(doc_terms)
    n_terms = sum(length for _, _, length in doc_terms)
    doc_freq = Counter(term for _, tf, _ in doc_terms for term in tf)
    ranked = []
    for item_id, text in set(queries):
        terms, scores = extract_terms(text), []
        idf = {
            t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in terms
        }
        for doc_id, tf, length in doc_terms:
            length_norm = 8 * (25 + 75 * length * n_docs // n_terms)
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm)) for t in terms
            )
            scores += [(-score, doc_id)] * (score > 0)
        ranked += [
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(sorted(scores)[:k], 1)
        ]
    return Counter(ranked)


@pytest.fixture(scope="module")
def corpus():
    """Return documents of varying length in shuffled ID order; a third share the same text."""
    ids = np.random.default_rng(0).permutation(3000).tolist()
    return [(n, prose(n, 5 + n % 90) if n % 3 else prose(0, 30)) for n in ids]


@pytest.mark.parametrize(
    ("shard_bytes", "terms_per_batch"), [(1 << 30, 10_000), (40_000, 100)]
)
def test_results_match_brute_force_search(spark, corpus, shard_bytes, terms_per_batch):
    queries = [(n, prose(n, 1 + 2 * n)) for n in range(12)] + [
        (50, "KA ka, ka!"),
        (51, "unknown"),
    ]
    docs_df = spark.createDataFrame(corpus, "doc_id long, text string").coalesce(1)
    index_df = build_index(docs_df, shard_bytes=shard_bytes)
    result_df = search.search(
        index_df, spark.createDataFrame(queries, QUERY_SCHEMA), 7, terms_per_batch
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        corpus, queries, 7
    )
    assert (index_df.select("shard").distinct().count() > 10) == (shard_bytes == 40_000)


def test_block_max_pruning_skips_blocks_that_global_bounds_would_decode(spark):
    # The first documents set the top-k threshold. Later ones score higher on the rare term and
    # could exceed it given the common term's maximum impact, which only the last document has.
    texts = ["rare common common common pad"] * 10 + ["common pad pad pad pad"] * 4990
    texts[600:4000:50] = ["rare common pad pad"] * 68
    texts[4999] = "common " * 5
    docs_df = spark.createDataFrame(
        enumerate(texts), "doc_id long, text string"
    ).coalesce(1)
    shard = search.Shard(build_index(docs_df).toArrow())
    assert shard.best({"rare": 2, "common": 1}, 10)[0].tolist() == list(range(10))
    decoded_blocks = np.flatnonzero(~shard.lists["common"].compressed[:-1])
    assert decoded_blocks.tolist() == list(
        range(search.FIRST_WINDOW // search.BLOCK_POSTINGS)
    )


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1))
def test_varint_encoding_round_trips(values):
    data, _ = search._encode(np.array(values, np.uint32))
    assert search._decode_varints(data).tolist() == values


def test_edge_case_documents_and_queries_match_brute_force_search(spark, odd_documents):
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ONE élan Élan"),
        (30, prose(3, 9, "south")),
    ] * 2
    queries_df = spark.createDataFrame(queries, QUERY_SCHEMA)
    queries_df = queries_df.withColumns(
        dict.fromkeys(["term", "query", "score", "col"], queries_df.item_id)
    )
    results = search.search(
        build_index(odd_documents, shard_bytes=1000), queries_df
    ).collect()
    assert Counter(map(tuple, results)) == brute_force_search(
        EDGE_CASE_DOCUMENTS, queries, 10
    )


def test_empty_documents_or_queries_return_no_rows(spark, odd_documents, no_documents):
    queries_df = spark.createDataFrame([(1, "one")], QUERY_SCHEMA)
    assert search.search(build_index(no_documents), queries_df).collect() == []
    assert search.search(
        build_index(odd_documents.where("doc_id IN (1, 2)")), queries_df
    ).isEmpty()
    assert (
        search.search(build_index(odd_documents), queries_df.limit(0)).collect() == []
    )


def test_sample_documents_match_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        conn.read_parquet(f"{medium_dir}/{table_name}.parquet").create_view(table_name)
    expected = sorted(conn.sql(search.BENCHMARK_MATCHES_SQL).fetchall())
    assert (
        sorted(map(tuple, search.benchmark_matches(spark, medium_dir).collect()))
        == expected
    )
    assert expected
