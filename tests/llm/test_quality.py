from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality
from tallyhouse.llm.quality import apply_host_rules
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    junk,
    prose,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_edge_case_metrics_match_reference(spark, odd_documents):
    junk_rows = [(30 + n, junk(n), None, "a", 0) for n in range(3)]
    docs_df = odd_documents.unionByName(
        spark.createDataFrame(junk_rows, DOCUMENT_SCHEMA), True
    )
    results = apply_host_rules(docs_df, F.col("source")).collect()
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS + junk_rows
    ]
    assert Counter(tuple(row)[:7] for row in results) == Counter(expected)


def test_drops_all_pages_of_spam_host_but_smooths_small_host_failure_rate(spark):
    # (host, document count, number of documents that are too short)
    hosts = [("spam", 60, 54), ("unlucky", 3, 2), (None, 20, 19)]
    hosts += [(f"fine{n}", 30, n % 4) for n in range(40)]
    rows = [
        (
            f"http://{host}.example/{n}" if host else None,
            "short" if n < n_failing else prose(n, 20),
        )
        for host, n_docs, n_failing in hosts
        for n in range(n_docs)
    ]
    docs_df = spark.createDataFrame(rows, "url string, text string").withColumn(
        "doc_id", F.lit(1)
    )
    results = apply_host_rules(docs_df, F.try_parse_url("url", F.lit("HOST"))).collect()
    assert {row.host for row in results if not row.kept and not row.base_failed} == {
        "spam.example"
    }
    assert not any(row.kept for row in results if row.base_failed)
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0.09
        < failure_rates["unlucky.example"]
        < 0.5
        < 0.8
        < failure_rates["spam.example"]
        < 0.9
    )
    assert failure_rates["fine0.example"] > 0 and failure_rates[None] is None


def test_sample_documents_match_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = sorted(conn.sql(quality.HOST_RULE_VERDICTS_SQL).fetchall())
    actual = sorted(map(tuple, quality.host_rule_verdicts(spark, medium_dir).collect()))
    assert actual == [pytest.approx(row) for row in expected]


def test_empty_input_returns_no_rows(no_documents):
    assert apply_host_rules(no_documents, F.col("source")).collect() == []
