"""Document quality rules, and host-level filtering based on how often documents fail them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import (
    Words,
    count_distinct,
    join_skewed_group_stats,
    iter_text_slices,
)
from tallyhouse.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, smoothed source failure rate and ``kept`` flag."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_host_rules(documents, host=F.col("source"))


def apply_host_rules(
    docs: DataFrame, host: Column, max_failure_rate: float = 0.5
) -> DataFrame:
    """Flag documents using the quality rules and the failure rate of their host.

    A document is ``base_failed`` if it has fewer than ten words, or if over 20% of its words are
    in repeated 5-grams. It is ``rules_failed`` if it is ``base_failed`` or over 10% of its
    characters are symbols. Each host's failure rate is shrunk towards the corpus mean using a beta
    prior fitted to all hosts, so one bad page does not reject a host. A host is rejected if that
    rate exceeds ``max_failure_rate`` and is over two standard deviations above the corpus mean.
    A document is ``kept`` unless it is ``base_failed`` or its host is rejected.

    ``host`` is any expression, such as ``F.try_parse_url("url", F.lit("HOST"))``. A null host has
    no rate and is never rejected. Null text has zero words, and long texts are not truncated.
    Every input row, including duplicates and rows with a null id, is counted and produces one
    output row. Other columns are ignored, and empty input produces empty output.
    """
    metrics_udf = F.arrow_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    too_many_symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col(
        "word_chars"
    )
    doc_metrics = materialize(
        docs.select("doc_id", host.alias("host"), metrics_udf("text").alias("measures"))
        .select("doc_id", "host", "measures.*")
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("rules_failed", F.col("base_failed") | too_many_symbols)
    ).rows

    n_docs = F.col("host_docs")
    n_failed = F.col("host_failures")
    host_stats = materialize(
        doc_metrics.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if("rules_failed").alias("host_failures"),
        ),
        docs=F.sum(n_docs),
        failures=F.sum(n_failed),
        squared_docs=F.sum(n_docs**2),
        squared_failures=F.sum(n_failed**2 / n_docs),
    )
    mean, strength = _fit_beta_prior(**host_stats.metrics)
    rate = (n_failed + mean * strength) / (n_docs + strength)
    stddev = F.sqrt(rate * (1 - rate) / (n_docs + strength + 1))
    host_flags = host_stats.rows.select(
        "host",
        "host_docs",
        rate.alias("host_failure_rate"),
        ((rate > max_failure_rate) & (rate - 2 * stddev > mean)).alias("host_rejected"),
    )

    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return join_skewed_group_stats(doc_metrics, host_flags, "host", "host_docs").select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_rejected).alias("kept"),
        "rules_failed",
        "host",
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
    )


def _fit_beta_prior(
    rows: int, docs: int, failures: int, squared_docs: float, squared_failures: float
) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior over the failure rates of ``rows`` hosts.

    Uses the method of moments: variance not explained by binomial noise is attributed to
    differences between hosts (Kleinman, "Proportions with extraneous variance", JASA 1973).
    """
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not rows:
        return 0.0, max_strength
    mean = failures / docs
    bernoulli_var = mean * (1 - mean)
    excess_var = squared_failures - failures * mean - bernoulli_var * (rows - 1)
    max_excess_var = bernoulli_var * (docs - squared_docs / docs - (rows - 1))
    if excess_var <= 0 or max_excess_var <= 0:
        return mean, max_strength
    return mean, min(max(max_excess_var / excess_var - 1, min_strength), max_strength)


def _compute_text_metrics(batch: pa.Array) -> pa.Array:
    metric_chunks = []
    for _, texts in iter_text_slices(batch):
        words = Words.split(texts)
        lines_per_text = pc.split_pattern(texts, "\n")
        lines = lines_per_text.flatten()
        is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        line_rows = pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank]
        line_ids = lines.dictionary_encode().indices.to_numpy()[is_nonblank]
        n_lines = np.bincount(line_rows, minlength=len(texts))
        columns = [
            words.count(),
            words.total(pc.utf8_length(words.spellings)),
            words.total(pc.count_substring_regex(words.spellings, "[#*$%&|<>]")),
            n_lines - count_distinct(line_rows, line_ids, len(texts)),
            words.count(words.in_repeated_windows(5)),
        ]
        metric_chunks.append(
            pa.StructArray.from_arrays(
                [c.astype(np.int64) for c in columns], METRIC_COLUMNS
            )
        )
    return pa.concat_arrays(metric_chunks)


# DuckDB reference query for ``host_rule_verdicts``, intended for small tables.
HOST_RULE_VERDICTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' '
        || lead(word, 2) OVER onward || ' ' || lead(word, 3) OVER onward || ' '
        || lead(word, 4) OVER onward AS passage
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows
    QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
), copied_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY 1
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(copied_lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars AS rules_failed
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN copied_lines USING (doc_id)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(rules_failed)::DOUBLE AS failed
    FROM measured WHERE host IS NOT NULL GROUP BY 1
), moments AS (
    SELECT sum(failed) / sum(n) AS mean, mean * (1 - mean) AS noise,
           sum(failed * failed / n) - sum(failed) * mean - noise * (count(*) - 1) AS excess,
           noise * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS room
    FROM hosts
), verdicts AS (
    SELECT host,
           if(excess > 0 AND room > 0, least(greatest(room / excess - 1, 2), 1000), 1000) AS weight,
           (failed + mean * weight) / (n + weight) AS rate,
           rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + weight + 1)) > mean AS rejected
    FROM hosts, moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rejected IS NOT TRUE AS kept, rules_failed, host,
       rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (host)
"""
