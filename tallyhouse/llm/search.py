"""Ranked lexical search using integer BM25 scoring and Block-Max MaxScore pruning.

Based on Turtle and Flood, "Query evaluation: strategies and optimizations", 1995, and Chakrabarti,
Chaudhuri and Ganti, "Interval-based pruning for top-k processing over compressed lists", ICDE 2011.

Each input partition is indexed locally in shards of a few megabytes, so no text is shuffled and
even the most frequent terms have short posting lists. Lists are split into compressed blocks, and a
skip table stores each block's last document and maximum *impact*, the query-independent factor of
the score. Each shard computes its own top-k documents, and the results are merged.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import (
    Words,
    get_bytes_and_offsets,
    pack_binary,
    concat_ranges,
    iter_text_slices,
)
from tallyhouse.operators.selection import top_per_key
from tallyhouse.sources.scratch import materialize

# Terms are delimited by ASCII control characters, spaces and punctuation.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_POSTINGS = 128
# Shards are searched in windows of documents. The first is small, to set a pruning threshold early.
FIRST_WINDOW, WINDOW_GROWTH = 512, 4
MAX_SEARCH_TASKS = 100_000

_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)).lower(),
    np.uint8,
)
_SKIP_ENTRY_DTYPE = np.dtype(
    [("last_doc", "<u4"), ("max_impact", "<u4"), ("n_bytes", "<u2")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("norm", "<i8")])
_INDEX_SCHEMA = "shard long, term string, df long, skips binary, postings binary"
_HITS_SCHEMA = "query long, item_id long, doc_id long, score long"


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, such as documents that quote it."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=10)


def build_index(
    docs: DataFrame,
    k1_tenths: int = 8,
    b_percent: int = 75,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Build an inverted index over ``text``, as a materialized table that can be saved as is.

    The index has one row per shard and term, plus one null-term row per shard for its document
    table. Given N documents with L terms in total, a document of n terms has the length
    normalization m = 100 - b + (b n N) div L, and a term with frequency tf in that document has
    the impact (10^9 tf) div (1000 tf + k1 m).

    Only A-Z are lowercased. Rows with a null id, null text or no terms are skipped. Duplicate rows
    are indexed as separate documents, and texts longer than ``shard_bytes`` are not split. Other
    columns are ignored, and empty input produces an empty index.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    length = F.col("length")
    n_docs, n_terms = (
        texts.select(F.arrow_udf(_count_terms, "long")("text").alias("length"))
        .agg(F.count_if(length > 0), F.sum(length))
        .first()
    )

    def compute_norm(doc_length: int) -> int:
        return k1_tenths * (
            100 - b_percent + b_percent * doc_length * n_docs // n_terms
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, chunks in enumerate(
            _group_chunks_by_shard(batches, shard_bytes), first_shard
        ):
            doc_ids = np.concatenate([ids for ids, _ in chunks])
            words = _concat_words([words for _, words in chunks])
            if len(words.ids):
                yield from _index_shard(shard, doc_ids, words, compute_norm)

    return materialize(texts.mapInArrow(index_partition, _INDEX_SCHEMA)).rows


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, terms_per_batch: int = 100_000
) -> DataFrame:
    """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) per ``item_id`` and ``text``.

    A term with document frequency df has the IDF weight floor(1000 ln((2N + 2) / (2 df + 1))). A
    score is the sum of weight times impact over the query terms, including repeats. Results are
    exact, with ties broken by the lower id. Only positive scores are returned, so a null query or
    one with no indexed terms produces no rows. Queries are deduplicated, and a null ``item_id`` is
    treated as a regular id.

    Queries are broadcast in batches of about ``terms_per_batch`` terms, and only the posting lists
    for a batch's terms are shuffled.
    """
    if k < 1:
        raise ValueError("k must be positive")
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    query_terms = materialize(
        queries.select(F.col("item_id").cast("long"), "text")
        .distinct()
        .withColumn("query", F.xxhash64("item_id", "text"))
        .select(
            "query",
            "item_id",
            F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)),
        )
        .groupBy("query", "item_id", F.col("col").alias("term"))
        .agg(F.count("*").alias("repeats"))
    )
    doc_tables = index.where(F.isnull("term"))
    n_shards, n_docs = doc_tables.agg(
        F.count("*"), F.coalesce(F.sum("df"), F.lit(0))
    ).first()
    # Set the partition count explicitly: search costs far more than its input size suggests.
    n_tasks = min(n_shards + 1, MAX_SEARCH_TASKS)
    idf = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.sum("df") + 1)))
    n_batches = max(-(-query_terms.count // terms_per_batch), 1)

    def search_batch(batch: int) -> DataFrame:
        batch_terms = query_terms.rows.where(F.pmod("query", F.lit(n_batches)) == batch)
        posting_lists = index.join(
            F.broadcast(batch_terms.select("term").distinct()), "term", "semi"
        )
        posting_lists = posting_lists.select(index.columns)
        weighted_terms = batch_terms.join(
            posting_lists.groupBy("term").agg(idf.alias("weight")), "term"
        )
        weights_by_query = defaultdict(dict)
        for row in weighted_terms.where(F.col("weight") > 0).collect():
            weights_by_query[row.query, row.item_id][row.term] = (
                row.weight * row.repeats
            )
        broadcast_queries = index.sparkSession.sparkContext.broadcast(weights_by_query)
        shards = (
            posting_lists.union(doc_tables)
            .repartition(n_tasks, "shard")
            .groupBy("shard")
        )
        hits = shards.applyInArrow(
            lambda rows: _search_shard(rows, broadcast_queries, k), _HITS_SCHEMA
        )
        top_hits = materialize(
            top_per_key(hits, ["query"], [F.desc("score"), "doc_id"], k, "rank")
        )
        broadcast_queries.destroy()
        return top_hits.rows.select("item_id", "rank", "doc_id", "score")

    return reduce(DataFrame.union, map(search_batch, range(n_batches)))


# ---------------------------------------------------------------------------------------------
# Indexing a shard
# ---------------------------------------------------------------------------------------------


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = get_bytes_and_offsets(texts)
    return Words.split(
        pack_binary(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )


def _count_terms(batch: pa.Array) -> pa.Array:
    counts = []
    for _, texts in iter_text_slices(batch):
        data, offsets = get_bytes_and_offsets(texts)
        in_term = _BYTE_NORMALIZATION_TABLE[data] != ord(" ")
        after_delimiter = np.r_[True, ~in_term]
        after_delimiter[offsets] = True
        counts.append(
            np.diff(
                np.searchsorted(np.flatnonzero(in_term & after_delimiter[:-1]), offsets)
            )
        )
    return pa.array(np.concatenate(counts))


def _group_chunks_by_shard(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple[np.ndarray, Words]]]:
    chunks, n_bytes = [], 0
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], max(shard_bytes // 8, 1)):
            chunks.append((np.array(batch["doc_id"][rows]), _tokenize(texts)))
            if (n_bytes := n_bytes + texts.nbytes) >= shard_bytes:
                yield chunks
                chunks, n_bytes = [], 0
    if chunks:
        yield chunks


def _concat_words(chunks: list[Words]) -> Words:
    """Concatenate tokenized chunks, remapping their word ids to a shared vocabulary."""
    vocabulary = pa.concat_arrays(
        [chunk.spellings for chunk in chunks]
    ).dictionary_encode()
    id_map = vocabulary.indices.to_numpy()
    ids = []
    rows = []
    n_texts = 0
    for chunk in chunks:
        ids.append(id_map[chunk.ids])
        rows.append(chunk.rows.astype(np.int32) + n_texts)
        id_map = id_map[len(chunk.spellings) :]
        n_texts = n_texts + chunk.n_texts
    return Words(
        vocabulary.dictionary, np.concatenate(ids), np.concatenate(rows), n_texts
    )


def _compute_impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + norm)


def _index_shard(
    shard: int, doc_ids: np.ndarray, words: Words, norm_fn
) -> Iterator[pa.RecordBatch]:
    # Assign shard-local ids in doc_id order, so that score ties resolve to the lower doc_id.
    lengths = words.count()
    nonempty = np.flatnonzero(lengths)
    nonempty = nonempty[np.argsort(doc_ids[nonempty], kind="stable")]
    documents = np.empty(len(nonempty), _DOCUMENT_DTYPE)
    local_ids = np.zeros(words.n_texts, np.int64)
    documents["doc_id"], documents["norm"] = doc_ids[nonempty], [
        *map(norm_fn, lengths[nonempty].tolist())
    ]
    local_ids[nonempty] = np.arange(len(nonempty))

    term_doc_keys, tf = np.unique(
        words.ids.astype(np.int64) << 32 | local_ids[words.rows], return_counts=True
    )
    df = np.bincount(term_doc_keys >> 32, minlength=len(words.spellings))
    docs = term_doc_keys.astype(np.uint32)
    n_blocks = -(-df // BLOCK_POSTINGS)
    block_starts = np.repeat(
        np.cumsum(df) - df, n_blocks
    ) + BLOCK_POSTINGS * concat_ranges(0, n_blocks)
    gaps = np.diff(docs, prepend=np.uint32(0))
    gaps[block_starts] = docs[block_starts]
    data, offsets = _encode(np.column_stack([gaps, tf.astype(np.uint32)]).ravel())
    block_bounds = np.r_[offsets[2 * block_starts], len(data)]

    skips = np.empty(len(block_starts), _SKIP_ENTRY_DTYPE)
    skips["last_doc"] = np.maximum.reduceat(docs, block_starts)
    skips["max_impact"] = np.maximum.reduceat(
        _compute_impact(tf, documents["norm"][docs]), block_starts
    )
    skips["n_bytes"] = np.diff(block_bounds)
    term_bounds = np.r_[0, np.cumsum(n_blocks)]
    posting_lists = pa.record_batch(
        {
            "shard": np.full(len(df), shard),
            "term": words.spellings,
            "df": df,
            "skips": pack_binary(skips, term_bounds),
            "postings": pack_binary(data, block_bounds[term_bounds]),
        }
    )
    doc_table_row = {
        "shard": shard,
        "df": len(documents),
        "postings": documents.tobytes(),
    }
    yield pa.RecordBatch.from_pylist([doc_table_row], posting_lists.schema)
    yield posting_lists.filter(df > 0)


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and each value's offset."""
    sizes = 1 + sum((values >= 1 << bits).view(np.uint8) for bits in (7, 14, 21, 28))
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    data = np.empty(sizes.sum(), np.uint8)
    positions = offsets
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127).astype(np.uint8) | has_more.view(np.uint8) << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.flatnonzero(data < 128), prepend=-1)
    parts = (data & 127).astype(np.int64) << 7 * concat_ranges(0, sizes)
    return np.add.reduceat(parts, np.cumsum(sizes) - sizes)


# ---------------------------------------------------------------------------------------------
# Searching a shard
# ---------------------------------------------------------------------------------------------


class PostingList:
    """The postings for one term in a shard. Blocks are decompressed lazily on first access."""

    def __init__(self, df: int, skips: bytes, postings: bytes, norms: np.ndarray):
        skip_table = np.frombuffer(skips, _SKIP_ENTRY_DTYPE)
        self._data = np.frombuffer(postings, np.uint8)
        self._norms = norms
        self._last_docs, block_maxima, self._n_bytes = (
            skip_table[n].astype(np.int64) for n in _SKIP_ENTRY_DTYPE.names
        )
        self._sizes = np.minimum(
            df - BLOCK_POSTINGS * np.arange(len(skip_table)), BLOCK_POSTINGS
        )
        self.max_impact = int(block_maxima.max())
        # Both arrays end with a sentinel entry for documents past the last block.
        self._max_impacts = np.append(block_maxima, 0)
        self.compressed = np.arange(len(skip_table) + 1) < len(skip_table)
        # Fill each block with its last document until decompressed, so the array stays sorted.
        self._docs = np.repeat(self._last_docs, self._sizes)
        self._impacts = np.zeros(df, np.int64)

    def ceilings(self, docs: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's impact, using only the skip table."""
        return self._max_impacts[self._last_docs.searchsorted(docs)]

    def impacts(self, docs: np.ndarray) -> np.ndarray:
        """Return each document's impact, or 0 if it does not contain the term."""
        self._decompress(self._last_docs.searchsorted(docs))
        positions = np.minimum(self._docs.searchsorted(docs), len(self._docs) - 1)
        return self._impacts[positions] * (self._docs[positions] == docs)

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in ``[start, stop)`` that contain the term, and their impacts."""
        first_block, last_block = self._last_docs.searchsorted((start, stop - 1))
        self._decompress(np.arange(first_block, last_block + 1))
        span = slice(*self._docs.searchsorted((start, stop)))
        return self._docs[span], self._impacts[span]

    def _decompress(self, blocks: np.ndarray) -> None:
        if not len(blocks := blocks[self.compressed[blocks]]):
            return
        blocks = np.unique(blocks)
        n_bytes = self._n_bytes[blocks]
        sizes = self._sizes[blocks]
        data = self._data[
            concat_ranges(np.cumsum(self._n_bytes)[blocks] - n_bytes, n_bytes)
        ]
        gaps, tf = _decode_varints(data).reshape(-1, 2).T
        prefix_sums = np.cumsum(gaps)
        docs = prefix_sums - np.repeat(
            prefix_sums[np.cumsum(sizes) - 1] - self._last_docs[blocks], sizes
        )
        positions = concat_ranges(blocks * BLOCK_POSTINGS, sizes)
        self._docs[positions], self._impacts[positions] = docs, _compute_impact(
            tf, self._norms[docs]
        )
        self.compressed[blocks] = False


class Shard:
    """A shard's document table and a subset of its posting lists, loaded from index rows."""

    def __init__(self, rows: pa.Table):
        is_posting_list = rows["term"].is_valid()
        (doc_table_bytes,) = rows["postings"].filter(rows["term"].is_null()).to_pylist()
        self.documents = np.frombuffer(doc_table_bytes, _DOCUMENT_DTYPE)
        columns = (
            rows.filter(is_posting_list)
            .select(["term", "df", "skips", "postings"])
            .to_pydict()
        )
        load_postings = partial(PostingList, norms=self.documents["norm"])
        self.lists = {
            term: load_postings(*fields) for term, *fields in zip(*columns.values())
        }

    def best(self, weights: Mapping[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents for the given term weights."""
        lists = [
            (weight, self.lists[t]) for t, weight in weights.items() if t in self.lists
        ]
        lists.sort(key=lambda pair: pair[0] * pair[1].max_impact)
        cumulative_bounds = np.cumsum(
            [weight * postings.max_impact for weight, postings in lists]
        )
        top_docs = top_scores = np.empty(0, np.int64)
        start, window_size, threshold = 0, FIRST_WINDOW, 0
        # Non-essential lists have upper bounds summing to at most the threshold, so a document
        # that appears only in those lists cannot exceed it.
        while start < len(self.documents):
            if (
                n_nonessential := cumulative_bounds.searchsorted(threshold, "right")
            ) == len(lists):
                break
            stop = min(start + window_size, len(self.documents))
            docs, scores = _score_window(
                lists[n_nonessential:], lists[:n_nonessential], start, stop, threshold
            )
            top_docs = np.concatenate([top_docs, docs])
            top_scores = np.concatenate([top_scores, scores])
            top_indices = np.argsort(-top_scores, kind="stable")[:k]
            top_docs = top_docs[top_indices]
            top_scores = top_scores[top_indices]
            threshold = top_scores[-1] if len(top_docs) == k else 0
            start = stop
            window_size = window_size * WINDOW_GROWTH
        return self.documents["doc_id"][top_docs], top_scores


def _score_window(
    essential: list[tuple[int, PostingList]],
    nonessential: list[tuple[int, PostingList]],
    start: int,
    stop: int,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents in a window that score above the threshold, and their scores.

    Candidates come from the essential lists. Non-essential lists are probed in descending order of
    maximum score, and only for candidates whose block-max upper bound still exceeds the threshold.
    """
    partial_scores = np.zeros(stop - start, np.int64)
    for weight, postings in essential:
        docs, impacts = postings.between(start, stop)
        partial_scores[docs - start] += weight * impacts
    nonessential_bound = sum(
        weight * postings.max_impact for weight, postings in nonessential
    )
    docs = np.flatnonzero(partial_scores + nonessential_bound > threshold) + start

    block_maxima = [
        weight * postings.ceilings(docs) for weight, postings in nonessential
    ]
    upper_bounds = partial_scores[docs - start] + sum(block_maxima)
    candidates = np.flatnonzero(upper_bounds > threshold)
    for (weight, postings), block_max in zip(
        reversed(nonessential), reversed(block_maxima)
    ):
        if len(candidates):
            upper_bounds[candidates] += (
                weight * postings.impacts(docs[candidates]) - block_max[candidates]
            )
            candidates = candidates[upper_bounds[candidates] > threshold]
    return docs[candidates], upper_bounds[candidates]


def _search_shard(rows: pa.Table, queries: Broadcast, k: int) -> pa.Table:
    shard, hits = Shard(rows), []
    for query_key, weights in queries.value.items():
        hits += [(*query_key, *hit) for hit in zip(*shard.best(weights, k))]
    column_names = ["query", "item_id", "doc_id", "score"]
    return pa.Table.from_struct_array(
        pa.array(hits, pa.struct(dict.fromkeys(column_names, pa.int64())))
    )


# Brute-force DuckDB reference query for ``benchmark_matches``, intended for small tables.
BENCHMARK_MATCHES_SQL = rf"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM_PATTERN}'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS own_terms
    FROM terms WHERE kind = 'document' GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT * (
               1000000000 * tf // (1000 * tf + 8 * (25 + 75 * own_terms * n_docs // n_terms))
           ))::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus
    WHERE kind = 'item' GROUP BY 1, 2
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
