"""Extract the main text of web pages by comparing pages from the same site.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", KDD 2003. The
DOM trees of a host's pages are merged into one site style tree. Layout and text that repeat across
many pages are boilerplate, so each node is scored by the entropy of its child layouts and by the
entropy of its words across pages.

Rotating ads vary as much as the article does, but contain little text. A node's *information* is
therefore its importance times its mean text length per page. Each page keeps the subtree where its
site's information is concentrated, minus any low-importance subtrees inside it.

Markup is a hint that the tree can override. Hosts too small to have a tree rely on markup alone.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.common import (
    Words,
    join_skewed_group_stats,
    pack_binary,
    splitmix64_mix,
    iter_text_slices,
    unpack_binary,
)
from tallyhouse.llm.html_trees import (
    DECLARED,
    HEADER,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    SUGGESTED,
    Node,
    Page,
    parse_page,
)
from tallyhouse.sources.scratch import materialize, new_scratch_path

# Minimum importance, relative to the article's text, for a subtree of the article to be kept.
MIN_IMPORTANCE = 0.5
# A node must occur on at least this many of its host's pages to be scored.
MIN_PAGES = 3
# Descendants are weighted by ATTENUATION ** n_layouts, so they count less as layouts vary more.
ATTENUATION = 0.9
# Score floor for static text, so that a site of duplicate pages still yields an article.
MIN_CONTENT_SCORE = 0.02
# Share of the information the article must exceed; the lower one applies if it has a headline.
ARTICLE_SHARE, HEADLINED_SHARE = 0.75, 1 / 3
# With a headline, the share is waived if a container has this many times the runner-up's information.
DOMINANCE_RATIO = 1.5
# Nodes with more characters than this across all pages have their words counted in hash buckets.
STRIPE_CHARS = 4 << 20

# Elements that are always part of a larger container, so never the article root.
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "dl figure ol section tbody tfoot thead tr ul".split()
)
_PARSED_SCHEMA = (
    "page_id long, url string, host string, nodes array<struct<key: long, parent: int, "
    "tag: string, mark: int, plain: boolean, layout: long, chars: int, link_chars: int>>, "
    "places array<int>, texts array<string>"
)


class NodeScore(NamedTuple):
    """Site-wide statistics for a node. Both entropy scores range from 0 (boilerplate) to 1."""

    n_layouts: int
    presentation: float
    content: float
    link_share: float
    mean_chars: float


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text with the boilerplate removed."""
    parsed_df = parse_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return extract_main_text(parsed_df, build_site_style_trees(parsed_df))


def parse_pages(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Parse the ``html`` of each ``page_id`` and ``url`` once, and persist its nodes and texts.

    Null HTML is treated as empty; malformed or very long HTML is parsed in full. Other columns are
    ignored. Disable ``use_markup`` for sites with misleading element and class names.
    """
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    path = new_scratch_path(pages.sparkSession, "parsed-pages")
    parse = partial(
        _parse_batches, use_markup=use_markup, schema=to_arrow_schema(schema)
    )
    with_host_df = pages.select(
        F.col("page_id").cast("long"), "url", _extract_host().alias("host"), "html"
    )
    parsed_df = with_host_df.mapInArrow(parse, schema).withColumn(
        "template", F.xxhash64("nodes.key")
    )
    parsed_df.write.parquet(path, compression="zstd")
    return pages.sparkSession.read.schema(parsed_df.schema).parquet(path)


def build_site_style_trees(parsed_df: DataFrame) -> DataFrame:
    """Compute a ``NodeScore`` for each node ``key`` on at least ``MIN_PAGES`` pages of its host.

    For a node on m pages, ``presentation`` is the base-m entropy of its layouts. A word on d of
    those pages has entropy log_m(d), and ``content`` is one minus the mean over the node's distinct
    words. Trees are merged by aggregating hashes, so no task collects all of a host's pages.
    Duplicate pages are counted each time, and pages without a host are excluded.
    """
    with_host_df = parsed_df.where(F.col("host") != "")
    with_parent_keys = F.transform(
        "nodes",
        lambda node: node.withField("parent", F.get("nodes", node["parent"])["key"]),
    )
    pages = F.col("pages")
    text_pages = F.col("text_pages")
    chars = F.col("chars")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("pages", "text_pages", "chars", "link_chars")
    ]
    nodes_df = materialize(
        with_host_df.select("host", F.inline(with_parent_keys))
        .withColumns({"pages": F.lit(1), "text_pages": F.least(chars, F.lit(1))})
        .groupBy("host", "key", "parent", "layout")
        .agg(*sum_exprs)
        .groupBy("host", "key", "parent")
        .agg(
            *sum_exprs,
            F.count("*").alias("n_layouts"),
            F.sum(pages * F.ln(pages)).alias("sameness"),
        )
        .where(pages >= MIN_PAGES)
    ).rows
    content_score = F.when(
        text_pages >= MIN_PAGES, 1 - F.col("mean_log_pages") / F.ln(text_pages)
    )
    return materialize(
        nodes_df.join(
            _compute_word_spread(with_host_df, nodes_df), "key", "left"
        ).select(
            "host",
            "key",
            "parent",
            "pages",
            "n_layouts",
            F.round(1 - F.col("sameness") / pages / F.ln(pages), 6).alias(
                "presentation"
            ),
            F.round(F.coalesce(content_score, F.lit(1.0)), 6).alias("content"),
            F.round(F.col("link_chars") / F.greatest(chars, F.lit(1)), 6).alias(
                "link_share"
            ),
            F.round(chars / pages, 6).alias("mean_chars"),
        )
    ).rows


def extract_main_text(
    parsed_df: DataFrame, trees_df: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Prune low-importance subtrees and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and the remaining blocks are joined
    in document order. If two subtrees tie, the first is chosen as the article.

    Null, empty or boilerplate-only HTML yields an empty text. Every input row produces one output
    row, including duplicates and rows without an id or URL. Empty input produces empty output.
    """
    # Pages with the same nodes share a template, which is joined to the scores of just those nodes.
    templates_df = materialize(
        parsed_df.groupBy("template").agg(
            F.count("*").alias("n_pages"),
            F.first(F.when(F.col("host") != "", F.col("nodes.key"))).alias("keys"),
        )
    ).rows
    scores_df = trees_df.select(
        "key", "pages", F.struct("key", *NodeScore._fields).alias("rating")
    )
    template_keys_df = templates_df.select("template", F.explode("keys").alias("key"))
    template_scores_df = (
        join_skewed_group_stats(template_keys_df, scores_df, "key", "pages")
        .groupBy("template")
        .agg(F.collect_list("rating").alias("ratings"))
    )
    template_stats_df = templates_df.drop("keys").join(
        template_scores_df, "template", "left"
    )
    prune = partial(_prune_pages, min_importance=min_importance)
    return (
        join_skewed_group_stats(
            parsed_df.drop("host"), template_stats_df, "template", "n_pages"
        )
        .mapInArrow(prune, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _extract_host() -> Column:
    host = F.regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def _parse_batches(
    batches: Iterator[pa.RecordBatch], use_markup: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, documents in iter_text_slices(batch["html"]):
            hosts = batch["host"][rows].to_pylist()
            pages = [
                parse_page(*page, use_markup)
                for page in zip(documents.to_pylist(), hosts)
            ]
            yield pa.record_batch(
                [*batch[rows].columns[:3], *map(list, zip(*pages))], schema
            )


# ---------------------------------------------------------------------------------------------
# Word entropy
# ---------------------------------------------------------------------------------------------


def _compute_word_spread(parsed_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Compute the mean log page frequency of each node's distinct words.

    Words are shuffled as packed 32-bit hashes, pre-aggregated within each slice of pages. Large
    nodes are split into hash-range buckets (``stripe``), so a task only holds one bucket at a time.
    """
    large_nodes_df = nodes_df.where(F.col("chars") > STRIPE_CHARS).select(
        "key", "pages", F.ceil(F.col("chars") / STRIPE_CHARS).alias("n_stripes")
    )
    word_counts_df = parsed_df.select(
        F.col("nodes.key").alias("keys"), "places", "texts"
    ).mapInArrow(_count_words, "key long, words binary, counts binary")
    merge_counts_udf = F.arrow_udf(_merge_counts, "n_words long, log_pages double")
    return (
        join_skewed_group_stats(word_counts_df, large_nodes_df, "key", "pages")
        .mapInArrow(
            _split_into_hash_buckets,
            "key long, stripe long, words binary, counts binary",
        )
        .repartition("key", "stripe")
        .groupBy("key", "stripe")
        .agg(F.collect_list(F.struct("words", "counts")).alias("runs"))
        .select("key", merge_counts_udf("runs").alias("spread"))
        .groupBy("key")
        .agg(
            (F.sum("spread.log_pages") / F.sum("spread.n_words")).alias(
                "mean_log_pages"
            )
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's sorted word hashes and their page frequencies, per slice of pages."""
    for batch in batches:
        for rows, _ in iter_text_slices(pc.binary_join(batch["texts"], "")):
            keys, node_indices, texts = (
                pa.concat_arrays([column]) for column in batch[rows].columns
            )
            page_of_block = pc.list_parent_indices(node_indices).to_numpy()
            key_indices = (
                keys.offsets.to_numpy()[page_of_block]
                + node_indices.flatten().to_numpy()
            )
            node_of_block, node_keys = pd.factorize(
                keys.flatten().to_numpy()[key_indices]
            )

            words = Words.split(pc.ascii_lower(texts.flatten()))
            node_word_pairs = node_of_block[words.rows] << 32 | words.hashes.astype(
                np.uint32
            )
            dedup_keys = (
                node_word_pairs.view(np.uint64)
                ^ splitmix64_mix(page_of_block.astype(np.uint64))[words.rows]
            )
            node_word_pairs, counts = np.unique(
                node_word_pairs[~pd.Index(dedup_keys).duplicated()], return_counts=True
            )
            offsets = np.searchsorted(
                node_word_pairs, np.arange(len(node_keys) + 1) << 32
            )
            yield pa.record_batch(
                {
                    "key": node_keys,
                    "words": pack_binary(node_word_pairs.astype(np.uint32), offsets),
                    "counts": pack_binary(counts.astype(np.uint16), offsets),
                }
            )


def _split_into_hash_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = unpack_binary(batch["words"], np.uint32)
        counts, _ = unpack_binary(batch["counts"], np.uint16)
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        buckets = words * batch["n_stripes"].fill_null(1).to_numpy()[rows] >> 32
        starts = np.flatnonzero(np.diff(rows << 32 | buckets, prepend=-1))
        offsets = np.r_[starts, len(words)]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[starts]),
                "stripe": buckets[starts],
                "words": pack_binary(words, offsets),
                "counts": pack_binary(counts, offsets),
            }
        )


def _merge_counts(stripes: pa.Array) -> pa.Array:
    partial_counts = stripes.flatten()
    words, offsets = unpack_binary(partial_counts.field("words"), np.uint32)
    counts, _ = unpack_binary(partial_counts.field("counts"), np.uint16)
    bucket_offsets = offsets[
        np.r_[0, np.cumsum(pc.list_value_length(stripes).to_numpy())]
    ]
    merged = []
    for span in map(slice, bucket_offsets[:-1], bucket_offsets[1:]):
        page_counts = np.bincount(pd.factorize(words[span])[0], counts[span])
        merged.append((len(page_counts), np.log(page_counts).sum()))
    return pa.array(
        merged, pa.struct({"n_words": pa.int64(), "log_pages": pa.float64()})
    )


# ---------------------------------------------------------------------------------------------
# Page pruning
# ---------------------------------------------------------------------------------------------


def _prune_pages(
    batches: Iterator[pa.RecordBatch], min_importance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _ in iter_text_slices(pc.binary_join(batch["texts"], "")):
            chunk = batch[rows]
            nodes = [
                list(map(Node._make, structs))
                for structs in _structs_to_tuples(chunk["nodes"])
            ]
            pages = map(
                Page, nodes, chunk["places"].to_pylist(), chunk["texts"].to_pylist()
            )
            trees = [
                {key: NodeScore(*rest) for key, *rest in structs}
                for structs in _structs_to_tuples(chunk["ratings"])
            ]
            texts = [
                prune_page(page, tree, min_importance)
                for page, tree in zip(pages, trees)
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )


def _structs_to_tuples(lists: pa.Array) -> list[list[tuple]]:
    """Convert lists of structs to lists of tuples, null as empty. Column-wise is much faster."""
    columns = (
        column.to_numpy(zero_copy_only=False) for column in lists.flatten().flatten()
    )
    rows = list(zip(*(column.tolist() for column in columns)))
    ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy()).tolist()
    return [rows[start:end] for start, end in zip([0, *ends], ends)]


def prune_page(
    page: Page, tree: Mapping[int, NodeScore], min_importance: float = MIN_IMPORTANCE
) -> str:
    """Return the page's article text. Nodes missing from ``tree`` are scored from this page alone."""
    keep_mask = _ScoredPage(page.nodes, tree, min_importance).kept()
    return " ".join(
        text for idx, text in zip(page.places, page.texts) if keep_mask[idx]
    )


class _ScoredPage:
    """A page's nodes and their scores. All lists are parallel, with one entry per node."""

    def __init__(
        self, nodes: list[Node], tree: Mapping[int, NodeScore], min_importance: float
    ):
        self.nodes = nodes
        self.min_importance = min_importance
        self.parents = [node.parent for node in nodes]
        self.rated = [node.key in tree for node in nodes]
        self.ratings = [
            tree.get(node.key)
            or NodeScore(1, 0, 1, node.link_chars / max(node.chars, 1), node.chars)
            for node in nodes
        ]
        self.unlinked = [
            1.0 if node.tag in HEADING_TAGS else 1 - score.link_share**2
            for node, score in zip(nodes, self.ratings)
        ]
        self.in_article = self._down([node.tag == "article" for node in nodes])
        self.in_declared_part = self._down(
            [node.tag in ("article", "main") for node in nodes]
        )
        # Articles that share passages or are revisions of each other still count as content.
        self.article_prose = self._plain_below(
            [node.tag == "article" for node in nodes]
        )
        self.information = [
            score.mean_chars
            * max(
                score.content * link_factor,
                min_importance * is_prose,
                MIN_CONTENT_SCORE,
            )
            for score, link_factor, is_prose in zip(
                self.ratings, self.unlinked, self.article_prose
            )
        ]

    def _up(self, values: Sequence[float]) -> list[float]:
        """Sum ``values`` over each node's subtree."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.parents[idx]] += totals[idx]
        return totals

    def _down(self, values: Sequence[int]) -> list[int]:
        """Return the maximum of ``values`` on the path from the root to each node."""
        inherited = list(values)
        for idx in range(1, len(inherited)):
            inherited[idx] = max(inherited[idx], inherited[self.parents[idx]])
        return inherited

    def _plain_below(self, mask: list[bool]) -> list[bool]:
        """Extend ``mask`` in place to descendants reachable through plain nodes only."""
        for idx, node in enumerate(self.nodes):
            mask[idx] = mask[idx] or node.plain and mask[node.parent]
        return mask

    def kept(self) -> list[bool]:
        """Return a mask of the nodes whose text belongs to the article."""
        hints = self._down(self._standing_marks())
        # Keep a header's headings if they vary across pages or are inside <article> or <main>.
        for idx, node in enumerate(self.nodes):
            if hints[idx] == HEADER and node.tag in HEADING_TAGS:
                varies_by_page = (
                    self.rated[idx] and self.ratings[idx].content >= self.min_importance
                )
                hints[idx] *= not (varies_by_page or self.in_declared_part[idx])
        information = [
            value * (not hint) for value, hint in zip(self.information, hints)
        ]
        headline_counts = self._up(
            [is_headline and not h for is_headline, h in zip(self._headlines(), hints)]
        )
        core_idx, is_dominant = self._heart(information, headline_counts)
        article_root = self._enclosing_branch(
            core_idx, is_dominant, information, headline_counts
        )
        in_subtree = self._down([idx == article_root for idx in range(len(hints))])
        important = self._important(core_idx, information)
        return [
            inside and not hint and keep
            for inside, hint, keep in zip(in_subtree, hints, important)
        ]

    def _headlines(self) -> list[bool]:
        """Flag non-empty <h1> nodes, except those a site repeats outside <article> or <main>."""
        return [
            node.tag == "h1"
            and node.chars > 0
            and (inside or score.content >= self.min_importance)
            for node, score, inside in zip(
                self.nodes, self.ratings, self.in_declared_part
            )
        ]

    def _standing_marks(self) -> list[int]:
        """Return the markup's boilerplate hints, cleared on subtrees that clearly hold the article."""
        hints = [node.mark for node in self.nodes]
        if not any(hints):
            return hints
        in_declared = self._down([hint == DECLARED for hint in hints])
        subtree_info = self._up(self.information)
        undeclared_info = self._up(
            [
                value * (not excluded)
                for value, excluded in zip(self.information, in_declared)
            ]
        )
        main_counts = self._up([node.tag == "main" for node in self.nodes])
        article_counts = self._up([node.tag == "article" for node in self.nodes])
        headline_counts = self._up(self._headlines())

        def is_overridden(idx: int) -> bool:
            n_signals = article_counts[idx] + headline_counts[idx]
            total_signals = article_counts[0] + headline_counts[0]
            if main_counts[idx]:
                return True
            if hints[idx] == DECLARED:
                is_headlined = (
                    0 < headline_counts[idx] == headline_counts[0]
                    and 2 * subtree_info[idx] > subtree_info[0]
                )
                return (
                    is_headlined or bool(article_counts[idx]) and not undeclared_info[0]
                )
            if article_counts[idx] and (
                headline_counts[idx] or n_signals == total_signals
            ):
                return True
            has_evidence = n_signals or self.rated[idx] and not total_signals
            return (
                hints[idx] == SUGGESTED
                and has_evidence
                and 2 * undeclared_info[idx] > undeclared_info[0]
            )

        return [
            hint and hint * (not is_overridden(idx)) for idx, hint in enumerate(hints)
        ]

    def _heart(
        self, information: list[float], headline_counts: list[int]
    ) -> tuple[int, bool]:
        """Return the index of the core container and whether it dominates by site-wide scores.

        The core container is the node whose direct children hold the most information. Containers
        inside an <article> are weighted 3x, or 9x if that article has a headline.
        """
        child_info = [0.0] * len(information)
        for parent, value in zip(self.parents[1:], information[1:]):
            child_info[parent] += value
        in_headlined = self._down(
            [
                n.tag == "article" and bool(h)
                for n, h in zip(self.nodes, headline_counts)
            ]
        )
        weighted = [
            v * 3 ** (inside + headlined)
            for v, inside, headlined in zip(child_info, self.in_article, in_headlined)
        ]
        *_, runner_up, best = sorted([0, *weighted])
        core_idx = weighted.index(best)
        return core_idx, self.rated[core_idx] and best >= DOMINANCE_RATIO * runner_up

    def _enclosing_branch(
        self,
        core_idx: int,
        is_dominant: bool,
        information: list[float],
        headline_counts: list[int],
    ) -> int:
        """Return the root of the smallest subtree around the core that is a complete article."""
        subtree_info = self._up(information)
        body_info = self._up(
            [v * (n.tag not in HEADING_TAGS) for v, n in zip(information, self.nodes)]
        )
        prose_info = self._up(
            [v * (n.tag in PARAGRAPH_TAGS) for v, n in zip(information, self.nodes)]
        )

        def is_complete_article(idx: int) -> bool:
            tag = self.nodes[idx].tag
            share = subtree_info[idx] / (subtree_info[0] or 1)
            if (
                tag == "main"
                or tag == "article"
                and (headline_counts[idx] or share >= 0.5)
            ):
                return True
            if self.in_article[idx] or tag in _BLOCK_TAGS or not body_info[idx]:
                return False
            if headline_counts[0]:
                return bool(headline_counts[idx]) and (
                    is_dominant or share > HEADLINED_SHARE
                )
            if self.rated[core_idx]:
                return share > ARTICLE_SHARE
            # With no headline or site-wide scores, the subtree must include every paragraph.
            return 2 * prose_info[0] > subtree_info[0] and prose_info[
                idx
            ] >= prose_info[0] * (1 - 1e-9)

        article_root = core_idx
        while article_root and not is_complete_article(article_root):
            article_root = self.parents[article_root]
        return article_root

    def _important(self, core_idx: int, information: list[float]) -> list[bool]:
        """Flag nodes that are important enough to keep, on their own or through their parent.

        A node's composite importance blends its layout entropy with the importance of its contents.
        The threshold is relative to the core container's text, so duplicate pages lower both.
        """
        scores = self.ratings
        composite = [0.0] * len(information)
        chars = [score.mean_chars for score in scores]
        weighted = [
            s.mean_chars * s.content * link_factor
            for s, link_factor in zip(scores, self.unlinked)
        ]
        for idx in reversed(range(len(scores))):
            content_importance = weighted[idx] / (chars[idx] or 1)
            decay = ATTENUATION ** scores[idx].n_layouts
            composite[idx] = max(
                content_importance,
                decay * content_importance + (1 - decay) * scores[idx].presentation,
            )
            if idx:
                weighted[self.parents[idx]] += composite[idx] * chars[idx]
                chars[self.parents[idx]] += chars[idx]

        core_children = [
            idx for idx, parent in enumerate(self.parents) if parent == core_idx
        ]
        best_child = max(core_children, key=information.__getitem__, default=core_idx)
        threshold = self.min_importance * scores[best_child].content
        is_core = [idx == core_idx for idx in range(len(scores))]
        contains_core = self._up(is_core)
        is_below_body = self.nodes[core_idx].tag not in ("", "html", "body")
        core_prose = self._plain_below([is_below_body and flag for flag in is_core])

        def should_keep(idx: int, parent: int) -> bool:
            if self.article_prose[idx] or self.unlinked[idx] < self.min_importance:
                return self.article_prose[idx]
            keep_with_parent = (
                composite[parent] >= threshold and not contains_core[parent]
            )
            return core_prose[idx] or composite[idx] >= threshold or keep_with_parent

        return [should_keep(idx, parent) for idx, parent in enumerate(self.parents)]
