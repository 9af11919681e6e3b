import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import common, web_pages
from tallyhouse.llm.html_trees import parse_page
from tallyhouse.llm.web_pages import (
    extract_main_text,
    parse_pages,
    prune_page,
    build_site_style_trees,
)
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages where content has a boilerplate-like class or ID, or boilerplate has none.
MISLEADING_MARKUP_CASES = [
    ('<nav>Home</nav><div class="content-sidebar-wrap"><article><p>{story}', "{story}"),
    ('<article class="post comments-open"><p>{story}</article><footer>no', "{story}"),
    (
        "<article><p>{story}<section id=side-effects><h2>Side effects",
        "{story} Side effects",
    ),
    (
        '<article><p>{story}<h2 id="related-work">Related work</h2>',
        "{story} Related work",
    ),
    (
        '<article><p>{story} at <span class="share-price">41.20</span>.',
        "{story} at 41.20.",
    ),
    (
        "<article><p>{story}<article><p>I disagree with {story}</article></article>",
        "{story}",
    ),
    ("<main><p>{story}<section id=user-comments><p>{story} {story}", "{story}"),
]


def run_extraction(spark, rows):
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "text", "nodes", "template"], F.lit(1))
    )
    parsed_df = parse_pages(pages_df)
    return extract_main_text(parsed_df, build_site_style_trees(parsed_df)).collect()


def make_page_without_hints(n):
    """Build a synthetic page with no markup hints that identify the main content."""
    return (
        f"<html><body><div><p>Welcome to the gazette</div><div><p>{prose(n % 2, 12, 'south')}</div>"
        f"<div><p>Story {n}</p><p>{prose(n)}</p><p>{prose(1000 + n)}</p>"
        "<div>Tell a friend about this story</div></div><div><p>All rights reserved</div>"
    )


@pytest.mark.parametrize("broadcast_bytes", [common.BROADCAST_BYTES, 0])
def test_entropy_alone_removes_template_only_within_same_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(common, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(common, "MAX_HOT_KEYS", 2)
    hosts = (
        ["Big.example"] * 20
        + ["big.example:80"] * 10
        + ["small.example"] * 8
        + ["one.example"]
    )
    rows = [
        (n, f"https://{host}/{n}", make_page_without_hints(n))
        for n, host in enumerate(hosts)
    ]
    *multi_page_texts, single_page_text = [
        row.text for row in sorted(run_extraction(spark, rows))
    ]
    assert multi_page_texts == [
        f"Story {n} {prose(n)} {prose(1000 + n)}" for n in range(38)
    ]
    assert single_page_text.startswith("Welcome") and single_page_text.endswith(
        "reserved"
    )


def test_removes_template_from_small_section_of_large_host(spark):
    section_pages = [make_page_without_hints(n) for n in range(0, 8, 2)]
    other_pages = [f"<main><p>Item {n}</p></main>" for n in range(5000)]
    rows = [
        (n, f"https://big.example/{n}", page)
        for n, page in enumerate(section_pages + other_pages)
    ]
    texts = [row.text for row in sorted(run_extraction(spark, rows + rows[:1]))]
    assert texts[:5] == [
        f"Story {n} {prose(n)} {prose(1000 + n)}" for n in (0, 0, 2, 4, 6)
    ]
    assert texts[5:] == [f"Item {n}" for n in range(5000)]


def build_reference_style_tree(pages):
    """Compute the parent, page count and scores of each node for one host in plain Python."""
    occurrences = defaultdict(list)
    word_sets_by_key = defaultdict(list)
    for page in pages:
        for node_idx, node in enumerate(page.nodes):
            occurrences[
                node.key, page.nodes[node.parent].key if node_idx else None
            ].append(node)
            if text := " ".join(
                t for idx, t in zip(page.places, page.texts) if idx == node_idx
            ):
                word_sets_by_key[node.key].append(set(text.lower().split()))
    tree = {}
    for (key, parent), nodes in occurrences.items():
        if (n_pages := len(nodes)) >= 3:
            layout_counts = Counter(node.layout for node in nodes).values()
            layout_entropy = -sum(
                n / n_pages * math.log(n / n_pages, n_pages) for n in layout_counts
            )
            word_sets, total_chars = word_sets_by_key[key], sum(
                node.chars for node in nodes
            )
            doc_freqs = Counter(word for words in word_sets for word in words).values()
            word_entropy = len(word_sets) >= 3 and sum(
                math.log(n, len(word_sets)) for n in doc_freqs
            ) / len(doc_freqs)
            link_density = sum(node.link_chars for node in nodes) / max(total_chars, 1)
            tree[key] = (
                parent,
                n_pages,
                len(layout_counts),
                layout_entropy,
                1 - word_entropy,
                link_density,
                total_chars / n_pages,
            )
    return tree


@pytest.mark.parametrize("stripe_chars", [web_pages.STRIPE_CHARS, 100])
def test_node_scores_match_in_memory_reference(spark, monkeypatch, stripe_chars):
    monkeypatch.setattr(web_pages, "STRIPE_CHARS", stripe_chars)
    extra_markup = [
        "",
        "<ul><li><div><div><p>Same <a>link</a><h2>Part {}",
        "<ol><li>SAME<li>Step {}",
    ]
    rows = [
        (n, "//a.example/", make_page_without_hints(n) + extra_markup[n % 3].format(n))
        for n in range(14)
    ]
    trees_df = build_site_style_trees(
        parse_pages(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2))
    )
    expected = build_reference_style_tree(
        [parse_page(page, "a.example") for _, _, page in rows]
    )
    actual = {row.key: row[2:] for row in trees_df.collect()}
    assert actual == {
        key: pytest.approx(node_stats, abs=1e-6) for key, node_stats in expected.items()
    }


def test_style_tree_overrides_misleading_markup(spark):
    # (page template, expected text) for each synthetic site.
    sites = [
        ("<p>Welcome</p><div class=sidebar-left><p>{story}</div>", "{story}"),
        (
            "<div class=post-header><h1>{title}</h1>By us</div><div><p>{story}",
            "{title} {story}",
        ),
        ("<header><h1>The Gazette</h1></header><div><p>{story}", "{story}"),
        (
            "<article><p>Read on!</article><div><h1>{title}</h1><p>{story}",
            "{title} {story}",
        ),
        (
            "<div><p>{story}<h2>Method</h2><div>Posted in News</div></div>",
            "{story} Method",
        ),
        (
            "<div><h1>{title}</h1><p>{story}</div>" + "<div><p>{title}</div>" * 60,
            "{title} {story}",
        ),
        *MISLEADING_MARKUP_CASES,
    ]

    def render_template(template, n):
        return template.format(title=prose(500 + n, 4, "south"), story=prose(n))

    rows = [
        (100 * site_id + n, f"https://{site_id}.example/{n}", render_template(page, n))
        for site_id, (page, _) in enumerate(sites)
        for n in range(20)
    ]
    texts = [row.text for row in sorted(run_extraction(spark, rows))]
    assert texts == [render_template(text, n) for _, text in sites for n in range(20)]


@pytest.mark.parametrize(("page", "text"), MISLEADING_MARKUP_CASES)
def test_single_boilerplate_keyword_in_class_or_id_does_not_drop_content(page, text):
    assert prune_page(parse_page(page.format(story="A story")), {}) == text.format(
        story="A story"
    )


def test_article_on_duplicate_pages_is_not_treated_as_template(spark):
    rows = [
        (n, f"http://a.example/{n}", f"<nav>{n}</nav><p>{prose(0)}") for n in range(20)
    ]
    assert {row.text for row in run_extraction(spark, rows)} == {prose(0)}


def test_high_layout_entropy_retains_subtree_with_low_content_score():
    page = parse_page("<div><p>A story</p><div><p>Chart")

    def extract_text(n_layouts, layout_entropy):
        container, caption = page.nodes[-2:]
        tree = {
            container.key: web_pages.NodeScore(n_layouts, layout_entropy, 1, 0, 0),
            caption.key: web_pages.NodeScore(1, 0, 0.2, 0, 5),
        }
        return prune_page(page, tree)

    assert (extract_text(1, 0.0), extract_text(20, 1.0)) == ("A story", "A story Chart")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b> c<br>d<p>e &amp;amp; &#233;&#xe9; &lt;p&gt;",
            "ab c d e &amp; éé <p>",
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no -->1 < 2',
            "1 < 2",
        ),
        (
            '<p title="a>b">x</p><P CLASS=ad>no</P><p hidden>no</p><ul><li>y<li>z</ul>',
            "x y z",
        ),
        (
            "<header>no</header><article><header><h1>T</h1>by me</header><p>x</article>no",
            "T x",
        ),
        (
            "<article><p>x<aside>no</aside><p>y<form>no</form><div id=comments><p>no",
            "x y",
        ),
        (
            '<div class="page has-sidebar"><p>x</p><div class="left-sidebar">no</div></div>',
            "x",
        ),
        ("<form><nav>no</nav><main><p>x</p></main></form>", "x"),
        (
            "<div><a href=/>Home</a> <a href=/b>About</a></div><p>see <a>it</a> too",
            "see it too",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>d<p unclosed='", "a b c d"),
        (
            "<div>no</div><div><p>a long story</p><div>fig</div></div>no",
            "a long story fig",
        ),
        ("<div>loose text throughout</div><div><p>x</div>", "loose text throughout x"),
        (
            "<div><h1>T</h1><div><p>a long story</div></div><div><p>me too</div>",
            "T a long story",
        ),
        ('<p><svg/>x</p><div class="siteFooter"><p>no</div>', "x"),
        ("<p>x</p><script>never closed", "x"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(16),
)
def test_extracts_text_without_style_tree(page, text):
    assert prune_page(parse_page(page), {}, web_pages.MIN_IMPORTANCE) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from('< > </ <p> </p> <li> <b> </b> <h1> <!-- = " x & <nav>'.split())
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    text = prune_page(parse_page("".join(fragments)), {}, web_pages.MIN_IMPORTANCE)
    assert text == " ".join(text.split())


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, "http://a.example/", None),
        (2, None, "<p>🙂 x"),
        (2, None, "<p>🙂 x"),
        (3, "not a url", ""),
        (4, "http://a.example/", "<nav>only a menu</nav>"),
        (None, "http://a.example/", f"<p>{long_text}"),
    ]
    results = sorted(run_extraction(spark, rows), key=lambda row: row.page_id or 9)
    expected_texts = ["", "🙂 x", "🙂 x", "", "", long_text]
    assert list(map(tuple, results)) == [
        (*row[:2], t, len(t)) for row, t in zip(rows, expected_texts)
    ]
    assert run_extraction(spark, []) == []


def sample_articles(pages_df):
    articles = {}
    for page_id, page in pages_df.drop("url").collect():
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        articles[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
    return articles


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    results = (
        web_pages.page_main_texts(spark, medium_dir).select("page_id", "text").collect()
    )
    articles = sample_articles(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    assert (len(results), dict(results)) == (len(articles), articles)


def test_style_tree_extracts_sample_articles_without_markup_hints(spark, data_root):
    pages_df = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    # Replace h1 tags too, so the headline cannot be used as a hint.
    parsed_df = parse_pages(
        pages_df.withColumn("html", F.regexp_replace("html", "h1>", "p>")), False
    )
    trees_df = build_site_style_trees(parsed_df)
    articles = sample_articles(pages_df)

    def compute_accuracy(trees_df):
        results = extract_main_text(parsed_df, trees_df).collect()
        return sum(row.text == articles[row.page_id] for row in results) / len(results)

    assert compute_accuracy(trees_df) >= 0.99 > compute_accuracy(trees_df.limit(0))
