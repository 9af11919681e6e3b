"""Parse HTML, including malformed markup, into a tree of nodes and their text blocks.

A node is identified by its path of tags and class/id/role names from the site root, so the same
template element has the same key on every page. Its ``mark`` is the boilerplate classification
inferred from the markup. Parsing only drops content that is never rendered as readable text.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# HTML elements grouped by category.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre".split()
)
# These elements are often named after their content, e.g. id="side-effects".
TITLED_TAGS = HEADING_TAGS | {"article", "section"}
# Elements and ARIA roles that explicitly declare non-article content.
BOILERPLATE_TAGS_AND_ROLES = set(
    "aside banner complementary contentinfo dialog footer menu nav navigation".split()
)
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
TEXT_NODE_TAG = "#text"

# Words in a class or id that indicate boilerplate. AMBIGUOUS_WORDS count only when the name
# consists entirely of boilerplate, ambiguous and qualifier words.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments "
    "consent cookie cookies footer gdpr masthead modal nav navbar navigation newsletter pagination "
    "popup promo sidebar sponsor sponsored subscribe toolbar topbar".split()
)
AMBIGUOUS_WORDS = set(
    "alert aside banner copyright dialog foot header menu notice related replies reply share side "
    "social".split()
)
QUALIFIER_WORDS = set(
    "area article articles bar block bottom box buttons container entry icons inner item left "
    "legal links list main mobile page post posts primary privacy reader readers right section "
    "site stories thread top user widget wrap wrapper".split()
)
COMMENT_WORDS = {"comment", "comments", "replies", "reply"}

# Boilerplate marks. A HEADER may contain the headline. SUGGESTED boilerplate may be a wrapper
# around the article; DECLARED boilerplate, which includes user comments, rarely is.
UNMARKED, HEADER, SUGGESTED, DECLARED = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Node(NamedTuple):
    """A node in a page tree. Parents precede their children, and the root's ``parent`` is -1.

    ``plain`` is true if the node is not a ``div`` and has no class. ``layout`` is a hash of its
    children's distinct labels. Paragraphs with the same label and container share one node.
    """

    key: int
    parent: int
    tag: str
    mark: int
    plain: bool
    layout: int = 0
    chars: int = 0
    link_chars: int = 0


class Page(NamedTuple):
    """A page's nodes, plus each block's node index (``places``) and text in document order."""

    nodes: list[Node]
    places: list[int]
    texts: list[str]


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state its text inherits from its ancestors."""

    tag: str
    place: int
    block_tag: str
    link: bool = False
    unseen: bool = False


def hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str, host: str = "", use_markup: bool = True) -> Page:
    """Parse HTML in a single, non-recursive pass.

    If ``use_markup`` is false, no node is marked or identified as an article or as main content.
    """
    nodes = [Node(hash_text(host), -1, "", UNMARKED, False)]
    node_lookup, layouts, chars, link_chars = {}, [{}], Counter(), Counter()
    node_indices, texts, text_buffer = [], [], []
    stack = [_OpenElement("", 0, "")]
    open_tags, sibling_counts = Counter(), Counter()
    text_element, block_link_chars = stack[0], 0

    def get_or_create_child(parent: int, label: str, *node_fields) -> int:
        if (node_idx := node_lookup.setdefault((parent, label), len(nodes))) == len(
            nodes
        ):
            nodes.append(
                Node(hash_text(label, nodes[parent].key), parent, *node_fields)
            )
            layouts.append({})
        return node_idx

    def flush_block() -> None:
        nonlocal block_link_chars
        if text := " ".join("".join(text_buffer).split()):
            node_idx = text_element.place
            # Text directly inside a container becomes a leaf alongside its other children.
            if text_element.block_tag not in PARAGRAPH_TAGS:
                node_idx = get_or_create_child(
                    node_idx, TEXT_NODE_TAG, TEXT_NODE_TAG, UNMARKED, True
                )
            node_indices.append(node_idx)
            texts.append(text)
            chars[node_idx] += len(text)
            link_chars[node_idx] += min(block_link_chars, len(text))
        text_buffer.clear()
        block_link_chars = 0

    def close_element(tag: str) -> None:
        while True:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            if text_buffer and closed.place != stack[-1].place:
                flush_block()
            if closed.tag == tag:
                return

    parts = [None] * 4 + _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    for is_end_tag, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag and tag.lower()
        if tag in VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            if text_buffer and tag in ("br", "hr"):
                text_buffer.append(" ")
        elif is_end_tag:
            if open_tags[tag]:
                close_element(tag)
        elif tag:
            label, is_hidden, *node_fields = _classify_element(
                tag, attributes, use_markup
            )
            if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
                to_close = IMPLIED_END_TAGS.get(tag, ())
                while (
                    (last := stack[-1].block_tag) == "p"
                    or last in HEADING_TAGS
                    or last in to_close
                ):
                    close_element(last)
            _, node_idx, block_tag, in_link, in_hidden = stack[-1]
            layouts[node_idx][label] = None
            if not (tag in INLINE_TAGS or is_hidden or in_hidden):
                if text_buffer:
                    flush_block()
                # Disambiguate sibling containers with the same label by position.
                if tag not in PARAGRAPH_TAGS and tag != "tr":
                    sibling_counts[node_idx, label] += 1
                    label = f"{label} {sibling_counts[node_idx, label]}"
                node_idx, block_tag = (
                    get_or_create_child(node_idx, label, *node_fields),
                    tag,
                )
                # Treat a nested article as a user comment on the outer one.
                if nodes[node_idx].tag == "article" and open_tags["article"]:
                    nodes[node_idx] = nodes[node_idx]._replace(mark=DECLARED)
            stack.append(
                _OpenElement(
                    tag,
                    node_idx,
                    block_tag,
                    in_link or tag == "a",
                    is_hidden or in_hidden,
                )
            )
            open_tags[tag] += 1
        if text and not stack[-1].unseen:
            text_element = stack[-1]
            text_buffer.append(_decode_references(text) if "&" in text else text)
            if text_element.link:
                block_link_chars += len(text_buffer[-1].strip())
    flush_block()
    nodes_with_stats = [
        Node(
            *node[:5],
            hash_text(" ".join(layout)),
            chars[node_idx],
            link_chars[node_idx],
        )
        for node_idx, (node, layout) in enumerate(zip(nodes, layouts))
    ]
    return Page(nodes_with_stats, node_indices, texts)


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, use_markup: bool
) -> tuple[str, bool, str, int, bool]:
    """Return an element's label, whether it is hidden, and its node's tag, mark and plain flag."""
    if tag in ("html", "body"):
        return tag, False, tag, UNMARKED, False
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(hyphenated)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    # Strip digits from names: they identify individual pages, not parts of the template.
    joined_names = re.sub(
        r"\d+", "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    names = sorted(set(joined_names.split()))
    role = attrs.get("role")

    if not use_markup:
        is_semantic = tag in BOILERPLATE_TAGS_AND_ROLES or tag in (
            "article",
            "form",
            "header",
            "main",
        )
        node_tag = "div" if is_semantic else tag
        mark = UNMARKED
    elif "main" in (tag, role):
        node_tag, mark = "main", UNMARKED
    elif tag in BOILERPLATE_TAGS_AND_ROLES or role in BOILERPLATE_TAGS_AND_ROLES:
        node_tag, mark = tag, DECLARED
    else:
        tag_mark = {"header": HEADER, "form": SUGGESTED}.get(tag, UNMARKED)
        node_tag = tag
        mark = max([tag_mark, *(_classify_name(name, tag) for name in names)])
    is_plain = node_tag != "div" and not attrs.get("class")
    return (
        ".".join([tag, *names]),
        is_hidden or tag in NON_TEXT_TAGS,
        node_tag,
        mark,
        is_plain,
    )


def _classify_name(name: str, tag: str) -> int:
    if name.startswith(("category-", "has-", "no-", "tag-", "with-")):
        return UNMARKED
    words = set(re.findall("[a-z]+", name))
    keywords = {
        word for word in words if word in BOILERPLATE_WORDS or word in AMBIGUOUS_WORDS
    }
    if not keywords or words - keywords - QUALIFIER_WORDS:
        return (
            SUGGESTED
            if words & BOILERPLATE_WORDS and tag not in TITLED_TAGS
            else UNMARKED
        )
    if keywords & COMMENT_WORDS:
        return DECLARED
    return HEADER if keywords == {"header"} else SUGGESTED


def _decode_references(text: str) -> str:
    # Truncate numeric references: eight or more digits is never a valid code point, and Python
    # raises an error when parsing very long integers.
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)
