"""DOM node features for main-text extraction: subtree text density, tag and class hints, depth, position and siblings.

The pages of a batch are processed as a single forest, one depth level at a time.
"""

from collections.abc import Sequence

import numpy as np

from turnout.llm.dom import HEADING_TAGS, Node

# Tags and class, id and role tokens that commonly indicate content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
CONTENT_TOKENS = frozenset(
    "article blog body content entry main post prose story text".split()
)
BOILERPLATE_TOKENS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner bottom breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright cta dialog disclaimer discussion disqus feedback foot"
    " footer gdpr legal links login masthead menu modal nav navbar navigation newsletter notice notification overlay"
    " pager pagination popular popup promo promoted rail recommended related replies reply respond responses"
    " search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar"
    " trending".split()
)
# Prefixes and suffixes that form compounds with boilerplate tokens, as in "topnav" and "cookiebar".
AFFIXES = "area bar block box container left list main page panel right section site slot sub top user wrap".split()
# Tokens that sites use for both boilerplate and main content.
AMBIGUOUS_TOKENS = frozenset({"paywall", "widget"})
HEADER_TOKENS = frozenset({"head", "header", "top"})
_BOILERPLATE_NAMES = BOILERPLATE_TOKENS.union(
    *(
        (token + affix, affix + token)
        for token in BOILERPLATE_TOKENS
        for affix in AFFIXES
    )
)
_TAG_KINDS = dict.fromkeys(HEADING_TAGS, 4) | {
    "p": 1,
    "blockquote": 2,
    "pre": 2,
    "h1": 3,
    "li": 5,
    "td": 6,
    "th": 6,
}


def is_boilerplate(node: Node) -> bool:
    return node.tag in BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
        node.tokens
    )


def is_header(node: Node) -> bool:
    return node.tag == "header" or not HEADER_TOKENS.isdisjoint(node.tokens)


class Forest:
    """The nodes of several pages flattened into one list, with each node's ``page``, ``parent``, ``root`` and ``depth``."""

    def __init__(self, pages: Sequence[list[Node]]):
        node_counts = [len(page) for page in pages]
        self.nodes = [node for page in pages for node in page]
        self.page = np.repeat(np.arange(len(pages)), node_counts)
        self.root = (np.cumsum(node_counts) - node_counts)[self.page]
        self.parent = self.root + [node.parent for node in self.nodes]
        depths = []
        for index, parent in enumerate(self.parent.tolist()):
            depths.append(0 if parent == index else depths[parent] + 1)
        self.depth = np.array(depths)
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"), np.bincount(self.depth).cumsum()
        )[1:-1]

    def upward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate bottom-up, combining each node's value with those of all its descendants."""
        values = values.astype(float)
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def downward(
        self, values: np.ndarray, combine: np.ufunc = np.maximum
    ) -> np.ndarray:
        """Propagate top-down, combining each node's value with those of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in ``mask``, falling back to the page root."""
        return self.downward(np.where(mask, np.arange(len(mask)), self.root))


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    (
        own_chars,
        link_chars,
        punctuation,
        tag_kind,
        content_tag,
        content_token,
        boilerplate,
        header,
        ambiguous,
    ) = np.array([_base_features(node) for node in forest.nodes], float).T
    parent = forest.parent
    root = forest.root
    is_text = own_chars > 0
    chars = forest.upward(own_chars)
    blocks = forest.upward(is_text)
    non_link_chars = chars - forest.upward(link_chars)
    link_density = 1 - _safe_ratio(non_link_chars, chars)
    page_share = _safe_ratio(non_link_chars, non_link_chars[root])
    titles = forest.upward(is_text & (tag_kind == _TAG_KINDS["h1"]))
    content_tag_count = forest.upward(content_tag)
    has_content_hint = (content_tag > 0) | (content_token > boilerplate)
    content_hint_count = forest.upward(has_content_hint)
    # A class like "sidebar-right" on a wrapper around the article does not mean its contents are boilerplate.
    is_wrapper = (boilerplate > 0) & (titles > 0) & (page_share > 0.3) & (blocks > 3)
    in_boilerplate = forest.downward((boilerplate > 0) & ~is_wrapper)
    clean_chars = forest.upward(np.where(in_boilerplate, 0, own_chars - link_chars))
    title_container = forest.nearest((titles > 0) & (blocks > titles) & (header == 0))

    # Node and subtree text density features.
    columns = [
        is_text,
        tag_kind,
        forest.depth,
        chars,
        blocks,
        link_density,
        page_share,
        titles,
        content_tag_count,
        content_hint_count,
    ]
    columns += [
        _safe_ratio(chars, forest.upward(~is_text)),
        _safe_ratio(chars, blocks),
        _safe_ratio(forest.upward(punctuation), chars),
    ]
    columns += [
        in_boilerplate,
        forest.downward(is_wrapper),
        _safe_ratio(clean_chars, non_link_chars),
        _safe_ratio(clean_chars, clean_chars[root]),
    ]
    # Page-level markup counts, and the node's position within the page and relative to the title.
    columns += [
        content_tag_count[root],
        content_hint_count[root],
        titles[root],
        _safe_ratio(_before(forest, own_chars), chars[root]),
    ]
    columns += [
        title_container != root,
        forest.depth - forest.depth[title_container],
        _before(forest, is_text * titles),
    ]
    # For each hint type, the distance to the nearest matching ancestor-or-self and its share of the page's text.
    for mask in (
        content_tag > 0,
        has_content_hint,
        boilerplate > 0,
        header > 0,
        ambiguous > 0,
    ):
        nearest = forest.nearest(mask)
        metrics = (forest.depth - forest.depth[nearest], page_share[nearest])
        columns += [np.where(nearest == root, -1, metric) for metric in metrics]
    for ancestor in (parent, parent[parent]):
        columns += [link_density[ancestor], page_share[ancestor], blocks[ancestor]]
    columns += _sibling_features(forest, tag_kind, chars, link_density)
    return np.stack(columns, axis=1, dtype=np.float32, casting="unsafe")


def _base_features(node: Node) -> tuple:
    return (
        len(node.text),
        node.link_chars,
        node.text.count(".") + node.text.count(","),
        _TAG_KINDS.get(node.tag, 0),
        node.tag in CONTENT_TAGS and not node.text,
        not CONTENT_TOKENS.isdisjoint(node.tokens),
        is_boilerplate(node),
        is_header(node),
        not AMBIGUOUS_TOKENS.isdisjoint(node.tokens),
    )


def _sibling_features(
    forest: Forest, tag_kind: np.ndarray, chars: np.ndarray, link_density: np.ndarray
) -> list:
    """Return each node's sibling count, share of its parent's text, and previous and next sibling features.

    A node with no siblings, such as the text of a paragraph, inherits its parent's sibling features.
    """
    sibling_group = np.where(forest.depth > 0, forest.parent, len(chars) + forest.page)
    sibling_count = np.bincount(sibling_group)[sibling_group]
    order = np.argsort(sibling_group, kind="stable")
    columns = [sibling_count, _safe_ratio(chars, chars[forest.parent])]
    for shift in (1, -1):
        neighbor = np.empty_like(order)
        neighbor[order] = np.roll(order, shift)
        has_neighbor = (sibling_group[neighbor] == sibling_group) & (sibling_count > 1)
        columns += [
            np.where(has_neighbor, values[neighbor], -1)
            for values in (tag_kind, chars, link_density)
        ]
    nearest_with_siblings = forest.nearest(sibling_count > 1)
    return [column[nearest_with_siblings] for column in columns]


def _before(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``values`` within each page."""
    prefix_sum = values.cumsum() - values
    return prefix_sum - prefix_sum[forest.root]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
