"""Parse an HTML page into a tree of block elements with visible text blocks as leaves."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Cap the nesting depth, as browsers do. Text in deeper elements is still kept.
MAX_DEPTH = 256

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes like "has-sidebar", "tag-social" and "comments-open" describe a state or topic, not the element's role.
_MODIFIER = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*[-_](?:allowed|closed|enabled|open)"
)
# Python raises when parsing integers with thousands of digits. Such values are not valid code points anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a text block if ``text`` is set. ``tokens`` holds the words in its class, id and role."""

    parent: int
    tag: str
    tokens: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before children. Accepts any input.

    Character references are decoded and whitespace is collapsed. A line break ends a text block. Scripts,
    styles, form controls and hidden elements are skipped.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("&#65533", html))
    builder.close()
    builder.end_text()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unseen: bool
    linked: bool
    inline_tokens: frozenset[str]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, "body")]
        self.open = [_OpenElement("body", 0, False, False, frozenset())]
        self.pieces: list[tuple[str, _OpenElement]] = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("br", "hr") and not self.open[-1].unseen:
            self.end_text()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag(tag)
        elif tag in BLOCK_TAGS:
            self._end_implied(tag)
        parent = self.open[-1]
        tokens, is_hidden = (
            _parse_attributes(dict(attributes)) if attributes else (frozenset(), False)
        )
        is_skipped = parent.unseen or is_hidden or tag in IGNORED_TAGS
        if tag in BLOCK_TAGS and not parent.unseen:
            self.end_text()
        if len(self.open) >= MAX_DEPTH and (parent.unseen or tag not in IGNORED_TAGS):
            return
        if tag in BLOCK_TAGS and not is_skipped:
            self.open.append(
                _OpenElement(tag, len(self.nodes), False, parent.linked, frozenset())
            )
            self.nodes.append(Node(parent.node, tag, tokens | parent.inline_tokens))
        else:
            self.open.append(
                _OpenElement(
                    tag,
                    parent.node,
                    is_skipped,
                    parent.linked or tag == "a",
                    tokens | parent.inline_tokens,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags do not cross block boundaries."""
        is_inline = tag not in BLOCK_TAGS and tag not in IGNORED_TAGS
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break
            if is_inline and self.open[depth].tag in BLOCK_TAGS:
                break
        if tag in BLOCK_TAGS and not self.open[-1].unseen:
            self.end_text()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append((data, self.open[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Older versions of ``HTMLParser`` raise on it."""
        return self.parse_bogus_comment(start)

    def end_text(self) -> None:
        """Flush buffered text as a text block, which inherits the tokens of inline elements that fully enclose it."""
        fragments, self.pieces = self.pieces, []
        non_blank = [
            (data, element)
            for data, element in fragments
            if data and not data.isspace()
        ]
        if non_blank:
            text = " ".join("".join(data for data, _ in fragments).split())
            parent = non_blank[0][1].node
            tokens = frozenset.intersection(
                *(element.inline_tokens for _, element in non_blank)
            )
            link_chars = min(
                sum(len(data) for data, element in non_blank if element.linked),
                len(text),
            )
            self.nodes.append(
                Node(parent, self.nodes[parent].tag, tokens, text, link_chars)
            )

    def _end_implied(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            open_tag = self.open[depth].tag
            if open_tag == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                del self.open[depth:]
            elif open_tag in BLOCK_TAGS or open_tag in IGNORED_TAGS:
                break


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[frozenset[str], bool]:
    """Return an element's attribute tokens and whether it is hidden."""
    raw_names = " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
    names = " ".join(
        name for name in raw_names.split() if not _MODIFIER.fullmatch(name)
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return frozenset(map(str.lower, _TOKEN.findall(names))), is_hidden
