"""Generate synthetic HTML training pages with labeled main content by placing a page's words in a random layout.

Main content and boilerplate are sampled from the same words, so a model has to learn from the structure. A layout
uses semantic tags, descriptive class names, or neither.
"""

from collections.abc import Sequence
from html import escape
from random import Random

# Common CSS class names for each page component.
_CLASS_NAMES = {
    "header": ("header", "site-header", "masthead", "top", "topbar"),
    "menu": ("nav", "menu", "main-menu", "navbar", "breadcrumbs", "links"),
    "sidebar": (
        "sidebar",
        "side",
        "widget-area",
        "right-rail",
        "related-posts",
        "popular",
    ),
    "footer": ("footer", "site-footer", "foot", "bottom", "legal"),
    "advert": ("ad", "ads", "advert", "banner", "sponsored-content", "promo"),
    "notice": ("cookie-notice", "consent", "alert", "notice", "modal", "share"),
    "form": ("newsletter", "search", "signup", "login", "comment-form"),
    "comments": (
        "comments",
        "comment-list",
        "discussion",
        "responses",
        "post-comments",
    ),
    "comment": ("comment", "reply", "comment-body", "item", "text"),
    "article": (
        "content",
        "post",
        "article-body",
        "entry-content",
        "story",
        "main",
        "text",
        "mainContent",
    ),
    "frame": ("paywall", "story-body paywall", "widget", "text-widget"),
    "wrapper": (
        "page",
        "wrapper",
        "container",
        "row",
        "content",
        "main",
        "layout sidebar-right",
    ),
}
# Sampling weight of each layout style, keyed by (semantic tag probability, descriptive class name probability).
_STYLE_WEIGHTS = {
    (1, 1): 3,
    (1, 0.5): 2,
    (0.5, 1): 2,
    (0, 1): 3,
    (0, 0.6): 1,
    (0, 0): 2,
}


def compose_page(words: Sequence[str], seed: int) -> tuple[str, set[str]]:
    """Generate a page from ``words`` and return its HTML and its main content text blocks."""
    composer = _PageComposer(words or ["word", "another,", "more."], Random(seed))
    return composer.page(), composer.main_text


class _PageComposer:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words = words
        self.random = rng
        self.main_text = set()
        self.serial = 0
        [(self.semantic, self.named)] = rng.choices(
            list(_STYLE_WEIGHTS), _STYLE_WEIGHTS.values()
        )
        [self.paragraph_tag] = rng.choices(["p", "div", "br"], [8, 1, 1])

    def page(self) -> str:
        if self.chance(0.04):
            return "".join(self.paragraph() for _ in self.times(1, 2))
        if self.chance(0.04):
            return self.article(bare=self.chance(0.7))
        top = self.some(
            {self.notice: 0.2, self.header: 0.6, self.menu: 0.7, self.advert: 0.35}
        )
        middle = self.some(
            {self.article: 0.96, self.comments: 0.35, self.form: 0.1, self.advert: 0.15}
        )
        for sidebar in self.some({self.sidebar: 0.5, self.menu: 0.1}):
            middle.insert(self.random.choice([0, len(middle)]), sidebar)
        bottom = self.some(
            {self.advert: 0.15, self.menu: 0.15, self.footer: 0.85, self.notice: 0.15}
        )
        if self.chance(0.08):
            return self.grid(top, middle, bottom)
        parts = [
            *top,
            (
                self.part("wrapper", "main", *middle)
                if self.chance(0.5)
                else "".join(middle)
            ),
            *bottom,
        ]
        if self.chance(0.03):
            return self.plain("form", *parts)
        return (
            self.part("wrapper", "div", *parts) if self.chance(0.3) else "".join(parts)
        )

    def grid(self, top: list[str], middle: list[str], bottom: list[str]) -> str:
        """Render a table-based page layout whose first and last rows are often plain text."""
        top, bottom = (
            [self.text(1, 15)] if self.chance(0.6) else row for row in (top, bottom)
        )
        rows = (
            self.plain("tr", *(self.plain("td", cell) for cell in row))
            for row in (top, middle, bottom)
        )
        return self.plain("table", *rows)

    def article(self, bare: bool = False) -> str:
        weights = {
            self.paragraph: 20,
            self.subheading: 2,
            self.listing: 1.5,
            self.quotation: 1,
            self.table: 0.5,
        }
        length = self.random.choice([1, 1, 2, 3, 4, 6, 8, 12, 20, 40])
        blocks = [
            fn()
            for fn in (
                self.paragraph,
                *self.random.choices(list(weights), weights.values(), k=length - 1),
            )
        ]
        if self.named == 1:
            for boilerplate in self.some(
                {
                    self.advert: 0.3,
                    self.sidebar: 0.15,
                    self.notice: 0.15,
                    self.form: 0.1,
                }
            ):
                blocks.insert(self.random.randint(0, len(blocks)), boilerplate)
        if self.chance(0.2):
            split_idx = self.random.randint(0, len(blocks))
            tag = self.random.choice(["section", "div"])
            blocks = [
                self.plain(tag, *blocks[:split_idx]),
                self.plain(tag, *blocks[split_idx:]),
            ]
        elif self.chance(0.25):
            blocks = [self.part("article", "div", *blocks)]
        elif self.chance(0.2):
            blocks = [self.part("frame", "div", *blocks)]
        if self.chance(0.85):
            title = self.plain(
                self.random.choice(["h1"] * 5 + ["h2"]), self.kept(1, 14)
            )
            title = self.part("frame", "div", title) if self.chance(0.06) else title
            blocks.insert(
                0,
                (
                    self.plain("header", title)
                    if self.semantic and self.chance(0.2)
                    else title
                ),
            )
        if self.chance(0.12):
            blocks.append(self.plain("div", self.links(1, 3)))
        if self.named == 1:
            blocks += self.some({self.menu: 0.1, self.footer: 0.1, self.comments: 0.15})
        if bare or self.chance(0.06):
            return "".join(blocks)
        return self.part(
            "article", self.random.choice(["article", "article", "main"]), *blocks
        )

    def paragraph(self) -> str:
        text = self.kept(
            *self.random.choice([(1, 8), (8, 40), (20, 90), (40, 150), (60, 400)])
        )
        return (
            f"{text}<br><br>"
            if self.paragraph_tag == "br"
            else self.plain(self.paragraph_tag, text)
        )

    def subheading(self) -> str:
        return self.plain(self.random.choice(["h2", "h3"]), self.kept(1, 9))

    def listing(self) -> str:
        return self.plain(
            "ul", *(self.plain("li", self.kept(1, 30)) for _ in self.times(1, 6))
        )

    def quotation(self) -> str:
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<blockquote>{}</blockquote>",
            "<pre>{}</pre>",
        ]
        return self.random.choice(templates).format(self.kept(4, 70))

    def table(self) -> str:
        rows = (
            self.plain("tr", *(self.plain("td", self.kept(1, 6)) for _ in range(3)))
            for _ in self.times(1, 4)
        )
        return self.plain("table", *rows)

    def header(self) -> str:
        content = self.link(1, 5) if self.chance(0.5) else self.text(1, 5)
        title = self.plain(self.random.choice(["h1", "h2", "div", "p"]), content)
        return self.part(
            "header",
            "header",
            title,
            *self.some({self.remark: 0.4, self.menu: 0.5, self.form: 0.2}),
        )

    def menu(self) -> str:
        return self.part("menu", "nav", self.links(1, 3))

    def sidebar(self) -> str:
        items = self.some(
            {lambda: self.links(2, 10): 0.6, self.teasers: 0.25, self.remark: 0.4}
        ) or [self.text(4, 60)]
        return self.part("sidebar", "aside", *self.some({self.caption: 0.5}), *items)

    def teasers(self) -> str:
        tag = "article" if self.semantic else "div"
        return "".join(
            self.plain(tag, self.plain("h3", self.link(3, 9)), self.remark())
            for _ in self.times(1, 3)
        )

    def footer(self) -> str:
        lines = self.some({lambda: self.links(1, 3): 0.4, self.remark: 0.4})
        return self.part("footer", "footer", *lines or [self.text(3, 30)])

    def advert(self) -> str:
        return self.part(
            "advert",
            "div",
            self.random.choice([self.text(2, 30), self.link(2, 15), self.remark()]),
        )

    def notice(self) -> str:
        message = self.text(5, 40) if self.chance(0.5) else self.remark()
        return self.part(
            "notice", "div", message, self.link(1, 3) if self.chance(0.5) else ""
        )

    def form(self) -> str:
        label = self.plain("label", self.text(1, 6))
        return self.part(
            "form", "form", *self.some({self.caption: 0.3, self.remark: 0.5}), label
        )

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        has_author = self.chance(0.75)

        def render() -> str:
            author = (
                self.plain("div", self.random.choice([self.link, self.text])(1, 4))
                * has_author
            )
            return self.part(
                "comment",
                tag,
                author,
                self.plain("p", self.text(3, self.random.choice([25, 60, 150]))),
            )

        return self.part(
            "comments",
            "section",
            *self.some({self.caption: 0.6}),
            *(render() for _ in self.times(1, 7)),
        )

    def caption(self) -> str:
        return self.plain(self.random.choice(["h2", "h3"]), self.text(1, 4))

    def remark(self) -> str:
        return self.plain("p", self.text(3, self.random.choice([15, 40, 90])))

    def links(self, min_words: int, max_words: int) -> str:
        links = [self.link(min_words, max_words) for _ in self.times(2, 8)]
        if self.chance(0.4):
            return self.random.choice([" | ", " "]).join(links)
        return self.plain("ul", *(self.plain("li", link) for link in links))

    def link(self, min_words: int, max_words: int) -> str:
        return self.plain("a", self.text(min_words, max_words))

    def kept(self, min_words: int, max_words: int) -> str:
        """Generate a text block, occasionally containing a link, and record it as main content."""
        words = self.draw(min_words, max_words)
        self.main_text.add(" ".join(words))
        fragments = list(map(escape, words))
        if len(fragments) > 6 and self.chance(0.25):
            start = self.random.randrange(len(fragments) - 3)
            fragments[start : start + 3] = [
                self.plain("a", " ".join(fragments[start : start + 3]))
            ]
        return " ".join(fragments)

    def text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self.draw(min_words, max_words)))

    def draw(self, min_words: int, max_words: int) -> list[str]:
        """Sample consecutive words, prefixed with a serial number to make each block unique."""
        self.serial += 1
        start = self.random.randrange(len(self.words))
        return [
            str(self.serial),
            *(
                self.words[(start + n) % len(self.words)]
                for n in self.times(min_words - 1, max_words - 1)
            ),
        ]

    def part(self, kind: str, semantic_tag: str, *children: str) -> str:
        tag = semantic_tag if self.chance(self.semantic) else "div"
        omit_class = tag in (
            "article",
            "aside",
            "footer",
            "form",
            "header",
            "main",
            "nav",
        ) and self.chance(0.6)
        class_name = (
            self.random.choice(_CLASS_NAMES[kind])
            if self.chance(self.named) and not omit_class
            else ""
        )
        return f'<{tag} class="{class_name}">{"".join(children)}</{tag}>'

    @staticmethod
    def plain(tag: str, *children: str) -> str:
        return f"<{tag}>{''.join(children)}</{tag}>"

    def some(self, probabilities: dict) -> list[str]:
        return [
            render()
            for render, probability in probabilities.items()
            if self.chance(probability)
        ]

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
