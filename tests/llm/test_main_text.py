"""Tests for HTML parsing, label decoding and main text extraction on unseen pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.llm.made_up import (
    generate_words,
    collect_sorted_rows,
    text,
    with_conflicting_columns,
)
from turnout.llm.boosting import fit_boosted_trees
from turnout.llm.dom import parse_page
from turnout.llm.dom_features import Forest, extract_node_features
from turnout.llm.main_text import decode, extract_main_text, fit_extractor
from turnout.llm.page_layouts import compose_page
from turnout.sources.tables import create_local_dataframe, read_table

PAGES_SCHEMA = "page_id long, url string, html string"
TITLE, *PARAGRAPHS = BLOCKS = [text(1, 6), f"{text(2, 70)}.", "Yes.", f"{text(3, 45)}."]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
MENU = "<ul>" + "<li><a href='/'>Home page" * 5 + "</ul>"
COMMENT_TEXT = f"{text(4, 25)}."
HTML_FRAGMENTS = [
    *"<p> </p> <div </div> > <a> </a> <td> <li> <script> <!-- <![ <? & class= ' <br/>".split(),
    "&#" + "9" * 5_000,
]
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<aside><p>{COMMENT_TEXT}</aside></article>
        <section id=comments><h2>Replies</h2><article><p>{COMMENT_TEXT * 9}</article></section>
        </main><footer><p>{COMMENT_TEXT}</footer>""",
    "named": f"""<div class="cookie-bar">{COMMENT_TEXT}</div><div id=page class=with-sidebar><div id=topNav>{MENU}</div>
        <div class=entry><h1>{TITLE}</h1><div class="ad-slot">{COMMENT_TEXT}</div>{BODY}
        <form><label>Mail</label><input></form></div>
        <div id=sidebar><h3>About</h3><p>{COMMENT_TEXT}</p>{MENU}</div></div><div class=copyright>{COMMENT_TEXT}</div>""",
    "unnamed": f"""<div class=x1>{MENU}</div><div class=x2><div class=x3><h1>{TITLE}</h1>{BODY}</div>
        <div class=x4><h3>More</h3>{MENU}</div></div><div class=x5>&copy; 2024 Example</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}</table><div class=footer>{COMMENT_TEXT}</div>",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
    "states and topics": f"""<nav>{MENU}</nav><main class=with-sidebar>
        <div class="post tag-social comments-open"><h2>{TITLE}</h2>{BODY}</div><aside>{COMMENT_TEXT}</aside></main>""",
    "paywall": f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><div class='article-body paywall'>{BODY}</div></article>",
    "page builder": f"""<nav>{MENU}</nav><main><div class=builder-widget><h1>{TITLE}</h1></div>
        <div class=builder-widget>{BODY}</div></main><div class=widget><p>{COMMENT_TEXT}</div>""",
    "joined names": f"""<div id=topnav>{MENU}</div><div id=content><h1>{TITLE}</h1><div class=adbox>{COMMENT_TEXT}</div>
        {BODY}</div><div id=usercomments><p>{COMMENT_TEXT * 3}</div><div id=cookiebar>{COMMENT_TEXT}</div>""",
    "row of links": f"""<nav>{MENU}</nav><div id=content><h1>{TITLE}</h1>{BODY}
        <div><a href=a>Share</a> <a href=b>Print</a> <a href=c>Mail</a></div></div><footer>{COMMENT_TEXT}</footer>""",
}


@pytest.fixture(scope="module")
def extractor(spark, tiny_dir):
    return fit_extractor(read_table(spark, tiny_dir, "pages"))


def extract(spark, extractor, htmls) -> list[str]:
    pages_df = create_local_dataframe(
        spark, [(n, None, page) for n, page in enumerate(htmls)], PAGES_SCHEMA
    )
    return [
        content
        for _, content in collect_sorted_rows(
            extract_main_text(pages_df, extractor), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;&lt;p&gt; <p>d<br>e",
            ["a bc &lt; é <p>", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            ["a"],
        ),
        ("<div>a<p>b</p>c</div></b></div>d < e", ["a", "b", "c", "d < e"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><select><option>d</select>",
            ["b"],
        ),
        (
            "<![odd]><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 5_000 + "deep<script>x</script><p>er", ["deep", "er"]),
    ],
    ids=["references", "unseen", "stray tags", "hidden", "implied ends", "deep"],
)
def test_parses_text_blocks(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.sampled_from(HTML_FRAGMENTS) | strategies.text(max_size=3),
        max_size=30,
    ).map("".join)
)
def test_arbitrary_markup_yields_finite_features_and_normalized_whitespace(page):
    forest = Forest([parse_page(page), parse_page("")])
    assert np.isfinite(extract_node_features(forest)).all()
    assert all(node.text == " ".join(node.text.split()) for node in forest.nodes)


@pytest.mark.parametrize("seed", range(5))
def test_decode_finds_optimal_parent_consistent_mask(seed):
    forest = Forest([parse_page("<div><p>a</p><div><p>b</p>c</div></div><p>d")])
    log_odds = np.random.default_rng(seed).normal(0.3, 2, len(forest.nodes))
    masks = map(np.array, product([False, True], repeat=len(log_odds)))
    best = max(
        (mask for mask in masks if (mask <= mask[forest.parent]).all()),
        key=lambda mask: log_odds[mask].sum(),
    )
    assert decode(forest, log_odds).tolist() == best.tolist()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((4_000, 3)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    model = fit_boosted_trees(features[:3_000], labels[:3_000])
    assert ((model.log_odds(features[3_000:]) > 0) == labels[3_000:]).mean() > 0.97


def test_extracts_main_text_from_handwritten_layouts(spark, extractor):
    assert dict(
        zip(LAYOUTS, extract(spark, extractor, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, "\n".join(BLOCKS))


def test_extracts_all_text_from_single_block_page(spark, extractor):
    assert extract(spark, extractor, ["<p>Hello there.</p>", "no markup"]) == [
        "Hello there.",
        "no markup",
    ]


def test_extracts_articles_from_larger_dataset(spark, small_dir, extractor):
    htmls = [row.html for row in read_table(spark, small_dir, "pages").collect()]

    def parse_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    assert extract(spark, extractor, htmls) == list(map(parse_article_text, htmls))


def test_precision_and_recall_on_unseen_random_layouts(spark, extractor):
    htmls, expected = zip(
        *(compose_page(generate_words(seed, 500), seed) for seed in range(300))
    )
    actual = [set(blocks.splitlines()) for blocks in extract(spark, extractor, htmls)]
    true_positives = sum(len(a & b) for a, b in zip(actual, expected))
    assert true_positives > 0.98 * max(sum(map(len, actual)), sum(map(len, expected)))


def test_handles_edge_case_rows(spark, extractor):
    paragraphs = [text(n, 60) for n in range(3_000)]
    article = "<article><p>" + "<p>".join(paragraphs) + " 🏥</article>"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", f"<nav>{MENU}</nav>"),
        (3, "u", article),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_local_dataframe(spark, rows, PAGES_SCHEMA)),
        extractor,
    )

    full_text = "\n".join(paragraphs) + " 🏥"
    expected = [
        *((page_id, "", 0) for page_id in (None, 1, 1, 2)),
        (3, full_text, len(full_text)),
    ]
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == expected


def test_handles_empty_input(spark):
    pages_df = create_local_dataframe(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages_df, fit_extractor(pages_df, composed_pages=20)
        ).collect()
        == []
    )
