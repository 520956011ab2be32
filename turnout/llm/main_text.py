"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts each node's log-odds of containing main text. Decoding then selects the most likely set of nodes,
keeping a node only if its parent is kept, so that dropping a sidebar also drops every paragraph inside it.

No manual labels are needed. Training data is derived from a sample of pages in two ways: pages with a single article
element are weakly labeled from their markup, and each page's words fill synthetic layouts whose main text is known.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, length, lit, sequence, xxhash64

from turnout.llm.boosting import BoostedTrees, fit_boosted_trees
from turnout.llm.corpus import bytes_or_empty, sample_by_hash, map_rows
from turnout.llm.dom import parse_page
from turnout.llm.dom_features import Forest, is_boilerplate, extract_node_features
from turnout.llm.page_layouts import compose_page
from turnout.llm.storage import workspace

SAMPLE_PAGES = 200
COMPOSED_PAGES = 1_000
# Caps the training set size: pages with more nodes are not used as examples.
MAX_EXAMPLE_NODES = 500

_PAGES_PER_BATCH = 256
_MAX_FILLER_CHARS = 40


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = COMPOSED_PAGES,
) -> BoostedTrees:
    """Fit on at most ``sample_pages`` pages, sampled by id hash, and about ``composed_pages`` synthetic pages.

    If the input is empty, the synthetic pages are filled with placeholder words.
    """
    spark = pages.sparkSession
    hashed_pages = pages.select(
        bytes_or_empty("html").alias("html"), xxhash64("page_id").alias("lot")
    )
    with workspace(spark) as materialize:
        sample = materialize(
            sample_by_hash(hashed_pages, "lot", sample_pages).union(
                spark.sql("SELECT X'', 0L")
            )
        )
        variant_index = explode(
            sequence(lit(0), lit(ceil(composed_pages / sample.count())))
        )
        page_variants = sample.withColumn("turn", variant_index).repartition(
            spark.sparkContext.defaultParallelism
        )
        examples = map_rows(
            page_variants,
            _generate_training_rows,
            "lot long, turn int, features binary, labels binary",
        ).toArrow()
    examples = examples.sort_by([("lot", "ascending"), ("turn", "ascending")])
    labels = np.frombuffer(b"".join(examples["labels"].to_pylist()), bool)
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    return fit_boosted_trees(features.reshape(len(labels), -1), labels)


def extract_main_text(pages: DataFrame, extractor: BoostedTrees) -> DataFrame:
    """Replace ``html`` with ``text`` (the main text blocks in document order, one per line) and ``n_chars``.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, so null and duplicate ids do not matter. No shuffle is required.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        offsets = range(0, len(htmls), _PAGES_PER_BATCH)
        texts = (
            _extract_text_batch(
                htmls.slice(offset, _PAGES_PER_BATCH).to_pylist(), extractor
            )
            for offset in offsets
        )
        return pa.chunked_array(list(texts), pa.string()).combine_chunks()

    extracted = pages.withColumn(
        "text", arrow_udf(extract, "string")(bytes_or_empty("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("long")).drop("html")


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, subject to every selected node's parent being selected."""
    subtree_scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    return forest.downward(subtree_scores > 0, np.logical_and)


def _extract_text_batch(htmls: list[bytes], extractor: BoostedTrees) -> pa.Array:
    forest = Forest(
        [parse_page(html.decode("utf-8-sig", errors="replace")) for html in htmls]
    )
    blocks = [[] for _ in htmls]
    selected_indices = np.flatnonzero(
        decode(forest, extractor.log_odds(extract_node_features(forest)))
    )
    for index, page in zip(
        selected_indices.tolist(), forest.page[selected_indices].tolist()
    ):
        if text := forest.nodes[index].text:
            blocks[page].append(text)
    return pa.array(["\n".join(texts) for texts in blocks], pa.string())


def _generate_training_rows(html: bytes, lot: int, turn: int) -> Iterator[tuple]:
    """Yield node features and labels for the original page if ``turn`` is 0, else for a synthetic page using its words."""
    forest = Forest([parse_page(html.decode(errors="replace"))])
    if turn == 0:
        is_main = _find_article_blocks(forest)
    else:
        words = [
            word[:_MAX_FILLER_CHARS]
            for node in forest.nodes
            for word in node.text.split()
        ]
        synthetic_html, main_text = compose_page(words, lot + turn)
        forest = Forest([parse_page(synthetic_html)])
        is_main = np.array([node.text in main_text for node in forest.nodes])
    if is_main is not None and len(is_main) <= MAX_EXAMPLE_NODES:
        yield lot, turn, extract_node_features(forest).tobytes(), (
            forest.upward(is_main) > 0
        ).tobytes()


def _find_article_blocks(forest: Forest) -> np.ndarray | None:
    """Return a mask of the non-boilerplate text blocks in the page's ``<article>``.

    Return None unless there is exactly one article and these blocks contain most of the page's text.
    """
    article_mask = np.array(
        [node.tag == "article" and not node.text for node in forest.nodes]
    )
    boilerplate_mask = np.array([is_boilerplate(node) for node in forest.nodes])
    chars = np.array([len(node.text) for node in forest.nodes])
    is_main = (
        forest.downward(article_mask) & ~forest.downward(boilerplate_mask) & (chars > 0)
    )
    return (
        is_main
        if article_mask.sum() == 1 and 2 * chars[is_main].sum() > chars.sum()
        else None
    )
