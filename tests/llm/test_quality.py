"""Test base text statistics against a pure-Python reference and evaluate learned rules on held-out rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    text,
    with_conflicting_columns,
    create_docs_df,
)
from turnout.llm import queries
from turnout.llm.decision_lists import DecisionList, learn_decision_list
from turnout.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from turnout.sources.tables import create_local_dataframe, read_table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    text = text or ""
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_dup_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:n]
        for n, line in enumerate(lines)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_job_counts_match_reference(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    results = queries.quality_verdicts(spark, small_dir)
    assert collect_sorted_rows(results, *BASE_COLUMNS) == [
        (doc_id, *compute_reference_counts(t))
        for doc_id, t in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert results.filter("base_failed AND kept").isEmpty()


def test_base_rule_handles_edge_cases_and_threshold_boundaries(spark):
    half_repeated = f"{text(1, 25)} {text(2, 50)} {text(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\n<#>",
        text(3, 49),
        text(3, 50),
        half_repeated,
        text(4, 200_000),
    ]
    texts.append(f"{text(1, 25)} {text(2, 49)} {text(1, 25)}")
    rows = [(None, "x"), (-1, "y"), (-1, "y"), *enumerate(texts)]
    results = apply_quality_rules(
        compute_text_statistics(with_conflicting_columns(create_docs_df(spark, rows))),
        DecisionList(),
    )

    assert collect_sorted_rows(results, *BASE_COLUMNS, "kept") == [
        (id, *compute_reference_counts(t), not compute_reference_counts(t)[-1])
        for id, t in rows
    ]


def test_sequential_covering_recovers_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(1)
    train_features, test_features = (
        {name: rng.random(3_000) for name in "abcd"} for _ in range(2)
    )

    def compute_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_decision_list(
        train_features, compute_labels(train_features) ^ (rng.random(3_000) < 0.03)
    )
    test_df = spark.createDataFrame(
        pa.table(test_features | {"truth": compute_labels(test_features)})
    )

    assert sorted(
        sorted({condition.feature for condition in rule.tests})
        for rule in rules.rules[:2]
    ) == [["a", "b"], ["c"]]
    assert test_df.filter(rules.first_match().isNotNull() != test_df.truth).count() < 60


def test_rules_generalize_to_held_out_documents(spark, small_dir):
    labels = read_table(spark, small_dir, "labels")
    statistics = compute_text_statistics(read_table(spark, small_dir, "documents"))
    rules = learn_quality_rules(statistics, labels.filter("doc_id % 2 = 0"))
    held_out = (
        apply_quality_rules(statistics, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out, "quality", "kept"))

    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]


def test_learns_no_rules_from_empty_input_or_single_label(spark):
    labels = create_local_dataframe(
        spark, [(0, 0), (1, None), (None, 1)], "doc_id long, quality int"
    )
    for texts in ([], [text(1, 60), text(2, 60)]):
        assert (
            learn_quality_rules(
                compute_text_statistics(documents(spark, texts)), labels
            )
            == DecisionList()
        )
