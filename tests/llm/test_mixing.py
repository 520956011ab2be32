"""Tests that the sampling exponent satisfies its constraints and that samples match the source weights."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.made_up import collect_sorted_rows, text, with_conflicting_columns
from turnout.llm import queries
from turnout.llm.mixing import MixConfig, mix_sources, solve_exponent
from turnout.sources.tables import create_local_dataframe, read_table

SCHEMA = "doc_id long, source string, text string"
SIZES = np.array([100.0, 1_000, 50_000])
SOURCES = np.array([3.0, 2, 1])


def weights(exponent: float) -> np.ndarray:
    tempered = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return tempered / tempered.sum()


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 600 + ["books"] * 120 + [None] * 30
    return create_local_dataframe(
        spark,
        [(n, source, text(n, 5 + n % 20)) for n, source in enumerate(sources)],
        SCHEMA,
    )


def test_exponent_meets_target_entropy():
    probs = weights(
        solve_exponent(
            SIZES, SOURCES, MixConfig(target_entropy=0.8 * np.log(6), max_epochs=np.inf)
        )
    )
    assert -(probs * np.log(probs)).sum() == pytest.approx(0.8 * np.log(6))


def test_default_target_closes_three_quarters_of_gap_to_max_entropy():
    exponents = (1, solve_exponent(SIZES, SOURCES, MixConfig(max_epochs=np.inf)))
    gap_before, gap_after = (
        np.log(6) + (probs * np.log(probs)).sum() for probs in map(weights, exponents)
    )
    assert gap_after == pytest.approx(gap_before / 4)


@pytest.mark.parametrize("target_entropy", [None, np.inf])
def test_max_epochs_overrides_target_entropy(target_entropy):
    probs = weights(
        solve_exponent(SIZES, SOURCES, MixConfig(target_entropy, max_epochs=3))
    )
    assert probs[0] * (SIZES @ SOURCES) / SIZES[0] == pytest.approx(3)


def test_exponent_is_one_when_target_already_met_and_infeasible_budget_raises():
    assert solve_exponent(SIZES, SOURCES, MixConfig(target_entropy=0.05)) == 1
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, SOURCES, MixConfig(max_epochs=2, budget_tokens=10**6))


def test_sampling_fills_quotas_epoch_by_epoch_regardless_of_partitioning(
    corpus, as_if_large
):
    config = MixConfig(
        target_entropy=0.95 * np.log(3),
        max_epochs=5,
        budget_tokens=8_000,
        block_tokens=100,
    )
    sampled_df = mix_sources(corpus, config)
    by_source = defaultdict(list)
    for row in sampled_df.orderBy("position").collect():
        by_source[row.source].append(row)

    assert sum(rows[0].source_weight for rows in by_source.values()) == pytest.approx(1)
    for rows in by_source.values():
        assert (
            abs(sum(row.n_tokens for row in rows) - rows[0].source_weight * 8_000) <= 13
        )
        assert [row.epoch for row in rows] == sorted(row.epoch for row in rows)
        assert (
            len({(row.doc_id, row.epoch) for row in rows})
            == len({row.position for row in rows})
            == len(rows)
        )
    assert len(by_source["web"]) < 600
    sample_counts = Counter(row.doc_id for row in by_source[None])
    assert (
        len(sample_counts) == 30
        and 1 < min(sample_counts.values()) >= max(sample_counts.values()) - 1
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in by_source[None] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert collect_sorted_rows(
        mix_sources(corpus.repartition(3), config)
    ) == collect_sorted_rows(sampled_df)


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, as_if_large):
    rows = [(n, "web", text(n, 5)) for n in range(600)] + [
        (None, "web", text(0, 5))
    ] * 300
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    config = MixConfig(budget_tokens=2_250, block_tokens=50)
    sampled_rows = collect_sorted_rows(mix_sources(docs, config), "position", "doc_id")

    assert len(sampled_rows) == 450
    assert all(
        30 <= sum(doc_id is None for _, doc_id in sampled_rows[i : i + 150]) <= 70
        for i in (0, 150, 300)
    )
    assert (
        collect_sorted_rows(
            mix_sources(docs.repartition(3), config), "position", "doc_id"
        )
        == sampled_rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a", "x y"),
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", None),
        (3, "a", "w " * 200_000),
        (4, "mute", ""),
    ]
    sampled_df = mix_sources(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    )

    expected = [(None, 2), (1, 1), (1, 1), (2, 0), (3, 200_000)]
    assert collect_sorted_rows(sampled_df, "doc_id", "n_tokens", "epoch", "block") == [
        (*row, 0, "extra") for row in expected
    ]


def test_handles_empty_input(spark):
    assert mix_sources(create_local_dataframe(spark, [], SCHEMA)).collect() == []


def test_job_meets_token_budget_and_samples_all_sources(spark, small_dir):
    sampled_df = queries.mixed_sources(
        spark, small_dir, MixConfig(target_entropy=np.inf, budget_tokens=200_000)
    )
    tokens_by_source = dict(sampled_df.groupBy("source").sum("n_tokens").collect())

    assert (
        len(tokens_by_source)
        == read_table(spark, small_dir, "documents").select("source").distinct().count()
    )
    assert sum(tokens_by_source.values()) == pytest.approx(200_000, rel=0.03)
