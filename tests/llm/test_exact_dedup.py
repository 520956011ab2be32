"""Tests for exact text deduplication using radix partitioning."""

from collections import defaultdict
from random import Random

from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
    create_docs_df,
)
from turnout.llm import queries
from turnout.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.exact_copies(spark, small_dir).toArrow(),
        run_sql(queries.EXACT_COPIES_SQL, small_dir),
    )


def test_distinguishes_texts_differing_in_length_or_any_byte(spark, as_if_large):
    rng = Random(1)
    texts = [
        "".join(rng.choices("aé\0", [8, 1, 1], k=rng.randint(0, 22)))
        for _ in range(400)
    ]
    texts += ["a" * 18] * 200 + EDGE_CASE_TEXTS * 2
    assert collect_sorted_rows(
        mark_exact_copies(documents(spark, texts), first_digit_bytes=2), *COLUMNS
    ) == brute_force_dedup(texts)


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    texts = ["x" * 2_500_000 + suffix for suffix in ("a", "b", "a", "")]
    assert collect_sorted_rows(
        mark_exact_copies(documents(spark, texts)), *COLUMNS
    ) == brute_force_dedup(texts)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_docs_df(
            spark, [(1, "b"), (1, "b"), (2, "a"), (2, "b"), (None, "b"), (3, None)]
        )
    )

    assert collect_sorted_rows(mark_exact_copies(docs), *COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (None, "b", "extra"),
        (2, "b", "extra"),
        (3, None, "extra"),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(mark_exact_copies(documents(spark, [])), *COLUMNS) == []
