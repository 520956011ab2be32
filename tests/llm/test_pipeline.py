"""Test the pipeline stages in sequence on synthetic documents. The insult is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import collect_sorted_rows, text, with_conflicting_columns
from turnout.llm.storage import keep
from turnout.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, rows: list[tuple]) -> str:
    docs = create_local_dataframe(
        spark, [(id, t, None, source, None) for id, t, source in rows], DOCUMENTS_SCHEMA
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_local_dataframe(
        spark, [], "doc_id long, quality int, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture
def planted_dir(spark, tmp_path) -> str:
    long_text = text(0, 4_000)
    filter_cases = [
        (1, long_text, "web"),
        (2, long_text, "web"),
        (3, f"{long_text} more", "web"),
        (4, "you 1d10t", "web"),
    ]
    edge_cases = [
        (5, None, None),
        (6, text(6, 300), "books"),
        (6, text(6, 300), "books"),
        (None, text(7, 300), "books"),
    ]
    return write_tables(
        spark,
        tmp_path,
        [
            *filter_cases,
            *edge_cases,
            *((n, text(n, 200), "web") for n in range(10, 60)),
        ],
    )


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{planted_dir}/documents.parquet")
    )
    input_dtypes = docs.dtypes
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = keep(stage(spark, docs, planted_dir))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [{4}, {1, 6}, {3}]
    assert id_counts[4][6] == id_counts[4][None] == 4 and len(id_counts[4]) < len(
        id_counts[3]
    )
    assert id_counts[5] == id_counts[4]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted_dir)
    ) == collect_sorted_rows(docs, "doc_id", "n_tokens", "ids")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
