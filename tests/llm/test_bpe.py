"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import struct
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    text,
    with_conflicting_columns,
    create_docs_df,
)
from turnout.llm import queries
from turnout.llm.bpe import BLOCK_BYTES, Vocabulary, decode, encode
from turnout.sources.tables import create_local_dataframe, read_table


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(sample=strategies.text(" \n\t\x1c\x85\xa0aes'1é!") | strategies.text())
def test_pretokenization_and_merges_match_tiktoken(vocabulary, library, sample):
    ids = [
        id
        for word in regex.findall(vocabulary.pattern, sample)
        for id in vocabulary.encode_word(word.encode())
    ]
    assert ids == library.encode_ordinary(sample)


def test_job_digests_match_tiktoken_ids_and_input_text(spark, small_dir, library):
    expected = []
    for doc_id, doc_text in collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode_ordinary(doc_text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc_text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, small_dir)) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
def test_round_trips_edge_case_rows(spark, vocabulary, library, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>  we'll\n\n 12,5 ",
        "a" * 20_000,
        text(1, 300_000),
        text(2, 40),
    ]
    rows = [(None, "no id"), (-1, "same id"), (-1, "same id"), *enumerate(texts)]
    encoded_df = encode(
        with_conflicting_columns(create_docs_df(spark, rows)).coalesce(2),
        vocabulary,
        block_bytes,
    )
    decoded_df = decode(encoded_df.withColumn("original", encoded_df.ids), vocabulary)

    expected = [
        (id, len(ids := library.encode_ordinary(t or "")), ids, (t or "").encode())
        for id, t in rows
    ]
    assert (
        collect_sorted_rows(decoded_df, "doc_id", "n_tokens", "original", "decoded")
        == expected
    )


def test_round_trips_invalid_utf8(spark, vocabulary):
    # Synthetic text containing invalid UTF-8 bytes.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF20C3') AS text")
    assert decode(encode(docs, vocabulary), vocabulary).first().decoded == b"a\xff \xc3"


def test_decode_handles_null_empty_and_unknown_ids(spark, vocabulary):
    df = create_local_dataframe(
        spark,
        [(1, None), (2, []), (3, [64, 10**6]), (4, [64, 65])],
        "row int, ids array<int>",
    )
    assert collect_sorted_rows(decode(df, vocabulary)) == [
        (1, b""),
        (2, b""),
        (3, None),
        (4, b"ab"),
    ]


def test_round_trip_plan_has_single_hash_shuffle(spark, vocabulary, capsys):
    decode(encode(documents(spark, ["a b"]), vocabulary), vocabulary).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
    with pytest.raises(ValueError, match="each byte"):
        Vocabulary({b"a": 0})
