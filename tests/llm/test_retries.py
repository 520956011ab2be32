"""Test that results are unchanged when tasks fail mid-batch and are retried with a different row order."""

import pytest
from pyspark import TaskContext

from tests.llm.made_up import documents, collect_sorted_rows, text
from turnout.llm import bpe, exact_dedup, mixing, queries

OPERATORS = {
    "encode": lambda docs: bpe.encode(
        docs, queries.load_vocabulary(), block_bytes=2_000
    ),
    "exact copies": exact_dedup.mark_exact_copies,
    "mix": lambda docs: mixing.mix_sources(docs, mixing.MixConfig(block_tokens=100)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_returns_same_rows(spark, name):
    def fail_once_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise ConnectionError("lost for the test")
            yield batch[::-1]

    docs = documents(spark, (text(n % 40, 25) for n in range(60))).selectExpr(
        "*", "doc_id < 10 AS source"
    )
    flaky_docs = docs.coalesce(2).mapInArrow(fail_once_then_reverse, docs.schema)
    assert collect_sorted_rows(OPERATORS[name](flaky_docs)) == collect_sorted_rows(
        OPERATORS[name](docs)
    )
