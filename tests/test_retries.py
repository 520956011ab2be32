"""Tests that retrying partially completed tasks, as happens after executor loss, does not change results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from turnout.plans.ingest.runs import Ingest
from turnout.schema import SOURCE_COLUMNS
from turnout.sources.chunks import read_chunks, write_chunks
from turnout.sources.tables import read_table


@pytest.fixture
def export(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, "appointments")


@pytest.fixture
def shaky_export(export) -> DataFrame:
    """Return an export whose tasks fail halfway through their first batch, then emit each batch reversed on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise ConnectionError("lost for the test")
            yield batch[::-1]

    return export.repartition(2, "line_id").mapInArrow(
        fail_first_attempt, export.schema
    )


def test_ingest_appends_same_rows_after_task_retry(export, shaky_export, root):
    baseline_rows, retried_rows = (
        Ingest(root / name, itemize=False)
        .run(df)
        .drop("entry_id")
        .orderBy("line_id")
        .collect()
        for name, df in [("steady", export), ("retried", shaky_export)]
    )
    assert retried_rows == baseline_rows


def test_chunks_preserve_rows_and_order_after_task_retry(export, shaky_export, root):
    write_chunks(shaky_export, root, chunk_rows=200)
    actual, expected = (
        df.orderBy("line_id").select(*SOURCE_COLUMNS).collect()
        for df in (read_chunks(root), export)
    )
    assert actual == expected
