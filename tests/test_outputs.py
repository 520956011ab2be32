"""Tests that output writes are atomic and idempotent."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr

from turnout.sources.folders import get_shared_folder
from turnout.sources.outputs import BatchTable, VersionedOutput, publish_by_destination
from turnout.sources.state import UpsertTable
from turnout.sources.tables import create_local_dataframe, materialize, staged


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_new_version_can_be_derived_from_current_version(spark, root):
    table = VersionedOutput(root)
    first_version_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert (ids(first_version_df), ids(table.read())) == ([0, 1], [10, 11])


def test_failed_write_leaves_no_partial_output(spark, root):
    table = VersionedOutput(root)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(0, 9, numPartitions=1).selectExpr(
                "if(id < 8, id, raise_error('disk full')) AS id"
            )
        )

    assert root.names() == ["version=1"]
    assert ids(table.read()) == [0, 1]


def test_reading_missing_output_raises(root):
    with pytest.raises(FileNotFoundError):
        VersionedOutput(root).read()


def test_append_skips_duplicate_and_empty_batches(spark, root):
    table = BatchTable(root)
    for batch_no, row_count in [(2, 1), (10, 2), (2, 5), (11, 0)]:
        table.append(batch_no, spark.range(row_count))

    assert table.numbers() == [2, 10]
    assert sorted(spark.read.parquet(root.path).collect()) == [(0, 2), (0, 10), (1, 10)]


def test_publish_by_destination_routes_rows_exactly_once(spark, root):
    tables = {name: BatchTable(root / name) for name in ("low", "high", "unused")}
    for _ in range(2):
        publish_by_destination(
            spark.range(5), expr("if(id < 2, 'low', 'high')"), tables, number=0
        )
    assert [ids(table.read()) for table in tables.values()] == [[0, 1], [2, 3, 4], []]


def test_upsert_keeps_highest_precedence_row_regardless_of_arrival_order(spark, root):
    table = UpsertTable(root, "id", precedence=-col("version"))

    def upsert(batch_no: int, rows) -> None:
        table.upsert(
            batch_no, create_local_dataframe(spark, rows, "id bigint, version int")
        )

    upsert(0, [(key, 5) for key in range(3_000)])
    for _ in range(2):
        upsert(1, [(0, 9), (0, 7), (1, 4), (-1, 1)])
    assert table.base.numbers() == [0], "a small batch should not rewrite the table"
    assert dict(table.read().filter("id < 3").collect()) == {-1: 1, 0: 9, 1: 5, 2: 5}

    upsert(2, [(key, 6) for key in range(3_000)])
    assert table.base.numbers() == [0, 2]
    assert dict(table.read().collect()) == dict.fromkeys(range(3_000), 6) | {
        -1: 1,
        0: 9,
    }


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    with staged(spark.range(3)) as staged_df:
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (staged_df, materialize(staged_df))
        ]

    assert all(file.is_relative_to(shared_dir) for file in files)
    assert [file.exists() for file in files] == [False, True]


def test_shared_folder_must_be_configured_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)

    session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(session).path == "hdfs:///shared/turnout"
