"""Tests for the generic operators: correctness on edge cases and partition balance under key skew."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from turnout.operators.bloom import BloomTable
from turnout.operators.bounded import collect_at_most, mark_best
from turnout.operators.chunking import compute_chunk_boundaries
from turnout.operators.dedupe import first_per_key, last_per_key
from turnout.operators.execution import cached, run_in_parallel
from turnout.operators.lookups import skew_aware_join, with_exists_flag
from turnout.operators.ranges import Cuts
from turnout.operators.running import with_row_numbers, with_running_aggregates
from turnout.sources.tables import create_local_dataframe


@pytest.fixture
def awkward_rows(spark) -> DataFrame:
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice([7, 7, None, rng.randrange(60)]),
            rng.choice([None, rng.randint(-5, 5)]),
        )
        for row_id in range(600)
    ]
    return create_local_dataframe(spark, rows, "id bigint, key int, value int")


@pytest.fixture
def lopsided_rows(spark, configure) -> DataFrame:
    """Return 300,000 rows, a third with key 0, and disable automatic broadcast joins and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    return spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def max_partition_fraction(df: DataFrame) -> float:
    """Return the largest partition's share of rows. Hashes all columns so Spark cannot prune the measured work."""
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max(xxhash64("*")))
        .collect()
    )
    return max(partition.rows for partition in partitions) / sum(
        partition.rows for partition in partitions
    )


def collect_as_set(df: DataFrame) -> set:
    rows = df.collect()
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_deduplication_keeps_whole_rows_and_treats_null_as_key(awkward_rows):
    sorted_rows = sorted(awkward_rows.collect(), key=lambda row: row.id)
    deduped_df = first_per_key(awkward_rows, ["key"], "id")

    assert collect_as_set(deduped_df) == set(
        {row.key: row for row in reversed(sorted_rows)}.values()
    )
    assert collect_as_set(last_per_key(awkward_rows, ["key"], "id")) == set(
        {row.key: row for row in sorted_rows}.values()
    )
    assert collect_as_set(first_per_key(deduped_df, ["key"], "id")) == collect_as_set(
        deduped_df
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, awkward_rows, as_if_large, how):
    lookup_df = create_local_dataframe(
        spark,
        [(key, str(key)) for key in (None, *range(1, 40, 2))],
        "key int, name string",
    )
    joined_df = skew_aware_join(
        awkward_rows, lookup_df, ["key"], spread_by="id", how=how
    )
    assert collect_as_set(joined_df) == collect_as_set(
        awkward_rows.join(lookup_df, "key", how)
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, lopsided_rows):
    lookup_df = spark.range(300_000).selectExpr("id AS key", "-id AS value")
    assert max_partition_fraction(lopsided_rows.join(lookup_df, "key")) > 0.33
    assert (
        max_partition_fraction(
            skew_aware_join(lopsided_rows, lookup_df, ["key"], spread_by="id")
        )
        < 0.1
    )


def test_exists_flag_for_small_batch_against_large_store_with_duplicates(
    spark, awkward_rows, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    store_df = spark.range(100_000).selectExpr("int(nullif(id % 30, 3)) AS key")
    flagged_rows = with_exists_flag(
        awkward_rows, store_df, "key", "is_stored", spread_by="id"
    ).collect()

    assert len(flagged_rows) == 600
    assert all(
        row.is_stored == (row.key in set(range(30)) - {3}) for row in flagged_rows
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_range_partitioned_running_aggregates_match_plain_window(
    awkward_rows, as_if_large, groups
):
    order_by = [col("value"), -col("id")]
    df = awkward_rows.withColumn("peak", col("value") * col("id"))
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windows = (preceding_window, Window.partitionBy(*groups))
    expected_df = df.select(
        "*",
        *(zeroifnull(F.sum("value").over(window)) for window in windows),
        *map(F.max("peak").over, windows),
    )
    assert collect_as_set(
        with_running_aggregates(df, groups, order_by, sums=["value"], maxima=["peak"])
    ) == collect_as_set(expected_df)


def test_row_numbering_spreads_skewed_group_across_partitions(lopsided_rows):
    numbered_df = with_row_numbers(lopsided_rows, ["key"], [col("id")])
    is_correct = "if(key = 0, row_no = id / 3 + 1 AND group_rows = 100000, row_no = 1 AND group_rows = 1)"

    assert numbered_df.filter(is_correct).count() == 300_000
    assert max_partition_fraction(numbered_df) < 0.25


def test_range_number_counts_boundaries_at_or_below_key(spark):
    boundaries = [(None, 0), ("a", -(2**63)), ("a", 2**63 - 2), ("é", 5)]
    keys = [
        (None, -1),
        (None, 0),
        ("", 9),
        ("a", 2**63 - 3),
        ("a", 2**63 - 2),
        ("z", 9),
        ("é", 5),
        ("🏥", None),
    ]
    schema = "text string, number bigint"
    cuts = Cuts.at(create_local_dataframe(spark, reversed(boundaries), schema))
    bucketed_df = cuts.locate(
        create_local_dataframe(spark, keys, schema),
        "range_no",
        col("text"),
        col("number"),
    )
    assert [row.range_no for row in bucketed_df.collect()] == [0, 1, 1, 2, 3, 3, 4, 4]


@pytest.mark.parametrize("chunk_rows", [1, 64, 150])
def test_chunk_boundaries_are_exact_for_dense_sparse_and_extreme_ids(spark, chunk_rows):
    ids = sorted({-(2**63), *range(-128, 500), *range(500, 9_000, 37), 2**63 - 1})
    chunks = (
        ids[start : start + chunk_rows] for start in range(0, len(ids), chunk_rows)
    )
    boundaries_df = compute_chunk_boundaries(
        create_local_dataframe(spark, zip(reversed(ids)), "id bigint"), "id", chunk_rows
    )
    assert collect_as_set(boundaries_df) == {
        (i, len(chunk), chunk[0], chunk[-1]) for i, chunk in enumerate(chunks, start=1)
    }


def test_bloom_table_has_no_false_negatives_and_is_compact(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id", "md5(string(id)) AS key", "id < 20000 AS is_stored"
    )
    bloom_table = BloomTable.build(keys_df.filter("is_stored"), "key")
    probed_df = bloom_table.probe(keys_df, "key", "maybe", spread_by="id")
    hit_rates = dict(
        probed_df.groupBy("is_stored").agg(avg(col("maybe").cast("int"))).collect()
    )

    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.005
    assert bloom_table.blocks.count() * len(bloom_table.blocks.columns) * 8 < 3 * 20_000


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_at_most(spark.range(3), 2, "numbers")


@pytest.mark.parametrize(
    ("scores", "best"), [([None, 0.7, 0.7, 0.1], [1]), ([None, None], [])]
)
def test_mark_best_selects_first_highest_non_null_score(spark, scores, best):
    flagged_df = mark_best(
        create_local_dataframe(spark, enumerate(scores), "no int, score double"),
        col("score"),
        col("no"),
    )
    assert [row.no for row in flagged_df.collect() if row.is_best] == best


def test_parallel_job_failure_propagates_and_releases_cache(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(5)) as df:
        run_in_parallel(spark, [df.count, lambda: 1 / 0])
    assert not df.is_cached
