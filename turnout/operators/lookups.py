"""Joins from a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from turnout.functions.numbers import hash_bucket, is_one_of
from turnout.operators.bounded import collect_at_most
from turnout.operators.sizes import fits_broadcast, get_parallelism
from turnout.sources.folders import create_temp_folder
from turnout.sources.tables import materialize, write_bucketed

# Approximate row count at which a key is considered hot. Only the most frequent hot keys are salted; each of
# the others holds less than 1 / MAX_HOT_KEYS of the rows and is joined as usual.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.005
SALTS_PER_TASK = 4


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``join_keys``, salting hot keys to avoid skew.

    A table under the session's broadcast threshold is left to Spark to broadcast. Otherwise rows with hot
    keys are salted by a hash of the ``spread_by`` column, and only those keys' rows in ``table`` are
    replicated for each salt. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

    Hot keys are detected by sampling, which affects partitioning but never the result.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``sample``.
    """
    hot_hashes = (
        []
        if fits_broadcast(table)
        else _find_hot_key_hashes(rows if sample is None else sample, join_keys)
    )
    if not hot_hashes:
        return rows.join(table, list(join_keys), how)

    num_salts = SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    rows, table = (
        df.withColumn("_key_hash", xxhash64(*join_keys)) for df in (rows, table)
    )
    is_hot = is_one_of("_key_hash", hot_hashes)
    salted = rows.withColumn(
        "_salt", when(is_hot, hash_bucket(spread_by, num_salts)).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop(
        "_salt", "_key_hash"
    )


@dataclass(frozen=True)
class KeyIndex:
    """Distinct key values, materialized once so that repeated ``with_exists_flag`` calls do not shuffle them."""

    keys: DataFrame

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "KeyIndex":
        keys = table.select(key)
        spark = table.sparkSession
        if fits_broadcast(keys):
            return cls(materialize(keys.distinct()))
        num_buckets = get_parallelism(spark)
        partitioned = keys.distinct().repartition(num_buckets, key)
        return cls(
            write_bucketed(
                partitioned, create_temp_folder(spark) / "keys", key, num_buckets
            )
        )


def with_exists_flag(
    rows: DataFrame,
    other: DataFrame | KeyIndex,
    key: str,
    flag_col: str,
    spread_by: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the boolean column ``flag_col``, true if the row's key exists in ``other``. Null keys never match.

    The few hot keys are looked up in advance, and their rows get synthetic join keys to avoid skew, so ``other``
    needs no salting and is shuffled at most once. See ``skew_aware_join`` for ``spread_by`` and ``sample``.
    """
    is_index = isinstance(other, KeyIndex)
    keys = other.keys if is_index else other.select(key)
    hot_hashes = []
    if not fits_broadcast(keys):
        if fits_broadcast(rows):
            # Semi-join against the small batch so that the large lookup table is scanned but not shuffled.
            keys = keys.join(rows.select(key), key, "left_semi")
        else:
            hot_hashes = _find_hot_key_hashes(rows if sample is None else sample, [key])

    join_key = col(key)
    is_present = isnotnull("_found")
    if hot_hashes:
        is_hot = is_one_of(f"xxhash64({key})", hot_hashes)
        hot_matches = collect_at_most(
            keys.filter(is_hot).distinct(), 2 * MAX_HOT_KEYS, "hot keys"
        )
        join_key = when(
            is_hot, F.hash(spread_by).cast("string").cast(rows.schema[key].dataType)
        ).otherwise(join_key)
        is_present = when(
            is_hot, col(key).isin([row[0] for row in hot_matches]).eqNullSafe(True)
        ).otherwise(is_present)
    lookup_keys = (keys if is_index else keys.distinct()).select(
        col(key).alias("_found")
    )
    return (
        rows.join(lookup_keys, join_key == col("_found"), "left")
        .withColumn(flag_col, is_present)
        .drop("_found")
    )


def _find_hot_key_hashes(rows: DataFrame, join_keys: Sequence[str]) -> list[int]:
    sample_counts = (
        rows.select(*join_keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*join_keys))
        .count()
    )
    hot_keys = sample_counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    return [row[0] for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)]
