"""Operators for results whose size does not depend on the number of input rows."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, lit, struct, when

# Exports and batches are numbered by run, so their count grows with time, not with data volume.
MAX_RUNS = 100_000


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising if there are more than ``limit`` instead of truncating or running out of memory."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def collect_run_numbers(df: DataFrame, run_col: str) -> list[int]:
    """Return the distinct run numbers in ``run_col``, in ascending order."""
    return sorted(
        row[0]
        for row in collect_at_most(df.select(run_col).distinct(), MAX_RUNS, "runs")
    )


def with_global_aggregates(summary: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row of a small summary table, such as one with a row per model."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = summary.agg(
        collect_list(struct(*summary.columns)).alias("_rows"), *agg_exprs
    )
    return aggregated.select(inline("_rows"), *aggregates)


def mark_best(summary: DataFrame, score: Column, tiebreaker: Column) -> DataFrame:
    """Add ``is_best``, true only for the highest non-null score, breaking ties by the lowest ``tiebreaker``."""
    sort_key = when(
        score.isNotNull(),
        struct((-score).alias("score"), tiebreaker.alias("tie_order")),
    )
    is_best = coalesce(sort_key == col("_first"), lit(False))
    return (
        with_global_aggregates(summary, _first=F.min(sort_key))
        .withColumn("is_best", is_best)
        .drop("_first")
    )
