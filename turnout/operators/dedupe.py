"""Deduplicate rows by key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key, treating null as a regular key.

    This is an aggregation, so each task reduces its own rows before the shuffle and hot keys cause
    no skew. ``extra_aggs`` adds named aggregates over all rows of each key.
    """
    return _deduplicate_by_key(df, keys, min_by, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by`` value."""
    return _deduplicate_by_key(df, keys, max_by, order_by, extra_aggs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Column | str,
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    values = expr(
        f"struct({', '.join(f'`{name}`' for name in df.columns if name not in keys)})"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    deduped = df.groupBy(*keys).agg(
        agg_func(values, order_by).alias("_row"), *agg_exprs
    )
    return deduped.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns),
        *extra_aggs,
    )
