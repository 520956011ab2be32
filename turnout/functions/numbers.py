"""Small arithmetic helpers that behave the same with and without ANSI mode."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a count column over the rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def exact(column: str) -> Column:
    """Cast an integer column to decimal so that sums of products neither overflow nor lose precision."""
    return col(column).cast("decimal(19,0)")


def hash_bucket(column: Column | str, num_buckets: int) -> Column:
    """Hash the value to a deterministic bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def row_index_in_partition() -> Column:
    """Return the 0-based row index within the partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % (1 << 33)


def is_one_of(column: str, values: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the JVM call that ``isin`` makes for each value."""
    return expr(
        f"{column} IN ({', '.join(f'{value}L' for value in sorted(set(values)))})"
    )


def position_in(names: Sequence[str], column: str) -> Column:
    """Return the value's 1-based position in ``names``, or ``len(names) + 1`` if it is not listed."""
    position = array_position(lit(list(names)), col(column))
    return when(position > 0, position).otherwise(len(names) + 1)
