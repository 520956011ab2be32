"""Exact running aggregates over groups of any size.

A window function sends each group to one task. Here the rows are first range-partitioned into slices of similar
size, and the window runs per slice. Only groups that span a boundary need aggregates carried over from other
slices, which takes at most two rows per boundary regardless of input size. The rows are shuffled once.

The input is scanned several times, so pass a DataFrame that is materialized or cheap to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from turnout.functions.numbers import is_one_of
from turnout.operators.ranges import Cuts
from turnout.operators.sizes import get_parallelism

# Slices are hash-partitioned, so the load is balanced only if there are many more slices than tasks.
SLICES_PER_TASK = 32
MIN_SLICE_ROWS = 25_000

Aggregates = Mapping[str, Callable[[str], Column]]

_FRAME_ENDS = {"before": -1, "total": Window.unboundedFollowing}


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total`` for each column named in ``sums`` and ``maxima``.

    The first covers the group's preceding rows, the second all its rows. Over an empty frame, a sum is 0 and a
    maximum is null. ``order_by`` is ascending (negate a number for descending) and should be unique within a group.
    """
    aggregates = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    group_key = struct(*group_cols) if group_cols else lit(0)
    keyed = rows.withColumns({"_group": group_key, "_group_hash": xxhash64(group_key)})
    sort_cols = [F.col("_group_hash"), *order_by]
    keys = keyed.select(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols)))
    boundaries = Cuts.sampled(
        keys, SLICES_PER_TASK * get_parallelism(rows.sparkSession), MIN_SLICE_ROWS
    )
    sliced = boundaries.locate(keyed, "_slice", *sort_cols)

    # The hash comes first because Spark sorts much faster when the leading sort key is numeric.
    partition_cols = ["_group_hash", "_slice", "_group"]
    scopes = ["_local"]
    partials = sliced.select(
        "*",
        *_window_aggregates(
            Window.partitionBy(*partition_cols).orderBy(*order_by), aggregates, "_local"
        ),
    )
    if boundaries:
        boundary_groups = sliced.filter(
            is_one_of("_group_hash", boundaries.leading_values)
        )
        slice_totals = boundary_groups.groupBy(*partition_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
        )
        carryover = slice_totals.select(
            *partition_cols,
            *_window_aggregates(
                Window.partitionBy("_group").orderBy("_slice"), aggregates, "_carried"
            ),
        )
        # Safe to broadcast: at most two rows per boundary, and at most MAX_CUTS boundaries.
        partials = partials.join(broadcast(carryover), partition_cols, "left")
        scopes = ["_carried", "_local"]

    def merge_partials(name: str, frame_name: str) -> Column:
        values = [f"{scope}_{name}_{frame_name}" for scope in scopes]
        if frame_name == "total":
            # A carried-over total already includes the row's own slice.
            values = [coalesce(*values)]
        merged = (
            greatest(lit(None), *values)
            if name in maxima
            else sum(map(zeroifnull, values))
        )
        return merged.alias(f"{name}_{frame_name}")

    return partials.select(
        *rows.columns,
        *(
            merge_partials(name, frame_name)
            for name in aggregates
            for frame_name in _FRAME_ENDS
        ),
    )


def with_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_rows``, the size of the group."""
    counted = with_running_aggregates(
        rows.withColumn("_one", lit(1)), group_cols, order_by, sums=["_one"]
    )
    return counted.select(
        *rows.columns,
        (F.col("_one_before") + 1).alias("row_no"),
        F.col("_one_total").alias("group_rows"),
    )


def _window_aggregates(
    window: WindowSpec, aggregates: Aggregates, scope: str
) -> list[Column]:
    frames = {
        frame_name: window.rowsBetween(Window.unboundedPreceding, end)
        for frame_name, end in _FRAME_ENDS.items()
    }
    return [
        agg_func(name).over(frame).alias(f"{scope}_{name}_{frame_name}")
        for name, agg_func in aggregates.items()
        for frame_name, frame in frames.items()
    ]
