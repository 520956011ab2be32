"""Feature distributions over all rows, including duplicates and superseded versions.

Each job first aggregates to value counts, then derives its statistics from them using exact integer sums.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from turnout.functions.numbers import exact
from turnout.models.training_set import count_patterns
from turnout.operators.running import with_running_aggregates
from turnout.schema import FEATURES
from turnout.sources.tables import create_local_dataframe, materialize, read_table


def value_counts(df: DataFrame, group_col: str) -> DataFrame:
    """Return the total (``count``) and non-null (``known``) row counts per group, ``feature`` and ``value``."""
    counts = (
        df.unpivot(group_col, list(FEATURES), "feature", "value")
        .groupBy(group_col, "feature", "value")
        .count()
    )
    return materialize(
        counts.withColumn("known", when(isnull("value"), 0).otherwise(col("count")))
    )


def compute_feature_stats(history: DataFrame) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and exact lower median per feature and label."""
    ranked = with_running_aggregates(
        value_counts(history, "label"),
        ["feature", "label"],
        [col("value")],
        sums=["known"],
    )
    in_upper_half = 2 * (col("known_before") + col("known")) >= col("known_total")
    non_null_count = F.sum("known")
    return ranked.groupBy("feature", "label").agg(
        non_null_count.alias("value_count"),
        (F.sum("count") - non_null_count).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        try_divide(
            _weighted_sum("known", "value").cast("double"), non_null_count
        ).alias("mean_value"),
        sqrt(
            try_divide(
                _scaled_comoment("known", "value", "value"),
                non_null_count * (non_null_count - 1.0),
            )
        ).alias("std_value"),
        F.min(when(in_upper_half, col("value"))).alias("median_value"),
    )


def compute_correlations(history: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and label, using rows where both are non-null."""
    columns = (*FEATURES, "label")
    pairs = list(combinations(columns, 2))
    pair_indices_sql = ", ".join(
        f"({pair_no}, {columns.index(a)}, {columns.index(b)})"
        for pair_no, (a, b) in enumerate(pairs)
    )
    joint_counts = (
        count_patterns(history)
        .select("row_count", array(*columns).alias("values"))
        .selectExpr("*", f"inline(array({pair_indices_sql})) AS (pair_no, a_at, b_at)")
        .selectExpr("row_count", "pair_no", "values[a_at] AS a", "values[b_at] AS b")
        .filter(isnotnull("a") & isnotnull("b"))
        .groupBy("pair_no", "a", "b")
        .agg(F.sum("row_count").alias("rows"))
    )
    denominator = sqrt(
        _scaled_comoment("rows", "a", "a") * _scaled_comoment("rows", "b", "b")
    )
    correlations = joint_counts.groupBy("pair_no").agg(
        F.sum("rows").alias("pair_count"),
        try_divide(_scaled_comoment("rows", "a", "b"), denominator).alias(
            "correlation"
        ),
    )
    pair_names = create_local_dataframe(
        history.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        "pair_no int, column_a string, column_b string",
    )
    return (
        pair_names.join(correlations, "pair_no", "left")
        .drop("pair_no")
        .fillna(0, "pair_count")
    )


def compute_drift(history: DataFrame) -> DataFrame:
    """Compute each feature's total variation distance between each batch and all prior batches combined.

    The first batch is omitted. Both distributions sum to 1, so half the sum of their absolute differences equals
    the sum of the positive differences (batch minus prior). Only values present in the batch are therefore needed.
    """

    def sum_prior_batches(value_col: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("batch_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(value_col).over(window)

    counts = value_counts(history, "batch_no")
    totals = counts.groupBy("batch_no", "feature").agg(
        F.sum("count").alias("rows"),
        F.sum("known").alias("known"),
        _weighted_sum("known", "value").alias("sum"),
    )
    batch_stats = totals.select(
        "batch_no",
        "feature",
        "rows",
        sum_prior_batches("rows", "feature").alias("earlier_rows"),
        try_divide(col("sum").cast("double"), "known").alias("batch_mean"),
        try_divide(
            sum_prior_batches("sum", "feature").cast("double"),
            sum_prior_batches("known", "feature"),
        ).alias("earlier_mean"),
    )
    frequencies = counts.withColumn(
        "earlier_count",
        coalesce(sum_prior_batches("count", "feature", "value"), lit(0)),
    )
    share_diff = col("count") / col("rows") - col("earlier_count") / col("earlier_rows")
    return (
        frequencies.join(
            batch_stats.filter(isnotnull("earlier_rows")), ["batch_no", "feature"]
        )
        .groupBy("batch_no", "feature", "batch_mean", "earlier_mean")
        .agg(least(F.sum(greatest(share_diff, lit(0.0))), lit(1.0)).alias("distance"))
    )


def _weighted_sum(weight_col: str, value_col: str) -> Column:
    return F.sum(exact(weight_col) * col(value_col))


def _scaled_comoment(weight_col: str, x: str, y: str) -> Column:
    """Return the weighted co-moment of x and y, scaled by the total weight: n * sum(w * (x - mean_x) * (y - mean_y))."""
    sum_xy = F.sum(exact(weight_col) * col(x) * col(y))
    return (
        F.sum(weight_col) * sum_xy
        - _weighted_sum(weight_col, x) * _weighted_sum(weight_col, y)
    ).cast("double")


def feature_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the features in ``cleaned_history`` separately for attended appointments and no-shows."""
    return compute_feature_stats(read_table(spark, data_dir, "cleaned_history"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations in ``cleaned_history`` to identify redundant and predictive features."""
    return compute_correlations(read_table(spark, data_dir, "cleaned_history"))


def feature_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per batch in ``cleaned_history`` to help decide when to retrain."""
    return compute_drift(read_table(spark, data_dir, "cleaned_history"))
