"""Exact ROC and precision-recall curves and the areas under them.

Rows are counted per distinct score, and the counts are accumulated in descending score order. Tied scores therefore
form a single curve point, and no step is sensitive to skew from a large group or a frequent score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from turnout.operators.running import with_running_aggregates
from turnout.sources.tables import materialize


def labelled(predictions: DataFrame, score_from: str = "raw_prediction") -> DataFrame:
    """Filter to predictions with a known label, and add the positive-class ``score`` and a ``row_count`` of 1."""
    labelled_df = predictions.filter(col("label").isin(0, 1))
    return labelled_df.withColumns(
        {"score": col(score_from)[1], "row_count": lit(1).cast("bigint")}
    )


def label_counts() -> list[Column]:
    """Return aggregate expressions for ``positives`` and ``negatives``, from ``label`` and ``row_count``."""
    return [
        expr("sum(row_count * label) AS positives"),
        expr("sum(row_count * (1 - label)) AS negatives"),
    ]


def compute_curve_points(
    scored: DataFrame, group_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct score, from rows with ``score``, ``label`` and ``row_count``.

    ``positives`` and ``negatives`` count the rows at that score. Their ``_before`` variants count the rows with higher
    scores, and their ``_total`` variants count the whole group. ``extra_aggs`` are additional per-score aggregates.
    """
    counts = materialize(
        scored.groupBy(*group_columns, "score").agg(*label_counts(), *extra_aggs)
    )
    return with_running_aggregates(
        counts, group_columns, [-col("score")], sums=["positives", "negatives"]
    )


def true_positives() -> Column:
    return col("positives_before") + col("positives")


def false_positives() -> Column:
    return col("negatives_before") + col("negatives")


def precision() -> Column:
    return true_positives() / (true_positives() + false_positives())


def auc_roc() -> Column:
    """Aggregate curve points into AUC-ROC: the fraction of correctly ranked (missed, attended) pairs.

    Ties count as half, so this equals the trapezoidal area under the ROC curve. It is null unless both labels occur.
    """
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(
        F.sum(col("negatives") * _midrank("positives")), pair_count
    ).alias("auc_roc")


def auc_pr() -> Column:
    """Aggregate curve points into the trapezoidal area under the precision-recall curve.

    The curve starts at recall 0 with the precision of its first point. The area is null unless both labels occur.
    """
    previous_precision = try_divide(
        "positives_before", col("positives_before") + col("negatives_before")
    )
    area = F.sum(
        col("positives") * (precision() + coalesce(previous_precision, precision())) / 2
    )
    return when(F.sum("negatives") > 0, try_divide(area, F.sum("positives"))).alias(
        "auc_pr"
    )


def auc_standard_error() -> Column:
    """Aggregate curve points into the standard error of AUC-ROC (DeLong, DeLong and Clarke-Pearson, 1988).

    The result is null unless each label has at least two rows.
    """

    def variance_of_mean(count_column: str, other_count_column: str) -> Column:
        placement = try_divide(
            _midrank(other_count_column), f"{other_count_column}_total"
        )
        row_count = F.sum(count_column)
        mean = try_divide(F.sum(col(count_column) * placement), row_count)
        mean_square = try_divide(
            F.sum(col(count_column) * placement * placement), row_count
        )
        return try_divide(greatest(mean_square - mean * mean, lit(0.0)), row_count - 1)

    variance = variance_of_mean("positives", "negatives") + variance_of_mean(
        "negatives", "positives"
    )
    return when(
        least(F.sum("positives"), F.sum("negatives")) >= 2, sqrt(variance)
    ).alias("standard_error")


def compute_auc_by_group(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute ``auc_roc`` per group from rows with ``score``, ``label`` and ``row_count``."""
    return (
        compute_curve_points(scored, group_columns)
        .groupBy(*group_columns)
        .agg(auc_roc())
    )


def _midrank(count_column: str) -> Column:
    """Return the number of a class's rows with a higher score, plus half of those with the same score."""
    return col(f"{count_column}_before") + col(count_column) / 2
