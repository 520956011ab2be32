"""Model performance across thresholds. Only predictions with label 0 or 1 are evaluated, including duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
)

from turnout.metrics.ranking import (
    auc_pr,
    auc_roc,
    compute_curve_points,
    false_positives,
    label_counts,
    labelled,
    precision,
    true_positives,
)
from turnout.operators.dedupe import last_per_key
from turnout.operators.ranges import Cuts
from turnout.operators.running import with_running_aggregates
from turnout.sources.tables import materialize, read_table

SCORE_BINS = 1_000


def compute_curves(predictions: DataFrame) -> DataFrame:
    """Return one ROC and precision-recall point per model and distinct score, numbered by descending score."""
    counts = (
        labelled(predictions)
        .groupBy("model_name", "score")
        .agg(*label_counts(), lit(1).alias("points"))
    )
    points = with_running_aggregates(
        materialize(counts),
        ["model_name"],
        [-col("score")],
        sums=["positives", "negatives", "points"],
    )
    return points.select(
        "model_name",
        (col("points_before") + 1).alias("point_no"),
        col("score").alias("threshold"),
        true_positives().alias("tp"),
        false_positives().alias("fp"),
        try_divide(true_positives(), "positives_total").alias("recall"),
        try_divide(false_positives(), "negatives_total").alias("false_positive_rate"),
        precision().alias("point_precision"),
    )


def compute_binned_auc(predictions: DataFrame, num_bins: int = SCORE_BINS) -> DataFrame:
    """Approximate AUC-ROC and AUC-PR per model from score bins, in two scans that shuffle only aggregates.

    Both areas increase only where recall does, so the bin edges are quantiles of the positive (no-show)
    scores. Each edge gets its own bin, which keeps large ties exact. At most about 1 / num_bins of the positives
    fall between two edges, so the AUC-ROC error is at most half of that, regardless of class imbalance.
    """
    scored = labelled(predictions)
    quantile_levels = expr(
        f"array({', '.join(f'{level / num_bins}D' for level in range(num_bins + 1))})"
    )
    quantiles = percentile_approx("score", quantile_levels, 10 * num_bins).alias(
        "edges"
    )
    edges = scored.filter(col("label") == 1).groupBy("model_name").agg(quantiles)
    boundaries = Cuts.at(
        edges.select("model_name", explode(array_distinct("edges")).alias("score"))
    )

    binned = boundaries.locate(scored, "edge_no", col("model_name"), col("score"))
    at_edge = get(boundaries.keys, col("edge_no") - 1).eqNullSafe(
        struct("model_name", "score")
    )
    counts = (
        binned.withColumn("at_edge", at_edge)
        .groupBy("model_name", "edge_no", "at_edge")
        .agg(*label_counts())
    )

    descending_window = Window.partitionBy("model_name").orderBy(
        desc("edge_no"), "at_edge"
    )
    points = counts.withColumns(
        {
            f"{count_col}_before": F.sum(count_col).over(descending_window)
            - col(count_col)
            for count_col in ("positives", "negatives")
        }
    )
    return points.groupBy("model_name").agg(
        F.sum(col("positives") + col("negatives")).alias("row_count"),
        F.sum("positives").alias("positives"),
        auc_roc(),
        auc_pr(),
    )


def find_best_thresholds(predictions: DataFrame) -> DataFrame:
    """Find the probability threshold that maximises no-show F1 per model, choosing the highest on ties."""
    tp, fp = true_positives(), false_positives()
    fn = col("positives_total") - tp
    candidates = compute_curve_points(
        labelled(predictions, score_from="probability"), ["model_name"]
    ).select(
        "model_name",
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        (2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )
    return last_per_key(candidates, ["model_name"], struct("f1", "threshold"))


def compute_decile_gains(predictions: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift per model and decile, ordering by descending score and then ``entry_id``."""
    prediction_counts = materialize(
        labelled(predictions)
        .groupBy("model_name", "score", "entry_id", "label")
        .count()
    )
    ranked = with_running_aggregates(
        prediction_counts,
        ["model_name"],
        [-col("score"), col("entry_id")],
        sums=["count"],
    )

    def get_decile(row_offset: str) -> Column:
        return expr(f"int(1 + 10 * ({row_offset}) div count_total)")

    def get_end_offset(decile: str) -> Column:
        return expr(f"(({decile}) * count_total + 9) div 10")

    # Duplicates of a row have consecutive ranks and may span several deciles.
    decile_range = sequence(
        get_decile("count_before"), get_decile("count_before + count - 1")
    )
    start = greatest("count_before", get_end_offset("decile - 1"))
    end = least(col("count_before") + col("count"), get_end_offset("decile"))
    by_decile = ranked.withColumn("decile", explode(decile_range)).groupBy(
        "model_name", "decile"
    )
    deciles = by_decile.agg(
        F.sum(end - start).alias("row_count"),
        F.sum((end - start) * col("label")).alias("positives"),
        F.min("score").alias("min_score"),
    )

    model_window = Window.partitionBy("model_name")
    total_positives = F.sum("positives").over(model_window)
    base_rate = total_positives / F.sum("row_count").over(model_window)
    return deciles.withColumns(
        {
            "captured_share": try_divide(
                F.sum("positives").over(model_window.orderBy("decile")), total_positives
            ),
            "lift": try_divide(col("positives") / col("row_count"), base_rate),
        }
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the ROC and precision-recall curves of the models in ``predictions``."""
    return compute_curves(read_table(spark, data_dir, "predictions"))


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC-ROC and AUC-PR for ``predictions`` without sorting the scores."""
    return compute_binned_auc(read_table(spark, data_dir, "predictions"))


def best_f1_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the F1-optimal threshold for each model in ``predictions``, as an alternative to the default 0.5."""
    return find_best_thresholds(read_table(spark, data_dir, "predictions"))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many no-shows in ``predictions`` would be captured by sending reminders to the top N risk deciles."""
    return compute_decile_gains(read_table(spark, data_dir, "predictions"))
