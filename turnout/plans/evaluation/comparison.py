"""Model comparison: overall, per class, pairwise, per month and per patient group.

Only predictions with label 0 or 1 are evaluated. Duplicate rows are included unless a function states otherwise.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    trunc,
    try_divide,
    when,
)

from turnout.functions.numbers import position_in, sum_if
from turnout.metrics.confusion import (
    CONFUSION_CELLS,
    confusion_counts,
    class_metrics,
    overall_metrics,
)
from turnout.metrics.ranking import (
    compute_auc_by_group,
    auc_pr,
    auc_roc,
    auc_standard_error,
    compute_curve_points,
    labelled,
)
from turnout.operators.bounded import mark_best, with_global_aggregates
from turnout.schema import MODEL_NAMES
from turnout.sources.tables import read_table

PATIENT_GROUPS = ("gender_encoded", "scholarship", "sms_received", "age_decade")
Z_95 = 1.96


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compute six exact metrics and the confusion matrix per model, and compare the models by AUC-ROC."""
    points = compute_curve_points(
        labelled(predictions), ["model_name"], *confusion_counts()
    )
    totals = points.groupBy("model_name").agg(
        auc_roc(), auc_pr(), *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )
    metrics = with_global_aggregates(totals, worst=F.min("auc_roc")).select(
        "model_name",
        "auc_roc",
        "auc_pr",
        *overall_metrics(),
        *CONFUSION_CELLS,
        (col("auc_roc") - col("worst")).alias("gain_over_worst"),
    )
    return mark_best(metrics, col("auc_roc"), position_in(MODEL_NAMES, "model_name"))


def compute_confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Return each model's confusion matrix, with true labels as rows and predictions as columns; empty cells are 0."""
    cells = labelled(predictions).groupBy("model_name").agg(*confusion_counts())
    return cells.selectExpr(
        "model_name",
        "stack(2, 0, tn, fp, 1, fn, tp) AS (label, predicted_attended, predicted_missed)",
    )


def compute_metrics_per_class(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model and label, including labels absent from the data."""
    class_structs = (
        struct(
            lit(label).alias("label"),
            *(value.alias(name) for name, value in class_metrics(label).items()),
        )
        for label in (0, 1)
    )
    cells = labelled(predictions).groupBy("model_name").agg(*confusion_counts())
    return cells.select("model_name", inline(array(*class_structs)))


def compute_auc_intervals(predictions: DataFrame) -> DataFrame:
    """Compute AUC-ROC with a 95% confidence interval for each model with at least two rows per label.

    The interval uses DeLong's standard error, which estimates sampling variability from the curve without
    resampling. The bounds are rounded to remove floating-point noise caused by summation order.
    """
    points = compute_curve_points(labelled(predictions), ["model_name"])
    row_count = F.sum(col("positives") + col("negatives")).alias("row_count")
    auc_stats = points.groupBy("model_name").agg(
        row_count, auc_roc(), auc_standard_error()
    )
    auc = col("auc_roc")
    margin = Z_95 * col("standard_error")
    return auc_stats.filter(margin.isNotNull()).select(
        "model_name",
        "row_count",
        "auc_roc",
        F.round(greatest(auc - margin, lit(0.0)), 10).alias("auc_low"),
        F.round(least(auc + margin, lit(1.0)), 10).alias("auc_high"),
    )


def compare_pairwise(
    predictions: DataFrame, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Compute McNemar's contingency table and statistic per model pair, over the distinct entries both scored."""
    is_correct = col("prediction") == col("label")
    correct_flags = (
        bool_or(when(col("model_name") == name, is_correct)).alias(name)
        for name in model_names
    )
    entries = labelled(predictions).groupBy("entry_id").agg(*correct_flags)
    pairs = (
        struct(
            lit(a).alias("model_a"),
            lit(b).alias("model_b"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in combinations(sorted(model_names), 2)
    )
    a, b = col("a"), col("b")
    only_a = count_if(a & ~b)
    only_b = count_if(~a & b)
    paired_results = entries.select(inline(array(*pairs))).filter(
        a.isNotNull() & b.isNotNull()
    )
    return paired_results.groupBy("model_a", "model_b").agg(
        count_if(a & b).alias("both_right"),
        only_a.alias("only_a_right"),
        only_b.alias("only_b_right"),
        count_if(~a & ~b).alias("both_wrong"),
        try_divide((only_a - only_b) ** 2, only_a + only_b).alias("mcnemar_statistic"),
    )


def rank_models_by_month(
    predictions: DataFrame, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Return each model's monthly AUC-ROC and the best and worst model, compared at nine decimal places."""
    month = trunc(col("scored_at").cast("date"), "month")
    monthly_auc = compute_auc_by_group(
        labelled(predictions).withColumn("month_start", month),
        ["month_start", "model_name"],
    )

    def argmin_model(metric: Column) -> Column:
        sort_key = struct(metric, position_in(model_names, "model_name"))
        return min_by("model_name", when(metric.isNotNull(), sort_key))

    auc = col("auc_roc")
    return monthly_auc.groupBy("month_start").agg(
        *(
            F.max(when(col("model_name") == name, auc)).alias(f"auc_{name}")
            for name in model_names
        ),
        argmin_model(-F.round(auc, 9)).alias("best_model"),
        argmin_model(F.round(auc, 9)).alias("worst_model"),
    )


def compute_metrics_per_group(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute predicted positive rate, recall and AUC-ROC per model and patient group.

    Predictions with no matching history entry are excluded.
    """
    # Pre-aggregate duplicates so the join receives at most one row per entry and model.
    prediction_counts = (
        labelled(predictions)
        .groupBy("entry_id", "model_name", "label", "prediction", "score")
        .count()
    )
    patient_attributes = history.withColumn(
        "age_decade", col("age") - pmod("age", lit(10))
    )
    joined = prediction_counts.join(
        patient_attributes.select("entry_id", *PATIENT_GROUPS), "entry_id"
    )
    id_columns = [
        "model_name",
        "label",
        "prediction",
        "score",
        col("count").alias("row_count"),
    ]
    unpivoted = joined.unpivot(
        id_columns, list(PATIENT_GROUPS), "group_name", "group_value"
    )

    group_keys = ["model_name", "group_name", "group_value"]
    is_flagged = col("prediction") == 1
    points = compute_curve_points(
        unpivoted.filter(isnotnull("group_value")),
        group_keys,
        sum_if(is_flagged, "row_count").alias("flagged"),
        sum_if(is_flagged & (col("label") == 1), "row_count").alias("found"),
    )
    row_count = F.sum(col("positives") + col("negatives"))
    return points.groupBy(*group_keys).agg(
        row_count.alias("row_count"),
        F.sum("positives").alias("positives"),
        (F.sum("flagged") / row_count).alias("flagged_share"),
        try_divide(F.sum("found"), F.sum("positives")).alias("recall"),
        auc_roc(),
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job: compare the models in ``predictions`` and flag the best one."""
    return compare_models(read_table(spark, data_dir, "predictions"))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for each model in ``predictions``, without ranking scores."""
    return compute_confusion_matrices(read_table(spark, data_dir, "predictions"))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics for ``predictions``, since weighted averages mask performance on no-shows."""
    return compute_metrics_per_class(read_table(spark, data_dir, "predictions"))


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report AUC-ROC confidence intervals for ``predictions`` to assess whether the best model's lead is significant."""
    return compute_auc_intervals(read_table(spark, data_dir, "predictions"))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each pair of models in ``predictions`` using McNemar's test."""
    return compare_pairwise(read_table(spark, data_dir, "predictions"))


def best_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in ``predictions`` by month to check whether the best model changes over time."""
    return rank_models_by_month(read_table(spark, data_dir, "predictions"))


def metrics_by_patient_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the models in ``predictions`` perform equally across patient groups in ``cleaned_history``."""
    predictions, history = (
        read_table(spark, data_dir, name) for name in ("predictions", "cleaned_history")
    )
    return compute_metrics_per_group(predictions, history)
