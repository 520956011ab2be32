"""Confusion matrix and derived metrics. A missed appointment is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from turnout.functions.numbers import ratio_or_zero

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts, from ``label`` and ``prediction``."""
    return [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def class_metrics(label: int) -> dict[str, Column]:
    """Return one class's row counts, precision, recall and F1 from the confusion matrix. 0/0 is treated as 0."""
    tp, fn, fp = map(col, ("tp", "fn", "fp") if label else ("tn", "fp", "fn"))
    actual, predicted = tp + fn, tp + fp
    return {
        "actual_rows": actual,
        "predicted_rows": predicted,
        "correct_rows": tp,
        "class_precision": ratio_or_zero(tp, predicted),
        "class_recall": ratio_or_zero(tp, actual),
        "class_f1": ratio_or_zero(2 * tp, actual + predicted),
    }


def overall_metrics() -> list[Column]:
    """Return accuracy and support-weighted precision, recall and F1 from the confusion matrix."""
    per_class = [class_metrics(0), class_metrics(1)]
    total_rows = per_class[0]["actual_rows"] + per_class[1]["actual_rows"]
    weighted_metrics = (
        (
            sum(
                metrics["actual_rows"] * metrics[f"class_{name}"]
                for metrics in per_class
            )
            / total_rows
        ).alias(f"weighted_{name}")
        for name in ("precision", "recall", "f1")
    )
    return [((col("tn") + col("tp")) / total_rows).alias("accuracy"), *weighted_metrics]
