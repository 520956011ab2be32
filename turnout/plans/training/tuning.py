"""Hyperparameter tuning: logistic regularization, random forest depth and the number of boosting rounds."""

from collections.abc import Sequence
from functools import partial, reduce
from math import inf, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from turnout.functions.splits import MIN_TEST_BUCKET, split_bucket
from turnout.metrics.ranking import compute_auc_by_group
from turnout.models.ensembles import TreeModel, bin_training_set
from turnout.models.logistic import LogisticModel, Penalty, score_with_models
from turnout.models.training_set import DividedTally, Split, TrainingSet, is_usable
from turnout.operators.bounded import mark_best
from turnout.operators.execution import run_in_parallel
from turnout.sources.tables import create_local_dataframe, read_table

NUM_FOLDS = 3
PENALTIES = tuple(
    Penalty(strength, l1_ratio)
    for l1_ratio in (0.0, 0.5)
    for strength in (0.001, 0.01, 0.1)
)
DEPTHS = (4, 7, 10)
FIRST_VALIDATION_BUCKET = 60


def cross_validate(
    history: DataFrame, penalties: Sequence[Penalty] = PENALTIES
) -> DataFrame:
    """Cross-validate the logistic model on the training split and return the mean AUC-ROC for each penalty."""
    spark = history.sparkSession
    folds = DividedTally.of(_filter_training_split(history), split_bucket() % NUM_FOLDS)
    train_sets = [
        folds.select(set(range(NUM_FOLDS)) - {validation_fold})
        for validation_fold in range(NUM_FOLDS)
    ]
    fitted = run_in_parallel(
        spark,
        (
            partial(LogisticModel.fit_each, train_set, penalties)
            for train_set in train_sets
        ),
    )
    models = {
        (fold, setting_no): model
        for fold, fold_models in enumerate(fitted)
        for setting_no, model in enumerate(fold_models, start=1)
    }
    scored = score_with_models(
        folds.patterns.withColumnRenamed("part", "fold"), models, ["fold", "setting_no"]
    )
    fold_aucs = compute_auc_by_group(scored, ["fold", "setting_no"])

    # Each row appears in the training set of every fold except its own.
    row_count = sum(train_set.row_count for train_set in train_sets) // (NUM_FOLDS - 1)
    param_grid = create_local_dataframe(
        spark,
        [
            (setting_no, *penalty, row_count)
            for setting_no, penalty in enumerate(penalties, start=1)
        ],
        "setting_no int, strength double, l1_share double, row_count bigint",
    )
    mean_aucs = fold_aucs.groupBy("setting_no").agg(avg("auc_roc").alias("mean_auc"))
    return mark_best(
        param_grid.join(mean_aucs, "setting_no", "left"),
        col("mean_auc"),
        col("setting_no"),
    )


def compare_depths(history: DataFrame, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Return the forest's training and validation AUC-ROC per depth, holding out 25% of the training split."""
    spark = history.sparkSession
    splits = DividedTally.of(
        _filter_training_split(history), split_bucket() >= FIRST_VALIDATION_BUCKET
    )
    train_set = bin_training_set(splits.select([False]))
    validation_set = splits.select([True])
    patterns = splits.patterns.withColumnRenamed("part", "validates")
    is_validation = col("validates")

    def fit_and_score(depth: int) -> DataFrame:
        # Each feature pattern has few rows here, so there is no skew and any column works for ``spread_by``.
        predictions = TreeModel.fit_forest(train_set, depth=depth).predict(
            patterns, spread_by="row_count"
        )
        return predictions.withColumns(
            {"max_depth": lit(depth), "score": col("probability")[1]}
        )

    scored = reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, (partial(fit_and_score, d) for d in depths)),
    )
    by_depth = compute_auc_by_group(scored, ["max_depth", "validates"]).groupBy(
        "max_depth"
    )
    metrics = by_depth.agg(
        lit(train_set.row_count).cast("bigint").alias("train_rows"),
        lit(validation_set.row_count).cast("bigint").alias("validation_rows"),
        F.max(when(~is_validation, col("auc_roc"))).alias("train_auc"),
        F.max(when(is_validation, col("auc_roc"))).alias("validation_auc"),
    )
    return mark_best(metrics, col("validation_auc"), col("max_depth"))


def losses_by_round(history: DataFrame) -> DataFrame:
    """Return the mean training and test log loss of the unweighted boosted trees after each round."""
    split = Split.of(history)
    model = TreeModel.fit_boosted(split.training)
    train_losses = model.losses_by_round(split.training)
    if split.test.row_count:
        test_losses, baseline = model.losses_by_round(
            split.test
        ), _compute_baseline_loss(split.training, split.test)
    else:
        test_losses, baseline = [None] * len(train_losses), None
    losses = create_local_dataframe(
        history.sparkSession,
        [
            (round_no, *pair, baseline)
            for round_no, pair in enumerate(zip(train_losses, test_losses), start=1)
        ],
        "round_no int, train_loss double, test_loss double, baseline_loss double",
    )
    return mark_best(losses, -col("test_loss"), col("round_no"))


def _filter_training_split(history: DataFrame) -> DataFrame:
    return history.filter(is_usable() & (split_bucket() < MIN_TEST_BUCKET))


def _compute_baseline_loss(train_set: TrainingSet, test_set: TrainingSet) -> float:
    """Return the test log loss of a baseline that always predicts the training set's class priors."""
    class_losses = (
        -log(count / train_set.row_count) if count else inf
        for count in train_set.label_rows
    )
    return (
        sum(
            count * loss
            for count, loss in zip(test_set.label_rows, class_losses)
            if count
        )
        / test_set.row_count
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's regularization on ``cleaned_history`` using three-fold cross-validation."""
    return cross_validate(read_table(spark, data_dir, "cleaned_history"))


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's maximum depth on ``cleaned_history`` without using the test split."""
    return compare_depths(read_table(spark, data_dir, "cleaned_history"))


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loss per boosting round on ``cleaned_history`` to show where overfitting begins."""
    return losses_by_round(read_table(spark, data_dir, "cleaned_history"))
