"""Backtest and retrain the logistic model as new batches are added to the history."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from turnout.metrics.ranking import compute_auc_by_group, auc_roc, compute_curve_points
from turnout.models.logistic import LogisticModel, score_with_models
from turnout.models.training_set import DividedTally, Split, is_usable
from turnout.operators.execution import run_in_parallel
from turnout.operators.lookups import skew_aware_join
from turnout.schema import CLEANED_COLUMNS
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import create_local_dataframe, read_table

log = logging.getLogger(__name__)


def backtest(history: DataFrame) -> DataFrame:
    """Compute the AUC-ROC on each batch's new appointments, using a model fitted on all earlier batches.

    A batch is skipped unless its training set and test set each contain both classes.
    """
    spark = history.sparkSession
    usable_rows = history.filter(is_usable()).select(
        "entry_id", "batch_no", *CLEANED_COLUMNS
    )
    first_batches = usable_rows.groupBy("appointment_id").agg(
        F.min("batch_no").alias("first_batch")
    )
    entries = skew_aware_join(
        usable_rows,
        first_batches,
        ["appointment_id"],
        spread_by="entry_id",
        how="inner",
    )
    batches = DividedTally.of(
        entries,
        col("batch_no"),
        (col("batch_no") == col("first_batch")).alias("is_new"),
    )

    batch_numbers = sorted(batches.sums)
    prior_sets = {
        batch_no: batches.select(batch_numbers[:index])
        for index, batch_no in enumerate(batch_numbers)
    }
    train_sets = {
        batch_no: train_set
        for batch_no, train_set in prior_sets.items()
        if train_set.has_both_labels
    }
    fitted_models = run_in_parallel(
        spark,
        (partial(LogisticModel.fit, train_set) for train_set in train_sets.values()),
    )
    models = {(batch_no,): model for batch_no, model in zip(train_sets, fitted_models)}
    train_sizes = create_local_dataframe(
        spark,
        [(n, train_set.row_count) for n, train_set in train_sets.items()],
        "batch_no int, train_rows long",
    )

    test_patterns = batches.patterns.filter("is_new").withColumnRenamed(
        "part", "batch_no"
    )
    curve_points = compute_curve_points(
        score_with_models(test_patterns, models, ["batch_no"]), ["batch_no"]
    )
    metrics = curve_points.groupBy("batch_no").agg(
        F.sum(col("positives") + col("negatives")).alias("test_rows"),
        F.sum("positives").alias("test_positives"),
        auc_roc(),
    )
    return train_sizes.join(metrics.filter(isnotnull("auc_roc")), "batch_no")


def promote_if_better(history: DataFrame, model_output: VersionedOutput) -> DataFrame:
    """Retrain the model and save it as the next version only if its test AUC-ROC improves."""
    split = Split.of(history)
    stored = LogisticModel.from_table(model_output.read())
    retrained = LogisticModel.fit(split.training)

    scores = split.test.patterns.withColumns(
        {"stored": stored.feature_sum(), "retrained": retrained.feature_sum()}
    )
    unpivoted_scores = scores.unpivot(
        ["label", "row_count"], ["stored", "retrained"], "model", "score"
    )
    auc_by_model = dict(compute_auc_by_group(unpivoted_scores, ["model"]).collect())
    stored_auc = auc_by_model.get("stored")
    retrained_auc = auc_by_model.get("retrained")

    promoted = stored_auc is not None and retrained_auc > stored_auc
    if promoted:
        retrained.save(model_output)
    log.info(
        "AUC-ROC %s stored, %s retrained; the model is %s",
        stored_auc,
        retrained_auc,
        model_output.current().path,
    )
    return create_local_dataframe(
        history.sparkSession,
        [(split.test.row_count, stored_auc, retrained_auc, promoted)],
        "test_rows bigint, stored_auc double, retrained_auc double, promoted boolean",
    )


def backtest_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest on ``cleaned_history``: retrain after each batch and evaluate on the next."""
    return backtest(read_table(spark, data_dir, "cleaned_history"))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain on ``cleaned_history`` and replace ``current_model`` (seeded from ``saved_weights``) if AUC improves."""
    model_output = VersionedOutput(
        resolve_output_folder(spark, out_dir, "promotion") / "current_model"
    )
    if not model_output.numbers():
        model_output.replace(read_table(spark, data_dir, "saved_weights"))
    return promote_if_better(
        read_table(spark, data_dir, "cleaned_history"), model_output
    )
