"""Train the models on the training split of the history table.

A job's output folder contains ``models/<name>``, ``predictions/<name>`` and ``reports``. Each is versioned, so
retraining replaces a model without affecting readers of the previous version.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from turnout.functions.numbers import position_in
from turnout.models.ensembles import TreeModel, bin_training_set
from turnout.models.logistic import WEIGHTS_SCHEMA, LogisticModel
from turnout.models.predictions import (
    PredictionTables,
    missed_probability,
    predicted_label,
)
from turnout.models.training_set import Split, held_out
from turnout.operators.execution import run_in_parallel
from turnout.schema import BOOSTED, FEATURES, FOREST, LOGISTIC, MODEL_NAMES
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import create_local_dataframe, read_table, staged

log = logging.getLogger(__name__)

# In addition to its weights table, the logistic model is saved as a ``PipelineModel``, like the other two models.
LOGISTIC_PIPELINE = f"{LOGISTIC}_pipeline"


class TrainingRun:
    """Trains the three models on one history and stores them with test predictions and reports under ``root``.

    All outputs of a run share a version, and the summary is written last to mark the run as complete. Runs without
    a summary are ignored, so a failed fit never causes models or predictions from different histories to be compared.
    """

    def __init__(self, root: Location):
        self.root = root
        self.predictions = PredictionTables(root / "predictions")
        self.summary = VersionedOutput(root / "reports" / "training")
        self.importances = VersionedOutput(root / "reports" / "importances")

    def model(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.root / "models" / name)

    def last_run(self) -> int:
        if (run_no := self.summary.last()) is None:
            raise FileNotFoundError(f"no training has finished in {self.root.path}")
        return run_no

    def load(self, name: str, run_no: int | None = None) -> LogisticModel | TreeModel:
        """Load a saved model, by default from the latest completed run."""
        output = self.model(name)
        version = run_no or self.last_run()
        return (
            LogisticModel.from_table(output.read(version))
            if name == LOGISTIC
            else TreeModel.load(output, version)
        )

    def run(self, history: DataFrame) -> DataFrame:
        """Fit, save and test the three models in parallel, and return their stored predictions."""
        split = Split.of(history)
        fit_fns = usual_fits(split)
        run_no = max(self.model(name).next() for name in MODEL_NAMES)
        with staged(
            held_out(history).select("entry_id", *FEATURES, "label")
        ) as test_rows:

            def train(name: str) -> LogisticModel | TreeModel:
                model = fit_fns[name]()
                self.publish(name, model, test_rows, run_no)
                if name == LOGISTIC and model.pipeline:
                    self.model(LOGISTIC_PIPELINE).publish(model.pipeline.save, run_no)
                return model

            logistic, forest, boosted = run_in_parallel(
                self.root.spark, (partial(train, n) for n in MODEL_NAMES)
            )
        self.importances.replace(
            build_importance_table(self.root.spark, {FOREST: forest, BOOSTED: boosted}),
            run_no,
        )
        self._summarise(split, logistic, run_no)
        return self.predictions.read(version=run_no)

    def publish(
        self,
        name: str,
        model: LogisticModel | TreeModel,
        test_rows: DataFrame,
        version: int | None = None,
    ) -> DataFrame:
        """Save a model and its test predictions, and return the stored predictions."""
        model.save(self.model(name), version)
        return self.predictions.replace(
            name, model.predict(test_rows, "entry_id"), version
        )

    def _summarise(self, split: Split, logistic: LogisticModel, run_no: int) -> None:
        stats = {
            "history_rows": split.unusable_rows + sum(split.label_rows),
            "unusable_rows": split.unusable_rows,
            "train_rows": split.training.row_count,
            "test_rows": split.test.row_count,
            "test_positives": split.test.label_rows[1],
            "attended_rows": split.label_rows[0],
            "missed_rows": split.label_rows[1],
            "attended_weight": split.class_weights[0],
            "missed_weight": split.class_weights[1],
            "logistic_intercept": logistic.intercept,
        }
        log.info("trained three models: %s", stats)
        schema = ", ".join(
            f"{n} {'double' if isinstance(v, float) else 'bigint'}"
            for n, v in stats.items()
        )
        self.summary.replace(
            create_local_dataframe(self.root.spark, [tuple(stats.values())], schema),
            run_no,
        )


def usual_fits(split: Split) -> dict[str, Callable[[], LogisticModel | TreeModel]]:
    """Return the default fit function for each of ``MODEL_NAMES``. All but the boosted trees use class weights."""
    binned = bin_training_set(split.training)
    return {
        LOGISTIC: partial(LogisticModel.fit, split.training, split.class_weights),
        FOREST: partial(TreeModel.fit_forest, binned, split.class_weights),
        BOOSTED: partial(TreeModel.fit_boosted, binned),
    }


def rank_importances(importances: DataFrame) -> DataFrame:
    """Add ``importance_rank`` within each model, breaking ties by feature order."""
    window = Window.partitionBy("model_name").orderBy(
        desc("importance"), position_in(FEATURES, "feature")
    )
    return importances.withColumn("importance_rank", row_number().over(window))


def build_importance_table(
    spark: SparkSession, ensembles: Mapping[str, TreeModel]
) -> DataFrame:
    rows = [
        (name, *entry)
        for name, model in ensembles.items()
        for entry in model.importances().items()
    ]
    return rank_importances(
        create_local_dataframe(
            spark, rows, "model_name string, feature string, importance double"
        )
    )


def train_three_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the training job: fit all three models on ``cleaned_history`` and return their test predictions."""
    training_run = TrainingRun(resolve_output_folder(spark, out_dir, "training"))
    return training_run.run(read_table(spark, data_dir, "cleaned_history")).select(
        "model_name",
        "entry_id",
        "label",
        predicted_label(),
        missed_probability(),
        col("raw_prediction")[1].alias("raw_score"),
    )


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model on ``cleaned_history``; return its weights, or no rows if a class is missing."""
    split = Split.of(read_table(spark, data_dir, "cleaned_history"))
    if not split.training.has_both_labels:
        return create_local_dataframe(spark, [], WEIGHTS_SCHEMA)
    model = LogisticModel.fit(split.training, split.class_weights)
    return model.save(
        TrainingRun(resolve_output_folder(spark, out_dir, "training")).model(LOGISTIC)
    )


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and boosted trees on ``cleaned_history``, and rank each model's features by importance."""
    fit_fns = usual_fits(Split.of(read_table(spark, data_dir, "cleaned_history")))
    model_names = (FOREST, BOOSTED)
    models = run_in_parallel(spark, (fit_fns[name] for name in model_names))
    return build_importance_table(spark, dict(zip(model_names, models)))


def train_weighted_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit class-weighted boosted trees on ``cleaned_history``, so they are as sensitive to no-shows as the others.

    Save the model and its test predictions as ``gbt_weighted``, and return the predictions.
    """
    history = read_table(spark, data_dir, "cleaned_history")
    split = Split.of(history)
    model = TreeModel.fit_boosted(split.training, split.class_weights)
    predictions = TrainingRun(
        resolve_output_folder(spark, out_dir, "training")
    ).publish("gbt_weighted", model, held_out(history))
    return predictions.select(
        "entry_id", "label", predicted_label(), missed_probability()
    )
