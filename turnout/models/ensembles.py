"""Random forest and gradient-boosted tree models.

Spark's tree estimators discretize each feature into at most 32 bins. Age and wait time are binned up front, at exact
quantiles of all training rows. This gives the trees roughly the resolution they would have had anyway, and on
large datasets leaves far fewer distinct feature patterns to train on and score.
"""

from dataclasses import dataclass
from math import floor, inf

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile

from turnout.functions.numbers import sigmoid
from turnout.models.predictions import score_distinct_inputs, with_prediction_columns
from turnout.models.training_set import (
    UNWEIGHTED,
    ClassWeights,
    TrainingSet,
    build_assembler,
    compute_balanced_weights,
    merge_pattern_counts,
)
from turnout.operators.execution import cached
from turnout.schema import FEATURES
from turnout.sources.outputs import VersionedOutput

# Default ensemble hyperparameters.
SEED = 42
FOREST_TREES, FOREST_DEPTH = 100, 10
BOOSTING_ROUNDS, BOOSTING_DEPTH = 50, 5
MAX_BINS = 32

_BIN_COLUMNS = {"age": "age_bin", "wait_days": "wait_days_bin"}
_TREE_INPUTS = [_BIN_COLUMNS.get(name, name) for name in FEATURES]


@dataclass(frozen=True)
class BinnedTrainingSet(TrainingSet):
    """A training set with age and wait time replaced by their bin indices from ``bins``."""

    bins: Bucketizer


def bin_training_set(training: TrainingSet) -> BinnedTrainingSet:
    """Bin age and wait time for the tree models. The result can be reused across fits on the same training set."""
    if isinstance(training, BinnedTrainingSet):
        return training
    training.require_rows()
    bucketizer = _fit_quantile_bucketizer(training)
    # The cast drops the categorical metadata, which would make the estimators ignore the order of the bins.
    binned_columns = {
        name: col(column).cast("int") for name, column in _BIN_COLUMNS.items()
    }
    patterns = merge_pattern_counts(
        bucketizer.transform(training.patterns).withColumns(binned_columns)
    )
    return BinnedTrainingSet(
        patterns, patterns.count(), training.label_rows, training.deviations, bucketizer
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted pipeline of bucketizer, feature assembler and ensemble that any Spark application can load and apply."""

    pipeline: PipelineModel

    @classmethod
    def fit_forest(
        cls,
        training: TrainingSet,
        class_weights: ClassWeights | None = None,
        depth: int = FOREST_DEPTH,
    ) -> "TreeModel":
        """Fit a random forest, using balanced class weights by default."""
        estimator = RandomForestClassifier(
            numTrees=FOREST_TREES,
            maxDepth=depth,
            # With cached node ids, each level takes one step per tree instead of a traversal from the root.
            cacheNodeIds=True,
            checkpointInterval=2 * FOREST_DEPTH,
        )
        return cls.fit(
            estimator,
            training,
            class_weights or compute_balanced_weights(training.label_rows),
        )

    @classmethod
    def fit_boosted(
        cls, training: TrainingSet, class_weights: ClassWeights = UNWEIGHTED
    ) -> "TreeModel":
        return cls.fit(
            GBTClassifier(maxIter=BOOSTING_ROUNDS, maxDepth=BOOSTING_DEPTH),
            training,
            class_weights,
        )

    @classmethod
    def fit(
        cls, estimator: Estimator, training: TrainingSet, class_weights: ClassWeights
    ) -> "TreeModel":
        """Fit any random forest or GBT estimator. A forest is given unaggregated rows for bootstrap sampling."""
        binned = bin_training_set(training)
        build_examples = (
            binned.row_examples
            if isinstance(estimator, RandomForestClassifier)
            else binned.examples
        )
        params = {
            estimator.seed: SEED,
            estimator.maxBins: MAX_BINS,
            estimator.weightCol: "weight",
        }
        with cached(build_examples(class_weights)) as examples:
            return cls(
                PipelineModel(
                    [
                        binned.bins,
                        build_assembler(_TREE_INPUTS),
                        estimator.fit(examples, params),
                    ]
                )
            )

    @classmethod
    def load(cls, output: VersionedOutput, version: int | None = None) -> "TreeModel":
        return cls(
            PipelineModel.load(
                (output.current() if version is None else output.part(version)).path
            )
        )

    def save(self, output: VersionedOutput, version: int | None = None) -> None:
        output.publish(self.pipeline.save, version)

    def predict(self, rows: DataFrame, spread_by: str) -> DataFrame:
        bucketizer, assembler, ensemble = self.pipeline.stages

        def with_raw_scores(patterns: DataFrame) -> DataFrame:
            scored = ensemble.transform(assembler.transform(patterns))
            return scored.select(
                *patterns.columns,
                vector_to_array("rawPrediction").alias("raw_prediction"),
            )

        scored = score_distinct_inputs(
            bucketizer.transform(rows),
            assembler.getInputCols(),
            spread_by,
            with_raw_scores,
        )
        # Derive the probability from the positive-class raw score alone, so rounding cannot change the ordering.
        raw = col("raw_prediction")
        probability = (
            sigmoid(2 * raw[1])
            if isinstance(ensemble, GBTClassificationModel)
            else raw[1] / ensemble.getNumTrees
        )
        return with_prediction_columns(
            scored.drop(*bucketizer.getOutputCols()), raw, probability
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total impurity decrease."""
        return dict(
            zip(
                FEATURES,
                self.pipeline.stages[-1].featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def losses_by_round(self, dataset: TrainingSet) -> list[float]:
        """Return the mean log loss (natural logarithm) after each boosting round. Boosted trees only."""
        bucketizer, assembler, ensemble = self.pipeline.stages
        by_pattern = bucketizer.transform(dataset.patterns).groupBy(
            *assembler.getInputCols(), "label"
        )
        losses = ensemble.evaluateEachIteration(
            assembler.transform(by_pattern.agg(F.sum("row_count").alias("weight")))
        )
        # Spark reports the deviance, which is twice the log loss.
        return [loss / 2 for loss in losses]


def _fit_quantile_bucketizer(training: TrainingSet) -> Bucketizer:
    """Build a bucketizer that splits age and wait time at their exact quantiles.

    The percentile aggregate holds one count per distinct value, so its state stays small at any data size.
    """
    levels = expr(
        f"array({', '.join(f'{level / MAX_BINS}D' for level in range(1, MAX_BINS))})"
    )
    quantiles = training.patterns.agg(
        *(percentile(name, levels, col("row_count")) for name in _BIN_COLUMNS)
    )
    splits = [
        [-inf, *sorted({floor(value) + 0.5 for value in values}), inf]
        for values in quantiles.first()
    ]
    return Bucketizer(
        splitsArray=splits,
        inputCols=list(_BIN_COLUMNS),
        outputCols=list(_BIN_COLUMNS.values()),
    )
