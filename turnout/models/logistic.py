"""Logistic regression on features scaled by their training standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import log
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr

from turnout.functions.numbers import sigmoid
from turnout.models.predictions import with_prediction_columns
from turnout.models.training_set import (
    ClassWeights,
    TrainingSet,
    build_assembler,
    compute_balanced_weights,
)
from turnout.operators.bounded import collect_at_most
from turnout.operators.execution import cached, run_in_parallel
from turnout.schema import FEATURES
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import create_local_dataframe

MAX_ITERATIONS = 100

INTERCEPT = "intercept"
WEIGHTS_SCHEMA = "term string, coefficient double, train_std double"


class Penalty(NamedTuple):
    """An elastic-net penalty on the coefficients. The intercept is not regularized."""

    strength: float
    l1_share: float


DEFAULT_PENALTY = Penalty(strength=0.01, l1_share=0.0)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and its feature scaling, persisted as a table with one row per term.

    A model freshly fitted on both labels also has an equivalent ``pipeline`` that any Spark application can apply.
    """

    intercept: float
    coefficients: tuple[float, ...]
    deviations: tuple[float, ...]
    pipeline: PipelineModel | None = field(default=None, compare=False)

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        class_weights: ClassWeights | None = None,
        penalty: Penalty = DEFAULT_PENALTY,
    ) -> "LogisticModel":
        """Fit by minimizing the weighted mean log loss plus the penalty, using balanced class weights by default.

        With only one label the loss has no minimum, so the model predicts that label's smoothed frequency.
        """
        return cls._fit(
            training, _build_scaled_examples(training, class_weights), penalty
        )

    @classmethod
    def fit_each(
        cls, training: TrainingSet, penalties: Sequence[Penalty]
    ) -> list["LogisticModel"]:
        """Fit one class-balanced model per penalty in parallel, reusing the same cached examples."""
        with cached(_build_scaled_examples(training)) as examples:
            return run_in_parallel(
                examples.sparkSession,
                (partial(cls._fit, training, examples, p) for p in penalties),
            )

    @classmethod
    def _fit(
        cls, training: TrainingSet, examples: DataFrame, penalty: Penalty
    ) -> "LogisticModel":
        if not training.has_both_labels:
            attended_count, missed_count = training.label_rows
            return cls(
                log((missed_count + 0.5) / (attended_count + 0.5)),
                (0.0,) * len(FEATURES),
                training.deviations,
            )
        # Spark's built-in standardization would rescale the penalty by the class-weighted standard deviations.
        estimator = LogisticRegression(
            featuresCol="scaled",
            weightCol="weight",
            standardization=False,
            regParam=penalty.strength,
            elasticNetParam=penalty.l1_share,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(examples)
        pipeline = PipelineModel([build_assembler(), _fit_scaler(training), model])
        return cls(
            model.intercept,
            tuple(model.coefficients.toArray().tolist()),
            training.deviations,
            pipeline,
        )

    @classmethod
    def from_table(cls, weights: DataFrame) -> "LogisticModel":
        terms = {
            row.term: row
            for row in collect_at_most(weights, len(FEATURES) + 1, "model terms")
        }
        if missing := {*FEATURES, INTERCEPT} - terms.keys():
            raise ValueError(f"the stored model lacks the terms {sorted(missing)}")
        return cls(
            terms[INTERCEPT].coefficient,
            tuple(terms[name].coefficient for name in FEATURES),
            tuple(terms[name].train_std for name in FEATURES),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        terms = [
            *zip(FEATURES, self.coefficients, self.deviations),
            (INTERCEPT, self.intercept, 1.0),
        ]
        return create_local_dataframe(spark, terms, WEIGHTS_SCHEMA)

    def save(self, output: VersionedOutput, version: int | None = None) -> DataFrame:
        return output.replace(self.table(output.spark).hint("rebalance"), version)

    def slopes(self) -> list[float]:
        """Return the change in log odds per unit of each unscaled feature."""
        return [
            coef / stddev if stddev else 0.0
            for coef, stddev in zip(self.coefficients, self.deviations)
        ]

    def feature_sum(self) -> Column:
        """Return the log odds excluding the intercept. Zero-variance features are skipped."""
        terms = zip(FEATURES, self.coefficients, self.deviations)
        products = [
            f"{coef!r}D * {name} / {stddev!r}D"
            for name, coef, stddev in terms
            if stddev
        ]
        return expr(" + ".join(["0D", *products]))

    def margin(self) -> Column:
        """Return the log odds of a missed appointment."""
        return self.intercept + self.feature_sum()

    def predict(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Score rows with one expression. Unlike the tree models, this needs no join, so ``spread_by`` is unused."""
        margin = self.margin()
        return with_prediction_columns(rows, array(-margin, margin), sigmoid(margin))


def score_with_models(
    rows: DataFrame,
    models: Mapping[tuple[int, ...], LogisticModel],
    key_columns: Sequence[str],
) -> DataFrame:
    """Score rows with multiple models in one pass, adding each model's ``key_columns`` and its log odds as ``score``.

    The first key column is the join key. Each model is only about a dozen numbers, so the models are broadcast.
    """
    models_df = create_local_dataframe(
        rows.sparkSession,
        [(*key, model.intercept, model.slopes()) for key, model in models.items()],
        ", ".join(
            [
                *(f"{name} int" for name in key_columns),
                "intercept double",
                "slopes array<double>",
            ]
        ),
    )
    score = expr(
        " + ".join(
            ["intercept", *(f"slopes[{i}] * {name}" for i, name in enumerate(FEATURES))]
        )
    )
    return (
        rows.join(broadcast(models_df), key_columns[0])
        .withColumn("score", score)
        .drop("intercept", "slopes")
    )


def _fit_scaler(training: TrainingSet) -> ElementwiseProduct:
    """Build a transformer that adds the ``scaled`` features. ``StandardScaler`` would count each pattern as one row."""
    factors = Vectors.dense(
        [1 / stddev if stddev else 0.0 for stddev in training.deviations]
    )
    return ElementwiseProduct(
        scalingVec=factors, inputCol="features", outputCol="scaled"
    )


def _build_scaled_examples(
    training: TrainingSet, class_weights: ClassWeights | None = None
) -> DataFrame:
    examples = training.examples(
        class_weights or compute_balanced_weights(training.label_rows)
    )
    return _fit_scaler(training).transform(examples).drop("features")
