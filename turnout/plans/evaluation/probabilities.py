"""Percentiles, calibration metrics and isotonic calibration for predicted probabilities."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
)

from turnout.metrics.ranking import labelled
from turnout.operators.bounded import collect_at_most
from turnout.operators.execution import run_in_parallel
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import materialize, read_table, staged

PERCENTILES = (10, 25, 50, 75, 80, 90, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
MAX_MODELS = 100


def calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean probability, observed rate and Brier score per model and equal-width probability bin."""
    probability = col("score")
    bin_no = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    by_bin = labelled(predictions, score_from="probability").groupBy(
        "model_name", bin_no.alias("bin_no")
    )
    return by_bin.agg(
        count("*").alias("row_count"),
        avg(probability).alias("mean_probability"),
        avg("label").alias("observed_rate"),
        avg((probability - col("label")) ** 2).alias("brier_score"),
    )


def compute_risk_percentiles(
    predictions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate probability percentiles per model, without interpolation. Includes unlabelled rows."""
    quantile_levels = [percentile / 100 for percentile in percentiles]
    summary = predictions.groupBy("model_name").agg(
        lit(list(percentiles)).alias("percentile_no"),
        count("*").alias("row_count"),
        percentile_approx(
            col("probability")[1], quantile_levels, PERCENTILE_ACCURACY
        ).alias("cutoff"),
    )
    exploded = summary.select(
        "model_name", "row_count", inline(arrays_zip("percentile_no", "cutoff"))
    )
    return exploded.select(*summary.columns)


def fit_calibrators(predictions: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Fit an isotonic regression of the label on ``stated_probability`` for each model with labelled rows.

    Equal probabilities are first aggregated into one weighted point. The estimator pools adjacent points within each
    range partition in parallel, so the final merge receives only the pools, one per distinct rate.
    """
    by_probability = predictions.filter(col("label").isin(0, 1)).groupBy(
        "model_name", "stated_probability"
    )
    create_estimator = partial(
        IsotonicRegression,
        featuresCol="stated_probability",
        weightCol="rows",
        predictionCol="calibrated_probability",
    )
    with staged(
        by_probability.agg(avg("label").alias("label"), count("*").alias("rows"))
    ) as points:
        model_names = [
            row[0]
            for row in collect_at_most(
                points.select("model_name").distinct(), MAX_MODELS, "models"
            )
        ]
        fit_tasks = (
            partial(create_estimator().fit, points.filter(col("model_name") == name))
            for name in model_names
        )
        return dict(
            zip(model_names, run_in_parallel(predictions.sparkSession, fit_tasks))
        )


def apply_calibrators(
    predictions: DataFrame, calibrators: Mapping[str, IsotonicRegressionModel]
) -> DataFrame:
    """Add ``calibrated_probability``, which is null for models without a calibrator.

    Values are linearly interpolated between the fitted points and clamped outside their range.
    """
    model_col = col("model_name")
    null_probability = lit(None).cast("double")
    uncalibrated = predictions.filter(~model_col.isin(*calibrators)).withColumn(
        "calibrated_probability", null_probability
    )
    calibrated = (
        calibrator.transform(predictions.filter(model_col == model_name))
        for model_name, calibrator in calibrators.items()
    )
    return reduce(DataFrame.unionByName, calibrated, uncalibrated)


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate the probabilities in ``predictions`` to the observed rates with a non-decreasing mapping.

    Each entry counts once per model. The calibrators are saved to ``corrections/<name>`` for future scoring.
    """
    root = resolve_output_folder(spark, out_dir, "calibration")
    columns = (
        "model_name",
        "entry_id",
        "label",
        col("probability")[1].alias("stated_probability"),
    )
    predictions = materialize(
        read_table(spark, data_dir, "predictions").select(*columns).distinct()
    )
    calibrators = fit_calibrators(predictions)
    for name, calibrator in calibrators.items():
        VersionedOutput(root / "corrections" / name).publish(calibrator.save)
    return apply_calibrators(predictions, calibrators)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much class weighting inflates the probabilities in ``predictions``."""
    return calibration(read_table(spark, data_dir, "predictions"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probability thresholds from ``predictions`` to match a given reminder capacity."""
    return compute_risk_percentiles(read_table(spark, data_dir, "predictions"))
