"""Test that approximate metrics stay within their error bounds and exact metrics match Spark's evaluators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.regression import IsotonicRegressionModel

from tests.brute_force import isotonic_fit, md5_of_fields, compute_pairwise_concordance
from tests.made_up import frame, prediction, write_tables
from turnout.metrics.ranking import labelled
from turnout.plans.changes.fingerprints import approx_seen_screen
from turnout.plans.evaluation.comparison import (
    auc_confidence_intervals,
    compute_auc_intervals,
    compare_models,
    evaluate_models,
)
from turnout.plans.evaluation.curves import compute_binned_auc, binned_curve_areas
from turnout.plans.evaluation.probabilities import (
    PERCENTILES,
    approx_score_quantiles,
    calibrate_probabilities,
)
from turnout.plans.quality.profiles import (
    approx_distinct_by_file,
    estimate_distinct_ids,
)
from turnout.schema import MODEL_NAMES
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import read_table


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_auc_close(estimated, exact) -> None:
    estimated, exact = (
        df.toPandas().set_index("model_name").sort_index() for df in (estimated, exact)
    )
    assert estimated.row_count.equals(exact.tn + exact.fp + exact.fn + exact.tp)
    assert estimated.positives.equals(exact.fn + exact.tp)
    np.testing.assert_allclose(estimated.auc_roc, exact.auc_roc, rtol=0, atol=0.001)
    np.testing.assert_allclose(estimated.auc_pr, exact.auc_pr, rtol=0, atol=0.003)


def test_metrics_match_spark_evaluators(spark, small_dir):
    actual = (
        evaluate_models(spark, small_dir).where("model_name = 'random_forest'").first()
    )
    df = labelled(read_table(spark, small_dir, "predictions")).where(
        "model_name = 'random_forest'"
    )

    for column, metric in {"auc_roc": "areaUnderROC", "auc_pr": "areaUnderPR"}.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=metric, numBins=0
        )
        assert actual[column] == pytest.approx(evaluator.evaluate(df))
    metrics = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
    }
    for column, metric in (metrics | {"weighted_f1": "f1"}).items():
        assert actual[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        )


def test_ties_prefer_simpler_model_and_single_class_auc_is_null(spark):
    tied = [
        prediction(label, name, label, label)
        for name in ("gbt", "random_forest")
        for label in (0, 1)
    ]
    df = frame(
        spark, "predictions", [*tied, prediction(1, "logistic_regression", 1, 0.9)]
    )
    results = {
        row.model_name: (row.auc_roc, row.is_best)
        for row in compare_models(df).collect()
    }

    assert results == {
        "logistic_regression": (None, False),
        "random_forest": (1, True),
        "gbt": (1, False),
    }
    assert (
        compute_binned_auc(df).where("auc_roc IS NULL AND auc_pr IS NULL").count() == 1
    )
    assert compute_auc_intervals(df).isEmpty()


def test_auc_interval_requires_two_rows_per_class(spark):
    class_counts = [
        (positives, negatives)
        for positives in (0, 1, 2, 5)
        for negatives in (0, 1, 2, 5)
    ]
    rows = [
        prediction(i, f"{pos}:{neg}", int(i < pos), i % 3 / 4)
        for pos, neg in class_counts
        for i in range(pos + neg)
    ]
    intervals_df = compute_auc_intervals(frame(spark, "predictions", rows))
    assert sorted(row.model_name for row in intervals_df.collect()) == [
        "2:2",
        "2:5",
        "5:2",
        "5:5",
    ]


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_calibrated_probabilities_match_isotonic_regression(
    spark, request, root, configure, tables
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = request.getfixturevalue(tables)
    calibrated_pdf = calibrate_probabilities(spark, data_dir, root.path).toPandas()
    entries_df = (
        read_table(spark, data_dir, "predictions")
        .select("model_name", "entry_id")
        .distinct()
    )

    assert len(calibrated_pdf) == entries_df.count()
    for name, model_pdf in calibrated_pdf.groupby("model_name"):
        labelled_pdf = model_pdf[model_pdf.label.isin([0, 1])]
        expected = isotonic_fit(
            labelled_pdf.stated_probability,
            labelled_pdf.label,
            model_pdf.stated_probability,
        )
        np.testing.assert_allclose(
            model_pdf.calibrated_probability, expected, atol=1e-12
        )
        saved_model = IsotonicRegressionModel.load(
            VersionedOutput(root / "corrections" / name).current().path
        )
        assert saved_model.predict(
            float(model_pdf.stated_probability.iloc[0])
        ) == pytest.approx(expected[0])


def test_calibration_interpolates_unlabelled_rows_and_skips_models_without_labels(
    spark, tmp_path
):
    cases = [
        (0, 0.2),
        (1, 0.4),
        (0, 0.5),
        (1, 0.8),
        (None, 0.1),
        (None, 0.3),
        (7, 0.65),
        (None, 0.9),
    ]
    rows = [
        *(prediction(i, "gbt", *case) for i, case in enumerate(cases)),
        prediction(8, "random_forest", None, 0.5),
    ]
    calibrated_df = calibrate_probabilities(
        spark, write_tables(tmp_path, predictions=[*rows, rows[1]])
    ).orderBy("entry_id")
    assert [row[-1] for row in calibrated_df.collect()] == pytest.approx(
        [0, 0.5, 0.5, 1, 0, 0.25, 0.75, 1, None]
    )


def test_binned_auc_is_close_to_exact_auc(spark, data_dir):
    assert_auc_close(
        binned_curve_areas(spark, data_dir), evaluate_models(spark, data_dir)
    )


def test_binned_auc_handles_class_imbalance_outliers_and_large_ties(spark):
    models = {
        "rare misses": ("noise < pow(rank, 200) / 2", "rank"),
        "outliers": ("noise < rank", "exp(200 * rank)"),
        "large tie": ("noise < rank", "if(rank BETWEEN 0.6 AND 0.999, 0.6, rank)"),
    }
    stack_args = ", ".join(
        f"'{name}', int({label}), array(0, {score})"
        for name, (label, score) in models.items()
    )
    samples_df = spark.range(50_000).selectExpr(
        "id / 50000 AS rank", "pmod(xxhash64(id), 1000) / 1000 AS noise"
    )
    df = samples_df.selectExpr(
        "0D AS prediction",
        f"stack(3, {stack_args}) AS (model_name, label, raw_prediction)",
    )
    assert_auc_close(compute_binned_auc(df), compare_models(df))


def test_auc_intervals_use_delong_standard_error(spark, data_dir):
    pdf = (
        labelled(read_table(spark, data_dir, "predictions"))
        .select("model_name", "label", "score")
        .toPandas()
    )
    intervals = {
        row.model_name: row
        for row in auc_confidence_intervals(spark, data_dir).collect()
    }

    assert intervals.keys() == set(MODEL_NAMES)
    for name, model_pdf in pdf.groupby("model_name"):
        concordance = compute_pairwise_concordance(model_pdf.label, model_pdf.score)
        std_error = np.sqrt(
            sum(
                concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
                for axis in (0, 1)
            )
        )
        expected = (
            len(model_pdf),
            concordance.mean(),
            concordance.mean() - 1.96 * std_error,
            concordance.mean() + 1.96 * std_error,
        )
        assert intervals[name][1:] == pytest.approx(expected)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    pdf = pd.read_parquet(f"{data_dir}/predictions.parquet")
    cutoffs = approx_score_quantiles(spark, data_dir).collect()

    assert len(cutoffs) == len(MODEL_NAMES) * len(PERCENTILES)
    for row in cutoffs:
        scores = pdf[pdf.model_name == row.model_name].probability.str[1].to_numpy()
        assert row.row_count == len(scores)
        assert row.cutoff in scores
        assert (
            100 * (scores < row.cutoff).mean() - 0.5
            <= row.percentile_no
            <= 100 * (scores <= row.cutoff).mean() + 0.5
        )


def test_distinct_ids_are_estimated_within_five_percent(spark, data_dir):
    rows = (
        read_table(spark, data_dir, "appointments")
        .select("file_name", "patient_id", "appointment_id")
        .collect()
    )
    estimates = approx_distinct_by_file(spark, data_dir).collect()

    assert len(estimates) == len({row.file_name for row in rows}) + 1
    for estimate in estimates:
        group_rows = [
            row
            for row in rows
            if estimate.is_total or row.file_name == estimate.file_name
        ]
        assert estimate.row_count == len(group_rows)
        for entity in ("patient", "appointment"):
            distinct_ids = {row[f"{entity}_id"] for row in group_rows} - {None}
            assert estimate[f"{entity}_estimate"] == pytest.approx(
                len(distinct_ids), rel=0.05, abs=2
            )


@pytest.mark.parametrize("row_count", [1_000, 50_000])
def test_distinct_estimates_ignore_duplicates_and_row_order(spark, row_count):
    df = spark.range(0, row_count, numPartitions=1).selectExpr(
        "'a.csv' AS file_name", "id AS patient_id", "bigint(NULL) AS appointment_id"
    )
    baseline, with_duplicates = (
        sorted(estimate_distinct_ids(input_df).drop("row_count").collect())
        for input_df in (df, df.union(df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[0].appointment_estimate == 0


def test_empty_tables_return_only_a_zero_total(spark, empty_dir):
    for job in (
        binned_curve_areas,
        auc_confidence_intervals,
        approx_score_quantiles,
        approx_seen_screen,
    ):
        assert job(spark, empty_dir).collect() == []
    assert approx_distinct_by_file(spark, empty_dir).collect() == [
        (True, "all", 0, 0, 0)
    ]


def test_approx_membership_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    stored_hashes = set(pd.read_parquet(f"{data_dir}/hash_store.parquet").row_hash)
    export_df = read_table(spark, data_dir, "appointments")
    rows = approx_seen_screen(spark, data_dir).join(export_df, "line_id").collect()
    maybe_seen, unseen = (
        {md5_of_fields(row) for row in rows if row.maybe_seen is flag}
        for flag in (True, False)
    )

    assert len(rows) == export_df.count()
    assert not unseen & (stored_hashes | maybe_seen)
    assert len(maybe_seen - stored_hashes) <= max(10, 0.01 * len(unseen))
