"""Test trained models against a converged logistic regression reference computed without Spark."""

import shutil
from threading import current_thread, main_thread

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import lit, spark_partition_id

from tests.ahead import running_ahead
from tests.brute_force import (
    ReferenceLogisticRegression,
    auc,
    log_loss,
    load_usable_history,
    prepare_usable_rows,
)
from tests.made_up import booking, make_history_row, frame, weights, write_tables
from turnout.catalog import jobs, writes_tables
from turnout.functions.features import cleaned_columns
from turnout.models.ensembles import TreeModel
from turnout.models.logistic import LogisticModel
from turnout.models.training_set import UNWEIGHTED, Split, TrainingSet, count_patterns
from turnout.plans.training import fitting, retraining, tuning
from turnout.plans.workflow import Workflow
from turnout.schema import BOOSTED, FEATURES, FOREST, LOGISTIC, MODEL_NAMES
from turnout.sources.folders import Location
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import read_table


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> Location:
    """Return the output root, which has one subdirectory named after each job."""
    return Location(spark, str(tmp_path_factory.mktemp("training")))


@pytest.fixture(scope="module")
def results(request, spark, small_dir, outputs):
    def run_job(name: str) -> pd.DataFrame:
        job = jobs()[name]
        options = {"out_dir": (outputs / name).path} if writes_tables(job) else {}
        return job(spark, small_dir, **options).toPandas()

    with running_ahead(request, run_job) as futures:
        yield futures


@pytest.fixture
def result(request, results) -> pd.DataFrame:
    """Return the result of the job named in the test's ``job`` marker, run on the small dataset."""
    return results[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture(scope="module")
def rows(small_dir) -> pd.DataFrame:
    return load_usable_history(small_dir)


@pytest.fixture(scope="module")
def train(rows) -> pd.DataFrame:
    return rows[~rows.is_test]


@pytest.fixture(scope="module")
def held_out(rows) -> pd.DataFrame:
    return rows[rows.is_test].sort_values("entry_id")


def assert_valid_predictions(
    predictions: pd.DataFrame, train: pd.DataFrame, held_out: pd.DataFrame
) -> None:
    scored = held_out.merge(
        predictions, on=["entry_id", "label"], validate="one_to_one"
    )
    assert len(scored) == len(predictions) == len(held_out)
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert (scored.groupby(list(FEATURES)).probability.nunique() == 1).all()
    assert (
        auc(scored.label, scored.probability)
        > ReferenceLogisticRegression(train).auc(held_out) - 0.04
    )


def test_aggregated_patterns_preserve_row_statistics(spark, awkward_dir):
    usable_rows = load_usable_history(awkward_dir)
    training_rows = usable_rows[~usable_rows.is_test]
    history = read_table(spark, awkward_dir, "cleaned_history")
    split = Split.of(history)

    assert split.training.label_rows == tuple(
        training_rows.label.value_counts().sort_index()
    )
    assert split.training.deviations == pytest.approx(
        training_rows[list(FEATURES)].std().tolist()
    )
    assert split.class_weights == pytest.approx(
        usable_rows.groupby("label").weight.first().tolist()
    )
    assert split.unusable_rows == history.count() - len(usable_rows)

    assert split.training.examples(UNWEIGHTED).toPandas().weight.sum() == len(
        training_rows
    )
    assert split.training.row_examples(UNWEIGHTED).toPandas().weight.tolist() == [
        1
    ] * len(training_rows)


def test_forest_samples_individual_rows_on_large_skewed_history(
    spark, small_dir, train, held_out, monkeypatch
):
    skewed = pd.concat([*[train] * 6, train.iloc[[0] * 3 * len(train)]])
    original_fit = RandomForestClassifier.fit
    partition_counts = []

    def spy_fit(estimator, examples, params):
        partition_counts.extend(
            examples.groupBy(spark_partition_id(), "weight").count().collect()
        )
        return original_fit(estimator, examples, params)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    model = TreeModel.fit_forest(
        TrainingSet.of(count_patterns(spark.createDataFrame(pa.table(skewed)))),
        UNWEIGHTED,
    )
    scored = model.predict(
        spark.createDataFrame(pa.table(held_out)), "entry_id"
    ).toPandas()

    assert {row.weight for row in partition_counts} == {1}
    assert sum(row["count"] for row in partition_counts) == len(skewed) > 40_000
    assert (
        max(row["count"] for row in partition_counts)
        < 1.3 * len(skewed) / len(partition_counts)
        < len(skewed)
    )
    assert (
        auc(scored.label, scored.probability.str[1])
        > ReferenceLogisticRegression(train).auc(held_out) - 0.04
    )


@pytest.mark.parametrize("row_count", [3_000_000, 12_000_000])
def test_forest_partition_size_stays_bounded_as_history_grows(spark, row_count):
    patterns = count_patterns(
        frame(spark, "cleaned_history", [make_history_row(1)])
    ).withColumn("row_count", lit(row_count))
    examples = TrainingSet.of(patterns).row_examples(UNWEIGHTED)
    partition_sizes = [
        row["count"] for row in examples.groupBy(spark_partition_id()).count().collect()
    ]

    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < 150_000


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_logistic_regression_converges_to_minimum_loss(spark, request, root, tables):
    data_dir = request.getfixturevalue(tables)
    training_rows = load_usable_history(data_dir).query("not is_test")
    reference = ReferenceLogisticRegression(training_rows, training_rows.weight)
    model = LogisticModel.from_table(
        fitting.fit_logistic_regression(spark, data_dir, root.path)
    )

    terms = np.array([*model.coefficients, model.intercept])
    assert reference.loss(terms) == pytest.approx(
        reference.loss(reference.terms), rel=1e-5
    )
    assert all(
        coef == 0 for coef, std in zip(model.coefficients, model.deviations) if std == 0
    )
    assert (
        LogisticModel.from_table(fitting.TrainingRun(root).model(LOGISTIC).read())
        == model
    )


@pytest.mark.parametrize("entries", [0, 20], ids=["no rows", "one label"])
def test_skips_training_evaluation_and_promotion_without_both_labels(
    spark, tmp_path, entries
):
    history = [
        make_history_row(entry_id, batch_no=entry_id % 2) for entry_id in range(entries)
    ]
    data_dir = write_tables(tmp_path, cleaned_history=history, saved_weights=weights())

    assert fitting.fit_logistic_regression(spark, data_dir).isEmpty()
    assert retraining.backtest_by_batch(spark, data_dir).isEmpty()
    assert retraining.retrain_and_promote(spark, data_dir).first()[1:] == (
        None,
        None,
        False,
    )
    assert {
        row[-2:] for row in tuning.cross_validate_logistic(spark, data_dir).collect()
    } == {(None, False)}


def test_forest_rejects_empty_input_but_accepts_single_label(spark):
    with pytest.raises(ValueError, match="no usable rows"):
        TreeModel.fit_forest(
            TrainingSet.of(count_patterns(frame(spark, "cleaned_history", [])))
        )

    attended = frame(spark, "cleaned_history", [make_history_row(1)])
    predictions = TreeModel.fit_forest(
        TrainingSet.of(count_patterns(attended))
    ).predict(attended, "entry_id")
    assert [row.probability for row in predictions.collect()] == [[1, 0]]


@pytest.mark.job("export_to_best_model")
def test_end_to_end_run_selects_best_model(spark, small_dir, result, outputs):
    models = result.set_index("model_name").loc[list(MODEL_NAMES)]
    workflow = Workflow(outputs / "export_to_best_model")
    export = (
        read_table(spark, small_dir, "appointments")
        .orderBy("line_id")
        .select("appointment_id", "age")
        .collect()
    )
    valid_keys = {
        (index // 10_000, row.appointment_id)
        for index, row in enumerate(export)
        if row.age in range(116)
    }
    usable_rows = prepare_usable_rows(workflow.runs.history.read().toArrow())
    train = usable_rows[~usable_rows.is_test]
    test = usable_rows[usable_rows.is_test]
    counts = models[["history_rows", "train_rows", "test_rows", "test_positives"]]

    assert counts.drop_duplicates().to_numpy().tolist() == [
        [len(valid_keys), len(train), len(test), test.label.sum()]
    ]
    assert (models.auc_roc > ReferenceLogisticRegression(train).auc(test) - 0.04).all()
    assert models.weighted_recall.to_numpy() == pytest.approx(
        models.accuracy.to_numpy()
    )
    assert models.index[models.is_best].tolist() == [models.auc_roc.idxmax()]

    assert workflow.ingest().isEmpty()
    assert (
        dict(workflow.evaluate().select("model_name", "auc_roc").collect())
        == models.auc_roc.to_dict()
    )


@pytest.mark.job("export_to_best_model")
@pytest.mark.parametrize("name", MODEL_NAMES)
def test_saved_model_reproduces_stored_predictions(result, outputs, name):
    workflow = Workflow(outputs / "export_to_best_model")
    predictions = workflow.training.predictions.read([name]).select(
        "entry_id", "probability"
    )
    test_rows = workflow.runs.history.read().join(predictions, "entry_id", "left_semi")
    rescored = (
        workflow.training.load(name)
        .predict(test_rows, "entry_id")
        .select(*predictions.columns)
    )
    assert dict(rescored.collect()) == dict(predictions.collect())


@pytest.mark.job("export_to_best_model")
def test_best_model_scores_new_bookings(spark, result, outputs):
    bookings = frame(
        spark,
        "appointments",
        [booking(1, no_show=None), booking(2, no_show="Yes"), booking(3, age=-1)],
    )
    first, second = (
        Workflow(outputs / "export_to_best_model")
        .score(bookings)
        .orderBy("line_id")
        .collect()
    )
    assert (first.is_open, second.is_open) == (True, False)
    assert 0 < first.probability == second.probability < 1


@pytest.mark.job("score_export_with_best_model")
def test_reloaded_best_model_reproduces_stored_probabilities(result, outputs):
    workflow = Workflow(outputs / "score_export_with_best_model")
    auc_by_model = {name: result[f"auc_{name}"].unique().item() for name in MODEL_NAMES}
    best_model_name = result.model_name.unique().item()
    assert best_model_name == max(auc_by_model, key=auc_by_model.get)

    history = workflow.runs.history.read().drop("label")
    predictions = (
        workflow.training.predictions.read([best_model_name])
        .join(history, "entry_id")
        .toPandas()
    )
    probabilities = predictions.probability.str[1]
    assert set(zip(predictions.appointment_id, probabilities)) <= set(
        zip(result.appointment_id, result.probability)
    )
    assert auc(predictions.label, probabilities) == pytest.approx(
        auc_by_model[best_model_name], abs=1e-4
    )


@pytest.mark.job("score_export_with_best_model")
def test_logistic_model_loads_and_scores_as_spark_ml_pipeline(result, outputs):
    workflow = Workflow(outputs / "score_export_with_best_model")
    predictions = workflow.training.predictions.read([LOGISTIC]).selectExpr(
        "entry_id", "probability AS stored"
    )
    pipeline = PipelineModel.load(
        workflow.training.model(fitting.LOGISTIC_PIPELINE).current().path
    )
    rescored = pipeline.transform(
        workflow.runs.history.read().join(predictions, "entry_id")
    ).toPandas()
    np.testing.assert_allclose(
        rescored.probability.tolist(), rescored.stored.tolist(), atol=1e-12
    )


@pytest.mark.job("score_export_with_best_model")
def test_failed_fit_keeps_last_completed_training_run_active(
    spark, tiny_dir, result, outputs, root, monkeypatch
):
    completed_run_dir = outputs / "score_export_with_best_model"
    shutil.copytree(
        completed_run_dir.path, root.path, ignore=shutil.ignore_patterns("comparison")
    )
    workflow = Workflow(root)
    original_fits = fitting.usual_fits
    previous_model = workflow.training.load(LOGISTIC)

    def raise_memory_error():
        raise MemoryError

    def get_failing_fits(split: Split) -> dict:
        """Inject failures on the main thread only, since other jobs may be training in background threads."""
        return original_fits(split) | (
            {FOREST: raise_memory_error, BOOSTED: raise_memory_error}
            if current_thread() is main_thread()
            else {}
        )

    monkeypatch.setattr(fitting, "usual_fits", get_failing_fits)
    with pytest.raises(MemoryError):
        workflow.training.run(read_table(spark, tiny_dir, "cleaned_history"))

    assert workflow.training.model(LOGISTIC).numbers() == [1, 2]
    assert workflow.training.load(LOGISTIC) == previous_model
    auc_by_model = dict(workflow.evaluate().select("model_name", "auc_roc").collect())
    assert auc_by_model == pytest.approx(
        {name: result[f"auc_{name}"][0] for name in MODEL_NAMES}
    )


@pytest.mark.job("train_three_models")
def test_training_job_saves_three_valid_models_and_reports(
    result, outputs, train, held_out
):
    assert set(result.model_name) == set(MODEL_NAMES)
    for _, predictions in result.groupby("model_name"):
        assert_valid_predictions(predictions, train, held_out)
        assert predictions.sort_values(
            ["raw_score", "entry_id"]
        ).probability.is_monotonic_increasing

    training_run = fitting.TrainingRun(outputs / "train_three_models")
    forest, boosted = (
        TreeModel.load(training_run.model(name)).pipeline.stages[-1]
        for name in (FOREST, BOOSTED)
    )
    assert [
        (model.getNumTrees, model.getMaxDepth()) for model in (forest, boosted)
    ] == [(100, 10), (50, 5)]

    summary = training_run.summary.read().first()
    assert (summary.train_rows, summary.test_rows) == (len(train), len(held_out))
    assert training_run.importances.read().count() == 2 * len(FEATURES)


@pytest.mark.job("tree_feature_importances")
def test_most_correlated_feature_ranks_high_in_both_ensembles(result, train):
    most_correlated_feature = train[list(FEATURES)].corrwith(train.label).abs().idxmax()

    assert set(result.model_name) == {FOREST, BOOSTED}
    for _, importances in result.sort_values("importance_rank").groupby("model_name"):
        assert importances.importance_rank.tolist() == list(range(1, len(FEATURES) + 1))
        assert importances.importance.is_monotonic_decreasing
        assert importances.importance.sum() == pytest.approx(1)
        assert most_correlated_feature in importances.feature.head(3).tolist()


@pytest.mark.job("train_weighted_boosting")
def test_weighted_boosting_balances_classes(result, train, held_out):
    predictions = result.sort_values("entry_id")
    assert_valid_predictions(predictions, train, held_out)
    assert 0.42 < np.average(predictions.probability, weights=held_out.weight) < 0.58


@pytest.mark.job("boosting_round_losses")
def test_boosting_loss_decreases_and_beats_baseline(result, train, held_out):
    losses = result.set_index("round_no").sort_index()
    base_rate = train.label.mean()
    reference = ReferenceLogisticRegression(train, weights=np.ones(len(train)))

    assert losses.index.tolist() == list(range(1, 51))
    assert losses.train_loss[50] < losses.train_loss[1]
    assert losses.index[losses.is_best].tolist() == [losses.test_loss.idxmin()]
    assert losses.test_loss.min() == pytest.approx(
        log_loss(held_out.label, reference.margins(held_out)), abs=0.04
    )
    assert losses.baseline_loss.to_numpy() == pytest.approx(
        log_loss(held_out.label, np.log(base_rate / (1 - base_rate)))
    )
    assert losses.test_loss.min() < losses.baseline_loss[1]


@pytest.mark.job("score_export_with_reloaded_model")
def test_reloaded_forest_scores_every_complete_export_row(
    spark, small_dir, result, outputs, rows
):
    export = (
        read_table(spark, small_dir, "appointments")
        .select("line_id", "no_show", *cleaned_columns())
        .toPandas()
    )
    scorable = export[export.age.between(0, 115)].dropna(subset=list(FEATURES))
    scored = scorable.merge(result, on="line_id", validate="one_to_one")
    labeled = scored[scored.no_show.isin(["Yes", "No"])]
    report = VersionedOutput(
        outputs / "score_export_with_reloaded_model" / "reports" / "scoring"
    ).read()

    assert len(scored) == len(result) == len(scorable)
    assert (scored.is_open == scored.no_show.isna()).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert (scored.groupby(list(FEATURES)).probability.nunique() == 1).all()
    assert (
        auc(labeled.label, labeled.probability)
        > ReferenceLogisticRegression(rows).auc(labeled) - 0.04
    )
    assert report.collect() == [(len(export), len(export) - len(scorable))]


@pytest.mark.job("cross_validate_logistic")
def test_cross_validation_matches_reference_models(result, train):
    cv_results = result.set_index("setting_no").sort_index()
    fold = train.bucket % 3

    assert cv_results.strength.tolist() == [0.001, 0.01, 0.1] * 2
    assert cv_results.l1_share.tolist() == [0, 0, 0, 0.5, 0.5, 0.5]
    assert (cv_results.row_count == len(train)).all()
    assert cv_results.index[cv_results.is_best].tolist() == [
        cv_results.mean_auc.idxmax()
    ]
    for candidate in cv_results.itertuples():
        models = (
            ReferenceLogisticRegression(
                train[fold != k],
                strength=candidate.strength,
                l1_share=candidate.l1_share,
            )
            for k in range(3)
        )
        fold_aucs = [model.auc(train[fold == k]) for k, model in enumerate(models)]
        assert candidate.mean_auc == pytest.approx(np.mean(fold_aucs), abs=0.001)


@pytest.mark.job("tune_forest_depth")
def test_forest_train_auc_increases_with_depth_and_best_depth_generalizes(
    result, train
):
    depth_metrics = result.set_index("max_depth").sort_index()
    training_rows = train[train.bucket < 60]
    validation_rows = train[train.bucket >= 60]

    assert depth_metrics.index.tolist() == [4, 7, 10]
    assert set(zip(depth_metrics.train_rows, depth_metrics.validation_rows)) == {
        (len(training_rows), len(validation_rows))
    }
    assert depth_metrics.train_auc.is_monotonic_increasing
    assert depth_metrics.index[depth_metrics.is_best].tolist() == [
        depth_metrics.validation_auc.idxmax()
    ]
    assert (
        depth_metrics.validation_auc.max()
        > ReferenceLogisticRegression(training_rows).auc(validation_rows) - 0.04
    )


@pytest.mark.job("backtest_by_batch")
def test_backtest_trains_on_prior_batches_and_tests_on_new_appointments(result, rows):
    assert sorted(result.batch_no) == sorted(set(rows.batch_no))[1:]
    for batch_no, *counts, auc_roc in result.itertuples(index=False):
        prior_rows = rows[rows.batch_no < batch_no]
        new_rows = rows[
            (rows.batch_no == batch_no)
            & ~rows.appointment_id.isin(prior_rows.appointment_id)
        ]
        assert counts == [len(prior_rows), len(new_rows), new_rows.label.sum()]
        assert auc_roc == pytest.approx(
            ReferenceLogisticRegression(prior_rows).auc(new_rows), abs=0.001
        )


def test_promotes_better_model_once_and_retains_previous_version(
    spark, small_dir, root, train, held_out
):
    model_store = VersionedOutput(root)
    baseline = LogisticModel.from_table(
        model_store.replace(frame(spark, "saved_weights", weights()))
    )
    history = read_table(spark, small_dir, "cleaned_history")
    first, second = (
        retraining.promote_if_better(history, model_store).first() for _ in range(2)
    )
    baseline_scores = (held_out[list(FEATURES)] * baseline.slopes()).sum(axis=1)

    assert first.test_rows == len(held_out)
    assert first.stored_auc == pytest.approx(auc(held_out.label, baseline_scores))
    assert first.retrained_auc == pytest.approx(
        ReferenceLogisticRegression(train).auc(held_out), abs=0.001
    )
    assert (first.promoted, second.promoted, second.stored_auc) == (
        True,
        False,
        first.retrained_auc,
    )
    assert model_store.numbers() == [1, 2]
    assert LogisticModel.from_table(model_store.read(1)) == baseline
