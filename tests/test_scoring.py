"""Tests that compare tree ensemble scoring with simpler reference implementations."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tests.brute_force import log_loss
from tests.comparing import assert_same_rows, run_sql
from turnout.models import node_tables
from turnout.models.ensembles import TreeModel
from turnout.models.training_set import (
    UNWEIGHTED,
    TrainingSet,
    is_usable,
    count_patterns,
)
from turnout.plans.scoring.stored_trees import (
    explain_tree_scores,
    score_with_saved_trees,
)
from turnout.sources.tables import read_table
from turnout.statements import load_statements


@pytest.mark.parametrize(
    ("learner", "size"),
    [(RandomForestClassifier, "numTrees"), (GBTClassifier, "maxIter")],
)
def test_per_pattern_scoring_matches_per_row_scoring(
    spark, awkward_dir, as_if_large, learner, size
):
    history_df = read_table(spark, awkward_dir, "cleaned_history").where(is_usable())
    model = TreeModel.fit(
        learner(maxDepth=3, **{size: 3}),
        TrainingSet.of(count_patterns(history_df)),
        UNWEIGHTED,
    )
    by_pattern, by_row = (
        scored_df.orderBy("entry_id").toPandas()
        for scored_df in (
            model.predict(history_df, "entry_id"),
            model.pipeline.transform(history_df),
        )
    )

    assert (
        " in {" not in model.pipeline.stages[-1].toDebugString
    ), "all splits should be thresholds"
    assert by_pattern[["entry_id", "prediction"]].equals(
        by_row[["entry_id", "prediction"]]
    )
    np.testing.assert_allclose(
        by_pattern.probability.tolist(), by_row.probability.tolist(), atol=1e-12
    )
    np.testing.assert_allclose(
        by_pattern.raw_prediction.tolist(), by_row.rawPrediction.tolist(), atol=1e-12
    )


def test_loss_over_patterns_matches_mean_log_loss_over_rows(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "cleaned_history").where(is_usable())
    training_set = TrainingSet.of(count_patterns(history_df))
    model = TreeModel.fit(
        GBTClassifier(maxDepth=2, maxIter=2), training_set, UNWEIGHTED
    )
    scored_pdf = model.predict(history_df, "entry_id").toPandas()
    prob = scored_pdf.probability.str[1].astype(float)
    assert model.losses_by_round(training_set)[-1] == pytest.approx(
        log_loss(scored_pdf.label, np.log(prob / (1 - prob)))
    )


@pytest.mark.parametrize("job", [score_with_saved_trees, explain_tree_scores])
def test_ensembles_exceeding_broadcast_limit_are_scored_in_multiple_passes(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(node_tables, "MAX_NODES_PER_PASS", 70)
    expected = run_sql(load_statements()[job.__name__], awkward_dir)
    assert_same_rows(job(spark, awkward_dir).toArrow(), expected)
