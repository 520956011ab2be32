"""Test that every job that fits a random forest bounds the size of its training partitions."""

import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import spark_partition_id

from turnout.catalog import jobs
from turnout.models import training_set

FOREST_JOBS = [
    "export_to_best_model",
    "score_export_with_best_model",
    "score_export_with_reloaded_model",
    "train_three_models",
    "tree_feature_importances",
    "tune_forest_depth",
]
ROWS_PER_TASK = 150


class LearnerInvoked(Exception):
    """Raised to stop a job once an estimator receives its training data."""


@pytest.mark.parametrize("name", FOREST_JOBS)
def test_forest_training_partition_sizes_are_bounded(
    spark, tiny_dir, monkeypatch, name
):
    partition_sizes = []

    def record_partition_sizes(estimator, df, params=None):
        if isinstance(estimator, RandomForestClassifier):
            partition_sizes.extend(
                [
                    row["count"]
                    for row in df.groupBy(spark_partition_id()).count().collect()
                ]
            )
        raise LearnerInvoked

    monkeypatch.setattr(Estimator, "fit", record_partition_sizes)
    monkeypatch.setattr(training_set, "MAX_FOREST_ROWS_PER_TASK", ROWS_PER_TASK)
    with pytest.raises(LearnerInvoked):
        jobs()[name](spark, tiny_dir)

    assert sum(partition_sizes) > 3 * ROWS_PER_TASK
    assert max(partition_sizes) < 1.5 * ROWS_PER_TASK
