"""Scoring and explanations from tree ensembles stored as a node table, without retraining."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from turnout.functions.features import all_not_null
from turnout.models.node_tables import (
    EFFECT_COLUMNS,
    StoredEnsemble,
    compute_feature_importances,
)
from turnout.models.predictions import (
    PredictionTables,
    missed_probability,
    predicted_label,
)
from turnout.operators.execution import run_in_parallel
from turnout.plans.training.fitting import rank_importances
from turnout.schema import FEATURES
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import create_local_dataframe, read_table


def score_with_saved_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score ``cleaned_history`` with each model in ``saved_trees`` and write the results to ``predictions/<name>``."""
    tables = PredictionTables(
        resolve_output_folder(spark, out_dir, "scoring") / "predictions"
    )
    history_df = read_table(spark, data_dir, "cleaned_history").filter(
        all_not_null(*FEATURES)
    )

    def score(ensemble: StoredEnsemble) -> DataFrame:
        predictions = tables.replace(
            ensemble.name, ensemble.predict(history_df, "entry_id")
        )
        return predictions.select(
            "model_name", "entry_id", missed_probability(), predicted_label()
        )

    ensembles = StoredEnsemble.all_in(read_table(spark, data_dir, "saved_trees"))
    empty_df = create_local_dataframe(
        spark,
        [],
        "model_name string, entry_id bigint, probability double, prediction int",
    )
    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, (partial(score, e) for e in ensembles)),
        empty_df,
    )


def explain_tree_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each ``saved_trees`` model's feature contributions for ``cleaned_history`` to ``explanations/<name>``."""
    folder = resolve_output_folder(spark, out_dir, "explaining") / "explanations"
    history_df = read_table(spark, data_dir, "cleaned_history").filter(
        all_not_null(*FEATURES)
    )
    score_cols = ("base_score", *EFFECT_COLUMNS, "score")

    def explain(ensemble: StoredEnsemble) -> DataFrame:
        explanations = ensemble.explain(history_df, "entry_id").withColumn(
            "model_name", lit(ensemble.name)
        )
        return VersionedOutput(folder / ensemble.name).replace(
            explanations.select("model_name", "entry_id", *score_cols)
        )

    ensembles = StoredEnsemble.all_in(read_table(spark, data_dir, "saved_trees"))
    empty_df = create_local_dataframe(
        spark,
        [],
        f"model_name string, entry_id bigint, {' double, '.join(score_cols)} double",
    )
    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, (partial(explain, e) for e in ensembles)),
        empty_df,
    )


def saved_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for each model in ``saved_trees``."""
    return rank_importances(
        compute_feature_importances(read_table(spark, data_dir, "saved_trees"))
    )
