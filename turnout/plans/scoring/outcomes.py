"""Monitor the saved model by comparing scores for open appointments with their actual outcomes."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from turnout.functions.features import cleaned_columns, is_scorable, outcome
from turnout.functions.numbers import sigmoid
from turnout.models.logistic import LogisticModel
from turnout.operators.dedupe import first_per_key
from turnout.plans.evaluation.comparison import compare_models
from turnout.schema import LOGISTIC
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import read_table

log = logging.getLogger(__name__)


def score_and_join_outcomes(exports: DataFrame, model: LogisticModel) -> DataFrame:
    """Score each appointment in the first export where it is open and scorable, and add its first later outcome.

    Rows are deduplicated to the first per appointment and export, so an appointment has at most one row per export.
    ``outcome_export`` and ``label`` are null until a later export records a Yes or No outcome.
    """
    cleaned_df = exports.filter(isnotnull("appointment_id")).select(
        "export_no", "line_id", "no_show", *cleaned_columns()
    )
    margin = when(isnull("no_show") & is_scorable(), model.margin())
    scored_df = cleaned_df.select(
        "appointment_id",
        "export_no",
        "line_id",
        margin.alias("margin"),
        outcome().alias("label"),
    )
    deduped_df = first_per_key(scored_df, ["appointment_id", "export_no"], "line_id")

    scorable_export_no = when(isnotnull("margin"), col("export_no"))
    timeline_df = deduped_df.withColumn(
        "scored_export",
        F.min(scorable_export_no).over(Window.partitionBy("appointment_id")),
    )
    labeled_export_no = when(isnotnull("label"), col("export_no"))
    first_margin = min_by("margin", "export_no")
    return (
        timeline_df.filter("export_no >= scored_export")
        .groupBy("appointment_id", "scored_export")
        .agg(
            sigmoid(first_margin).alias("probability"),
            (first_margin > 0).cast("int").alias("prediction"),
            F.min(labeled_export_no).alias("outcome_export"),
            min_by("label", labeled_export_no).alias("label"),
        )
    )


def match_scores_to_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the open appointments in ``export_rows`` using ``saved_weights`` and match each to its later outcome.

    ``reports/pending`` counts scores with no outcome yet, and ``reports/metrics`` holds the metrics for the rest.
    """
    root = resolve_output_folder(spark, out_dir, "outcomes")
    model = LogisticModel.from_table(read_table(spark, data_dir, "saved_weights"))
    exports = read_table(spark, data_dir, "export_rows")
    matched_df = VersionedOutput(root / "outcomes").replace(
        score_and_join_outcomes(exports, model)
    )

    counts = matched_df.agg(
        count("*").alias("scores"), count_if(isnull("label")).alias("pending_scores")
    )
    log.info(
        "of %d scores, %d lack an outcome",
        *VersionedOutput(root / "reports" / "pending").replace(counts).first()
    )
    raw_prediction = array(1 - col("probability"), "probability")
    metrics = compare_models(
        matched_df.withColumns(
            {"model_name": lit(LOGISTIC), "raw_prediction": raw_prediction}
        )
    )
    VersionedOutput(root / "reports" / "metrics").replace(
        metrics.drop("gain_over_worst", "is_best")
    )
    return matched_df
