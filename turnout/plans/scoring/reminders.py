"""Score a raw export to prioritize appointment reminders."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from turnout.functions.features import (
    all_not_null,
    cleaned_columns,
    has_valid_age,
    is_scorable,
)
from turnout.functions.numbers import sigmoid
from turnout.functions.times import utc_date
from turnout.models.ensembles import TreeModel
from turnout.models.logistic import LogisticModel
from turnout.models.predictions import missed_probability, predicted_label
from turnout.models.training_set import TrainingSet, count_patterns
from turnout.operators.execution import run_in_parallel
from turnout.operators.running import with_row_numbers
from turnout.plans.appointments import get_first_rows
from turnout.schema import FEATURES
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import materialize, read_table, staged

log = logging.getLogger(__name__)


def score_export(
    export: DataFrame, model: LogisticModel | TreeModel, root: Location
) -> DataFrame:
    """Write and return the ``scores`` table, and record the number of unscorable rows in ``reports/scoring``."""
    cleaned_df = export.select(
        "line_id", isnull("no_show").alias("is_open"), *cleaned_columns()
    ).drop("label")
    with staged(cleaned_df) as staged_df:

        def write_scores() -> DataFrame:
            scored_df = model.predict(staged_df.filter(is_scorable()), "line_id")
            scores = scored_df.select(
                "line_id",
                "appointment_id",
                "is_open",
                missed_probability(),
                predicted_label(),
            )
            return VersionedOutput(root / "scores").replace(scores)

        counts = staged_df.agg(
            count("*").alias("export_rows"),
            count_if(~is_scorable()).alias("unscored_rows"),
        )
        write_report = partial(
            VersionedOutput(root / "reports" / "scoring").replace, counts
        )
        scores, report_df = run_in_parallel(root.spark, [write_scores, write_report])
    log.info("of %d rows, %d could not be scored", *report_df.first())
    return scores


def call_list(
    export: DataFrame, model: LogisticModel, appointments_per_call: int = 10
) -> DataFrame:
    """Return the highest-risk ``1 / appointments_per_call`` of each day's open, scorable appointments, rounded up."""
    cleaned_df = export.filter(has_valid_age()).select(
        "line_id",
        "patient_id",
        "no_show",
        utc_date("appointment_day").alias("appointment_date"),
        *cleaned_columns(),
    )
    # Keep each appointment's first row even if a later one is open or complete. Ineligible rows shuffle only their IDs.
    payload = struct("patient_id", "appointment_date", model.margin().alias("margin"))
    deduped_df = get_first_rows(
        cleaned_df,
        when(isnull("no_show") & all_not_null(*FEATURES), payload).alias("open"),
    )
    candidates = materialize(
        deduped_df.filter(isnotnull("open")).select("appointment_id", "open.*")
    )

    ranked_df = with_row_numbers(
        candidates, ["appointment_date"], [-col("margin"), col("appointment_id")]
    )
    return ranked_df.filter(
        (col("row_no") - 1) * appointments_per_call < col("group_rows")
    ).select(
        "appointment_id",
        "appointment_date",
        col("row_no").alias("call_rank"),
        "patient_id",
        sigmoid(col("margin")).alias("probability"),
    )


def score_export_with_reloaded_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on all of ``cleaned_history``, save and reload it, then score ``appointments``."""
    root = resolve_output_folder(spark, out_dir, "scoring")
    model_store = VersionedOutput(root / "models" / "full_forest")
    history_df = read_table(spark, data_dir, "cleaned_history").filter(
        all_not_null(*FEATURES)
    )
    TreeModel.fit_forest(TrainingSet.of(materialize(count_patterns(history_df)))).save(
        model_store
    )
    return score_export(
        read_table(spark, data_dir, "appointments"), TreeModel.load(model_store), root
    )


def reminder_call_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``call_list`` with each day's highest-risk 10% of open ``appointments``, using ``saved_weights``."""
    model = LogisticModel.from_table(read_table(spark, data_dir, "saved_weights"))
    table = VersionedOutput(
        resolve_output_folder(spark, out_dir, "reminders") / "call_list"
    )
    return table.replace(call_list(read_table(spark, data_dir, "appointments"), model))
