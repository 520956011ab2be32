"""End-to-end workflow from a raw export to model selection and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from turnout.metrics.confusion import CONFUSION_CELLS
from turnout.models.training_set import NoUsableRowsError
from turnout.plans.evaluation.comparison import compare_models
from turnout.plans.ingest.runs import Ingest
from turnout.plans.ingest.uploads import filter_accepted_lines
from turnout.plans.quality.validation import quarantine_invalid_rows
from turnout.plans.scoring.reminders import score_export
from turnout.plans.training.fitting import TrainingRun
from turnout.sources.chunks import (
    CHUNK_ROWS,
    require_complete_export,
    with_line_ids,
    write_chunks,
)
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.records import parse_csv, scan_csv
from turnout.sources.tables import create_local_dataframe, read_table, staging_area

_ROW_COUNT_COLUMNS = ("history_rows", "train_rows", "test_rows", "test_positives")
_BEST_SCORES_SCHEMA = (
    "line_id bigint, appointment_id bigint, is_open boolean, model_name string, auc_logistic_regression double,"
    " auc_random_forest double, auc_gbt double, probability double, prediction int"
)


class Workflow:
    """Pipeline stages that share state only through files under ``root``, so each can be rerun independently."""

    def __init__(self, root: Location, *, strict: bool = False, **ingest_settings):
        """See ``Ingest`` for the supported ``ingest_settings``.

        :param strict: quarantine rows that fail a validation rule instead of applying best-effort cleaning.
            For example, an open appointment is then not counted as attended.
        """
        self.root = root
        self.strict = strict
        self.chunks = root / "chunks"
        self.runs = Ingest(root, **ingest_settings)
        self.training = TrainingRun(root)
        self.comparison = VersionedOutput(root / "reports" / "comparison")

    def split(self, export: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
        """Split an export into CSV chunks and return their manifest."""
        return write_chunks(export, self.chunks, chunk_rows)

    def ingest(self) -> DataFrame:
        """Append the chunks' new and modified rows to the history, and return them.

        The chunks may be produced by any tool. Malformed records are written to ``rejected_lines``.
        """
        require_complete_export(self.chunks)
        with staging_area(self.root.spark) as materializer:
            parsed = with_line_ids(parse_csv(scan_csv(self.chunks), materializer))
            if not self.strict:
                return self.runs.run_parsed(parsed)
            valid_rows, _ = quarantine_invalid_rows(
                filter_accepted_lines(parsed, self.root, materializer), self.root
            )
        return self.runs.run_unless_empty(valid_rows)

    def train(self) -> DataFrame:
        """Train the three models on the stored history, and return the training report."""
        self.training.run(self.runs.history.read())
        return self.training.summary.read()

    def evaluate(self) -> DataFrame:
        """Compare the models from the latest completed training run using their stored test predictions."""
        run_no = self.training.last_run()
        return self.comparison.replace(
            compare_models(self.training.predictions.read(version=run_no)), run_no
        )

    def run(self, export: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
        """Split, ingest, train and evaluate, stopping at the first stage that fails."""
        self.split(export, chunk_rows)
        self.ingest()
        self.train()
        return self.evaluate()

    def score(self, export: DataFrame) -> DataFrame:
        """Score an export with the best saved model from the latest evaluation."""
        best = self.comparison.read().filter("is_best").first()
        if best is None:
            raise ValueError(
                "no model is best, because the test rows did not hold both labels"
            )
        return score_export(
            export,
            self.training.load(best.model_name, self.comparison.last()),
            self.root,
        )


def export_to_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``appointments`` into chunks, ingest them, train and evaluate three models, and flag the best."""
    workflow = Workflow(resolve_output_folder(spark, out_dir, "workflow"))
    comparison = workflow.run(read_table(spark, data_dir, "appointments")).drop(
        *CONFUSION_CELLS, "gain_over_worst"
    )
    summary = workflow.training.summary.read().first()
    count_columns = (
        lit(summary[name]).cast("bigint").alias(name) for name in _ROW_COUNT_COLUMNS
    )
    return comparison.select("model_name", *count_columns, *comparison.columns[1:])


def score_export_with_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full workflow on ``appointments``, then load the best model and score the appointments with it.

    Return an empty DataFrame unless the training set and test set each contain both classes.
    """
    workflow = Workflow(resolve_output_folder(spark, out_dir, "workflow"))
    export = read_table(spark, data_dir, "appointments")
    empty_df = create_local_dataframe(spark, [], _BEST_SCORES_SCHEMA)
    try:
        metrics = workflow.run(export).collect()
    except NoUsableRowsError:
        return empty_df
    summary = workflow.training.summary.read().first()
    best_models = [row.model_name for row in metrics if row.is_best]
    if (
        not best_models
        or not 0 < summary.missed_rows - summary.test_positives < summary.train_rows
    ):
        return empty_df
    aucs = {f"auc_{row.model_name}": lit(row.auc_roc) for row in metrics}
    return (
        workflow.score(export)
        .withColumns({"model_name": lit(best_models[0]), **aucs})
        .select(empty_df.columns)
    )
