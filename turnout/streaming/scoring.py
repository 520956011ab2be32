"""Streaming inference and retraining for the logistic regression model."""

from math import nextafter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, isnull, least, lit, when
from pyspark.sql.types import StructType

from turnout.functions.features import cleaned_columns, is_scorable
from turnout.functions.numbers import sigmoid
from turnout.models.logistic import LogisticModel
from turnout.models.training_set import (
    TrainingSet,
    held_out,
    merge_pattern_counts,
    count_training_patterns,
)
from turnout.schema import CLEANED_COLUMNS, FEATURES
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import BatchTable, VersionedOutput, publish_by_destination
from turnout.sources.tables import read_table
from turnout.streaming.job import StreamJob

_SCORES_SCHEMA = "line_id bigint, appointment_id bigint, margin double, probability double, prediction int"


class BookingScorer(StreamJob):
    """Scores bookings and appends the results to ``scores``.

    Bookings with missing or invalid features are appended to ``unscored`` along with their ``features``.
    """

    def __init__(self, root: Location, model: LogisticModel):
        super().__init__(root)
        self.model = model
        self.scores = BatchTable(root / "scores")
        self.unscored = BatchTable(root / "unscored")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bookings_df = stream_df.select("line_id", *cleaned_columns()).select(
            "line_id",
            "appointment_id",
            when(is_scorable(), self.model.margin()).alias("margin"),
            when(~is_scorable(), array(*FEATURES)).alias("features"),
        )
        margin = col("margin")
        return bookings_df.withColumns(
            {"probability": sigmoid(margin), "prediction": (margin > 0).cast("int")}
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        destination = when(isnull("margin"), "unscored").otherwise("scores")
        publish_by_destination(
            batch_df,
            destination,
            {"scores": self.scores, "unscored": self.unscored},
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.scores.read(StructType.fromDDL(_SCORES_SCHEMA)).drop(BatchTable.key)


class ModelRetrainer(StreamJob):
    """Retrains the class-balanced logistic model after each micro-batch of cleaned rows and saves it as ``model``.

    The ``patterns`` table stores cumulative pattern counts for all training rows. Each fit is therefore
    equivalent to training on the full history, without rereading earlier batches.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        self.patterns = VersionedOutput(root / "patterns")
        self.models = VersionedOutput(root / "model")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        patterns_df = count_training_patterns(batch_df)
        if self.patterns.numbers():
            patterns_df = merge_pattern_counts(
                patterns_df.unionByName(self.patterns.read(schema=patterns_df.schema))
            )
        training_set = TrainingSet.of(self.patterns.replace(patterns_df, batch_id))
        if training_set.has_both_labels and not self.models.has(batch_id):
            LogisticModel.fit(training_set).save(self.models, batch_id)

    def latest_model(self) -> LogisticModel:
        """Return the latest saved model, or a constant-probability model until both labels have been seen."""
        if self.models.numbers():
            return LogisticModel.from_table(self.models.read())
        return LogisticModel.fit(TrainingSet.of(self.patterns.read()))


def stream_score_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score ``appointments`` as a stream using the model in ``saved_weights`` and return all scores."""
    model = LogisticModel.from_table(read_table(spark, data_dir, "saved_weights"))
    job = BookingScorer(resolve_output_folder(spark, out_dir, "stream-scores"), model)
    job.replay(
        read_table(spark, data_dir, "appointments").drop("patient_id", "neighbourhood"),
        "line_id",
    )
    return job.read()


def stream_refresh_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain on a stream of ``cleaned_history`` and score the held-out rows with the final model."""
    history_df = read_table(spark, data_dir, "cleaned_history").select(
        "entry_id", *CLEANED_COLUMNS
    )
    job = ModelRetrainer(resolve_output_folder(spark, out_dir, "stream-model"))
    job.replay(history_df, "entry_id")
    # Clamp to the open interval (0, 1), since extreme probabilities can round to exactly 0 or 1.
    raw_probability = sigmoid(job.latest_model().margin())
    probability = least(
        greatest(raw_probability, lit(nextafter(0, 1))), lit(nextafter(1, 0))
    )
    return held_out(history_df).select(
        "entry_id", "label", probability.alias("probability")
    )
