"""Prediction columns shared by all models, and the tables that store them."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, convert_timezone, lit, localtimestamp

from turnout.operators.lookups import skew_aware_join
from turnout.schema import MODEL_NAMES
from turnout.sources.folders import Location
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import materialize


def with_prediction_columns(
    rows: DataFrame, raw_prediction: Column, missed_probability: Column
) -> DataFrame:
    """Add ``raw_prediction``, ``probability`` and ``prediction``, which is 1 if ``missed_probability`` exceeds 0.5."""
    probability = col("probability")
    rows = rows.withColumns(
        {"raw_prediction": raw_prediction, "probability": missed_probability}
    )
    return rows.withColumns(
        {
            "probability": array(1 - probability, probability),
            "prediction": (probability > 0.5).cast("double"),
        }
    )


def score_distinct_inputs(
    rows: DataFrame,
    input_columns: Sequence[str],
    spread_by: str,
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an expensive ``score_fn`` once per distinct combination of ``input_columns`` and join the result back."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    # Patterns are few but expensive to score, so repartition across all cores.
    # Sort so that adjacent rows follow the same tree paths.
    patterns = (
        rows.select(*input_columns)
        .distinct()
        .repartition(num_partitions, *input_columns)
        .sortWithinPartitions(*input_columns)
    )
    return skew_aware_join(
        rows, materialize(score_fn(patterns)), input_columns, spread_by, how="inner"
    )


def missed_probability() -> Column:
    return col("probability")[1].alias("probability")


def predicted_label() -> Column:
    return col("prediction").cast("int")


class PredictionTables:
    """Reads and writes one prediction table per model, using the schema that the evaluation jobs expect."""

    def __init__(self, folder: Location):
        self.folder = folder

    def replace(
        self, model_name: str, scored: DataFrame, version: int | None = None
    ) -> DataFrame:
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        predictions = scored.select(
            "entry_id",
            lit(model_name).alias("model_name"),
            now.alias("scored_at"),
            "label",
            "prediction",
            "probability",
            "raw_prediction",
        )
        return VersionedOutput(self.folder / model_name).replace(predictions, version)

    def read(
        self, model_names: Sequence[str] = MODEL_NAMES, version: int | None = None
    ) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (VersionedOutput(self.folder / name).read(version) for name in model_names),
        )
