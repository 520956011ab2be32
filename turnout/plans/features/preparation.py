"""Tables of class weights, train/test splits and scaled feature vectors for externally trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, when

from turnout.functions.splits import TEST, TRAIN, split_bucket, split_name
from turnout.models.training_set import TrainingSet, is_usable, count_training_patterns
from turnout.operators.bounded import collect_at_most
from turnout.operators.lookups import skew_aware_join
from turnout.schema import FEATURES
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput, publish_by_destination
from turnout.sources.tables import create_local_dataframe, read_table

MAX_CLASSES = 1_000


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add ``class_rows`` and a balanced ``class_weight`` that gives each observed label the same total weight."""
    counts = dict(collect_at_most(df.groupBy("label").count(), MAX_CLASSES, "labels"))
    weights = create_local_dataframe(
        df.sparkSession,
        [
            (label, count, sum(counts.values()) / (len(counts) * count))
            for label, count in counts.items()
        ],
        "label int, class_rows bigint, class_weight double",
    )
    return df.join(broadcast(weights), "label").select(
        *df.columns, "class_rows", "class_weight"
    )


def with_split(history: DataFrame) -> DataFrame:
    """Add ``split_bucket`` and ``split_name``, assigning all versions of an appointment to the same split."""
    return history.withColumns(
        {"split_bucket": split_bucket(), "split_name": split_name()}
    )


def measure_split_leakage(export: DataFrame) -> DataFrame:
    """Assign patient-level and appointment-level splits, and count the training rows for each test row's patient."""
    splits = export.select(
        "line_id",
        "patient_id",
        split_name("patient_id").alias("patient_split"),
        split_name("appointment_id").alias("appointment_split"),
    )
    is_test = col("appointment_split") == TEST
    train_counts = splits.filter(~is_test).groupBy("patient_id").count()
    leaking_rows = coalesce(when(is_test, col("count")), lit(0))
    joined = skew_aware_join(splits, train_counts, ["patient_id"], spread_by="line_id")
    return joined.select(
        "line_id",
        "patient_split",
        "appointment_split",
        leaking_rows.alias("leaking_rows"),
    )


def build_scaled_vectors(history: DataFrame) -> DataFrame:
    """Build raw and scaled feature vectors for the usable rows.

    Each feature is divided by its training-set standard deviation, or set to 0 if that is 0.
    """
    stddevs = TrainingSet.of(count_training_patterns(history)).deviations
    scaled = (
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    )
    return history.filter(is_usable()).select(
        "entry_id",
        split_name().alias("split_name"),
        "label",
        array(*FEATURES).cast("array<double>").alias("features"),
        array(*scaled).alias("scaled_features"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights for ``cleaned_history`` to balance the minority no-show class with the attended class."""
    return with_class_weights(
        read_table(spark, data_dir, "cleaned_history").select("entry_id", "label")
    )


def train_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``cleaned_history`` 80/20 into the ``train`` and ``test`` tables and return each row's assignment."""
    root = resolve_output_folder(spark, out_dir, "split")
    history = with_split(read_table(spark, data_dir, "cleaned_history"))
    splits = publish_by_destination(
        history,
        col("split_name"),
        {split: VersionedOutput(root / split) for split in (TRAIN, TEST)},
    )
    return (
        splits[TRAIN]
        .unionByName(splits[TEST])
        .select("entry_id", "appointment_id", "split_bucket", "split_name")
    )


def patient_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``appointments`` by patient and measure the patient leakage of an appointment-level split."""
    return measure_split_leakage(read_table(spark, data_dir, "appointments"))


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``cleaned_history`` into model-agnostic feature vectors."""
    return build_scaled_vectors(read_table(spark, data_dir, "cleaned_history"))
