"""Quarantine rows that cleaning would drop, encode incorrectly or leave unusable for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    nullif,
    split,
    when,
)

from turnout.functions.features import all_not_null, has_valid_age, outcome
from turnout.functions.times import is_valid_timestamp
from turnout.schema import FEMALE, FLAG_COLUMNS, MALE
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import VersionedOutput, publish_by_destination
from turnout.sources.tables import read_table


def rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its condition on a raw row. Conditions never evaluate to null."""
    return {
        "missing_id": col("appointment_id").isNull(),
        "bad_age": ~has_valid_age(),
        "bad_scheduled_day": ~is_valid_timestamp("scheduled_day"),
        "bad_appointment_day": ~is_valid_timestamp("appointment_day"),
        "missing_flag": ~all_not_null(*FLAG_COLUMNS),
        "unknown_gender": col("gender").isNull() | ~col("gender").isin(FEMALE, MALE),
        "unknown_outcome": outcome().isNull(),
    }


def with_reasons(export: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of rejection reasons that is null for valid rows."""
    # concat_ws followed by split drops nulls with codegen support, which filtering an array lacks.
    reasons_csv = concat_ws(
        ",",
        *(
            when(condition, reason)
            for reason, condition in rejection_conditions().items()
        )
    )
    return export.withColumn("reasons", split(nullif(reasons_csv, lit("")), ","))


def quarantine_invalid_rows(
    export: DataFrame, root: Location
) -> tuple[DataFrame, DataFrame]:
    """Route rows, unchanged, to the ``valid`` and ``quarantine`` tables, and return both persisted tables."""
    destination = when(isnull("reasons"), "valid").otherwise("quarantine")
    tables = {name: VersionedOutput(root / name) for name in ("valid", "quarantine")}
    published = publish_by_destination(with_reasons(export), destination, tables)
    return published["valid"].drop("reasons"), published["quarantine"]


def quarantine_invalid_appointments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``appointments`` into the ``valid`` and ``quarantine`` tables, and return one row per rule violation."""
    root = resolve_output_folder(spark, out_dir, "validation")
    _, quarantined_df = quarantine_invalid_rows(
        read_table(spark, data_dir, "appointments"), root
    )
    return quarantined_df.select(
        "line_id", explode("reasons").alias("reason"), "file_name", "appointment_id"
    )
