"""Stateless jobs that process a full export."""

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.features import cleaned_columns, has_valid_age
from turnout.operators.dedupe import first_per_key
from turnout.sources.chunks import write_chunks
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import read_table


def clean_export(export: DataFrame) -> DataFrame:
    """Clean the rows with a valid age and deduplicate across all files, keeping the first row per appointment."""
    cleaned = export.filter(has_valid_age()).select("line_id", *cleaned_columns())
    return first_per_key(cleaned, ["appointment_id"], "line_id")


def clean_appointments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full reload, replacing the ``cleaned`` table with the cleaned ``appointments``."""
    table = VersionedOutput(resolve_output_folder(spark, out_dir, "reload") / "cleaned")
    return table.replace(clean_export(read_table(spark, data_dir, "appointments")))


def split_export_into_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``appointments`` into CSV files of 10,000 rows in the ``chunks`` folder and return the file listing."""
    folder = resolve_output_folder(spark, out_dir, "split") / "chunks"
    return write_chunks(read_table(spark, data_dir, "appointments"), folder)
