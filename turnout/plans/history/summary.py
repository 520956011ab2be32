"""Summaries and previews of the batches appended to the history."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import create_local_dataframe, read_table

log = logging.getLogger(__name__)


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, data type, total row count and null count."""
    counts = df.agg(
        count("*").alias("rows"), array(*map(count, df.columns)).alias("filled")
    )
    column_profiles = (
        struct(
            lit(index + 1).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            col("rows").alias("row_count"),
            (col("rows") - col("filled")[index]).alias("null_count"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return counts.select(inline(array(*column_profiles)))


def latest_batch_head(history: DataFrame, row_count: int = 5) -> DataFrame:
    """Return the first ``row_count`` entries of the latest batch."""
    latest_batch_no = history.agg(F.max("batch_no")).first()[0]
    return (
        history.filter(col("batch_no") == latest_batch_no)
        .orderBy("entry_id")
        .limit(row_count)
    )


def compute_label_balance(history: DataFrame) -> DataFrame:
    """Compute the row count, share of the batch and cumulative row count per batch and label."""
    counts = history.groupBy("batch_no").agg(
        count("*").alias("rows"), F.sum("label").alias("missed")
    )
    label_counts = counts.selectExpr(
        "batch_no",
        "rows",
        "stack(2, 0, rows - missed, 1, missed) AS (label, row_count)",
    )
    return label_counts.select(
        "batch_no",
        "label",
        "row_count",
        (col("row_count") / col("rows")).alias("batch_share"),
        F.sum("row_count")
        .over(Window.partitionBy("label").orderBy("batch_no"))
        .alias("history_count"),
    )


def describe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and null counts of ``cleaned_history``, since nulls exclude rows from training."""
    return describe_table(read_table(spark, data_dir, "cleaned_history"))


def preview_latest_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first five rows of the latest batch in ``cleaned_history`` and write a schema report."""
    history = read_table(spark, data_dir, "cleaned_history")
    log.info(
        "history columns: %s",
        ", ".join(f"{name} {data_type}" for name, data_type in history.dtypes),
    )
    schema_rows = [
        (position, *column) for position, column in enumerate(history.dtypes, start=1)
    ]
    report = create_local_dataframe(
        spark, schema_rows, "column_no int, column_name string, data_type string"
    )
    VersionedOutput(
        resolve_output_folder(spark, out_dir, "preview") / "reports" / "schema"
    ).replace(report.hint("rebalance"))
    return latest_batch_head(history)


def label_balance_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attended appointments and no-shows for each batch in ``cleaned_history``."""
    return compute_label_balance(read_table(spark, data_dir, "cleaned_history"))
