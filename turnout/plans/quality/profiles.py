"""Data profiling for a raw export: field, duplicate and per-file statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from turnout.functions.features import outcome
from turnout.functions.numbers import sum_if
from turnout.functions.times import epoch_seconds, format_timestamp
from turnout.operators.lookups import skew_aware_join
from turnout.operators.running import with_running_aggregates
from turnout.operators.sizes import materialize_for_size_estimate
from turnout.schema import SOURCE_COLUMNS, SOURCE_FIELDS
from turnout.sources.tables import create_local_dataframe, materialize, read_table

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 KB per sketch.
SKETCH_BITS = 14


def profile_fields(export: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and maximum length of each source field.

    Value counts are pre-aggregated before the shuffle, and all other statistics derive from the distinct values.
    """
    field_structs = (
        struct(
            lit(field_no).alias("field_no"),
            (lit(None) if field.type == "string" else col(field.name))
            .cast("bigint")
            .alias("number"),
            (col(field.name) if field.type == "string" else lit(None))
            .cast("string")
            .alias("text"),
        )
        for field_no, field in enumerate(SOURCE_FIELDS)
    )
    value_counts = (
        export.select(inline(array(*field_structs)))
        .groupBy("field_no", "number", "text")
        .count()
    )
    value_str = coalesce("text", col("number").cast("string"))
    field_stats = value_counts.groupBy("field_no").agg(
        F.sum("count").alias("row_count"),
        sum_if(value_str.isNull(), "count").alias("null_count"),
        count(value_str).alias("distinct_count"),
        coalesce(F.min("text"), F.min("number").cast("string")).alias("min_value"),
        coalesce(F.max("text"), F.max("number").cast("string")).alias("max_value"),
        F.max(length(value_str)).alias("max_length"),
    )
    field_names = create_local_dataframe(
        export.sparkSession,
        enumerate(SOURCE_COLUMNS),
        "field_no int, field_name string",
    )
    profile_df = field_names.join(field_stats, "field_no", "left").drop("field_no")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def find_duplicate_appointments(export: DataFrame) -> DataFrame:
    """Return row, file and version counts for each duplicated appointment, and flag conflicting outcomes.

    IDs are counted first so that only the few duplicated appointments are compared field by field.
    """
    id_counts = (
        export.filter(isnotnull("appointment_id")).groupBy("appointment_id").count()
    )
    duplicate_ids = materialize_for_size_estimate(
        id_counts.filter(col("count") > 1).drop("count")
    )
    duplicate_rows = skew_aware_join(
        export, duplicate_ids, ["appointment_id"], "line_id", "left_semi"
    )
    return duplicate_rows.groupBy("appointment_id").agg(
        count("*").alias("row_count"),
        count_distinct("file_name").alias("file_count"),
        count_distinct(struct(*SOURCE_COLUMNS)).alias("version_count"),
        F.min("line_id").alias("first_line_id"),
        (~F.min(outcome()).eqNullSafe(F.max(outcome()))).alias("outcome_conflict"),
    )


def measure_booking_lateness(export: DataFrame) -> DataFrame:
    """Measure late bookings per file: those older than the latest booking across preceding files, in name order."""
    bookings = export.select(
        "file_name", "line_id", epoch_seconds("scheduled_day").alias("booked")
    )
    latest_bookings = materialize(
        bookings.groupBy("file_name").agg(F.max("booked").alias("newest"))
    )
    watermarks = materialize_for_size_estimate(
        with_running_aggregates(
            latest_bookings, [], [col("file_name")], maxima=["newest"]
        )
    )

    lag = col("newest_before") - col("booked")
    by_file = skew_aware_join(
        bookings, watermarks, ["file_name"], spread_by="line_id"
    ).groupBy("file_name")
    return by_file.agg(
        count("booked").alias("timed_rows"),
        format_timestamp(F.max("newest_before")).alias("newest_before"),
        count_if(lag > 0).alias("late_rows"),
        F.max(when(lag > 0, lag)).alias("max_late_seconds"),
    )


def estimate_distinct_ids(export: DataFrame) -> DataFrame:
    """Estimate distinct patients and appointments per file, and overall by merging the per-file HLL sketches."""
    entities = ("patient", "appointment")
    per_file_df = export.groupBy("file_name").agg(
        count("*").alias("row_count"),
        *(hll_sketch_agg(f"{e}_id", SKETCH_BITS).alias(e) for e in entities),
    )
    total_df = per_file_df.agg(
        lit("all").alias("file_name"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(e).alias(e) for e in entities),
    )
    combined_df = per_file_df.withColumn("is_total", lit(False)).unionByName(
        total_df.withColumn("is_total", lit(True))
    )
    return combined_df.select(
        "is_total",
        "file_name",
        "row_count",
        *(_estimate(e).alias(f"{e}_estimate") for e in entities),
    )


def _estimate(sketch_col: str) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimate depends on input order, a merged one's does not.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def profile_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source field of ``appointments`` before cleaning."""
    return profile_fields(read_table(spark, data_dir, "appointments"))


def duplicate_appointment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the appointments that occur more than once in ``appointments``."""
    return find_duplicate_appointments(read_table(spark, data_dir, "appointments"))


def late_bookings_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data in ``appointments`` to size the watermark delay for streaming its files."""
    return measure_booking_lateness(read_table(spark, data_dir, "appointments"))


def approx_distinct_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and appointment counts in ``appointments`` as a cheap sanity check of the upload."""
    return estimate_distinct_ids(read_table(spark, data_dir, "appointments"))
