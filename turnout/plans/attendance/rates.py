"""No-show rates over deduplicated appointments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lower,
    trim,
    trunc,
    try_divide,
    when,
)

from turnout.functions.features import outcome
from turnout.functions.times import utc_date
from turnout.plans.appointments import get_first_rows, get_latest_entries
from turnout.plans.features.statistics import value_counts
from turnout.schema import FEATURES
from turnout.sources.tables import read_table


def compute_rates_by_feature(history: DataFrame) -> DataFrame:
    """Compute the no-show rate per feature and non-null value, both absolute and relative to the overall rate."""
    counts = value_counts(get_latest_entries(history, *FEATURES, "label"), "label")
    total = F.sum("count")
    missed = F.sum(col("count") * col("label"))
    # Every appointment is counted once per feature, nulls included, so the overall rate is unaffected.
    overall_rate = counts.agg(try_divide(missed, total)).first()[0]
    non_null_counts = counts.filter(isnotnull("value"))
    return non_null_counts.groupBy("feature", col("value").alias("feature_value")).agg(
        total.alias("appointment_count"),
        missed.alias("missed"),
        (missed / total).alias("missed_rate"),
        try_divide(missed / total, lit(overall_rate)).alias("relative_rate"),
    )


def compute_rates_by_reminder(history: DataFrame) -> DataFrame:
    """Compute the no-show rate with and without an SMS reminder, by wait time rounded up to whole weeks."""
    latest = get_latest_entries(history, "sms_received", "wait_days", "label")
    valid_rows = latest.filter(col("sms_received").isin(0, 1) & (col("wait_days") >= 0))
    is_reminded = col("sms_received") == 1
    return valid_rows.groupBy(
        ceil(col("wait_days") / 7).cast("int").alias("wait_weeks")
    ).agg(
        count_if(is_reminded).alias("reminded_count"),
        count_if(~is_reminded).alias("unreminded_count"),
        avg(when(is_reminded, col("label"))).alias("reminded_rate"),
        avg(when(~is_reminded, col("label"))).alias("unreminded_rate"),
    )


def compute_rates_by_neighbourhood(export: DataFrame) -> DataFrame:
    """Aggregate appointments with a known outcome by neighbourhood (trimmed and lower-cased) and month."""
    appointments = get_first_rows(
        export,
        "patient_id",
        lower(trim(coalesce("neighbourhood", lit("")))).alias("area_name"),
        trunc(utc_date("appointment_day"), "month").alias("month_start"),
        outcome().alias("outcome"),
    )
    valid_rows = appointments.filter(isnotnull("month_start") & isnotnull("outcome"))
    return valid_rows.groupBy("area_name", "month_start").agg(
        count("*").alias("appointment_count"),
        count_distinct("patient_id").alias("patient_count"),
        F.sum("outcome").alias("missed"),
        (F.sum("outcome") / count("*")).alias("missed_rate"),
    )


def missed_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the no-show rate in ``cleaned_history`` for every value of every feature."""
    return compute_rates_by_feature(read_table(spark, data_dir, "cleaned_history"))


def reminder_rates_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``cleaned_history`` no-show rates by reminder, stratified by wait since long waits get more reminders."""
    return compute_rates_by_reminder(read_table(spark, data_dir, "cleaned_history"))


def neighbourhood_monthly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appointment count, patient count and no-show rate of ``appointments`` per neighbourhood and month."""
    return compute_rates_by_neighbourhood(read_table(spark, data_dir, "appointments"))
