"""Attendance history per patient.

All walk-ins share one patient id, so that key can be heavily skewed. All time-ordered calculations
therefore use the running aggregates, which distribute such a patient's rows across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from turnout.functions.features import all_not_null, outcome
from turnout.functions.times import epoch_seconds, utc_date
from turnout.operators.running import with_running_aggregates
from turnout.plans.appointments import get_first_rows
from turnout.sources.tables import create_local_dataframe, materialize, read_table

TOP_ABSENTEES = 100


def prior_visits(export: DataFrame) -> DataFrame:
    """For each appointment, aggregate the patient's visits with a known outcome before the booking date.

    If the visit predates its booking, the visit date is the cutoff instead, so an appointment's own outcome never
    leaks in. Each appointment adds a cutoff event and, if its outcome is known, a visit event to the patient's timeline.
    Cutoffs sort before same-day visits, so running aggregates give point-in-time values without a self-join.
    """
    appointments = get_first_rows(
        export,
        "patient_id",
        utc_date("scheduled_day").alias("booked_on"),
        utc_date("appointment_day").alias("visit_on"),
        outcome().alias("outcome"),
    )
    valid_rows = materialize(
        appointments.filter(all_not_null("patient_id", "booked_on", "visit_on"))
    )

    def build_event(day: Column, visits: int, missed: Column) -> Column:
        return struct(
            day.alias("day"), lit(visits).alias("visits"), missed.alias("missed")
        )

    cutoff_event = build_event(least("booked_on", "visit_on"), 0, lit(0))
    visit_event = build_event(col("visit_on"), 1, col("outcome"))
    timeline = (
        valid_rows.select(
            "patient_id", "appointment_id", inline(array(cutoff_event, visit_event))
        )
        .filter(isnotnull("missed"))
        .withColumn("last_visit", when(col("visits") == 1, col("day")))
    )
    order_by = [col("day"), col("visits"), col("appointment_id")]
    cumulative = with_running_aggregates(
        timeline,
        ["patient_id"],
        order_by,
        sums=["visits", "missed"],
        maxima=["last_visit"],
    )
    return cumulative.filter(col("visits") == 0).select(
        "appointment_id",
        col("visits_before").alias("prior_visits"),
        col("missed_before").alias("prior_missed"),
        datediff("day", "last_visit_before").alias("days_since_visit"),
    )


def find_top_absentees(export: DataFrame, top_n: int = TOP_ABSENTEES) -> DataFrame:
    """Return the patients with the most no-shows and their longest no-show streak, breaking ties by lowest id."""
    appointments = get_first_rows(
        export,
        "patient_id",
        epoch_seconds("appointment_day").alias("visit_at"),
        outcome().alias("missed"),
    )
    visits = materialize(
        appointments.filter(all_not_null("patient_id", "visit_at", "missed"))
    )
    patients = visits.groupBy("patient_id").agg(
        count("*").alias("visits"), F.sum("missed").alias("missed")
    )
    top_patients = (
        patients.filter(col("missed") > 0)
        .orderBy(desc("missed"), "patient_id")
        .take(top_n)
    )
    ranking = create_local_dataframe(
        export.sparkSession,
        [
            (row.patient_id, rank, row.visits, row.missed)
            for rank, row in enumerate(top_patients, start=1)
        ],
        "patient_id bigint, patient_rank int, appointment_count bigint, missed bigint",
    )

    # Gaps and islands: no-shows in the same streak have the same number of preceding attended visits.
    top_patient_visits = materialize(
        visits.filter(col("patient_id").isin([row.patient_id for row in top_patients]))
    )
    order_by = [col("visit_at"), col("appointment_id")]
    cumulative = with_running_aggregates(
        top_patient_visits.withColumn("attended", 1 - col("missed")),
        ["patient_id"],
        order_by,
        sums=["attended"],
    )
    streaks = cumulative.groupBy("patient_id", "attended_before").agg(
        F.sum("missed").alias("length")
    )
    return ranking.join(
        streaks.groupBy("patient_id").agg(F.max("length").alias("longest_streak")),
        "patient_id",
    )


def patient_prior_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's prior attendance for each of the ``appointments``, without look-ahead leakage."""
    return prior_visits(read_table(spark, data_dir, "appointments"))


def frequent_absentees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 patients who missed the most ``appointments``, for follow-up."""
    return find_top_absentees(read_table(spark, data_dir, "appointments"))
