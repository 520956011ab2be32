"""Streaming attendance and model performance metrics. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    try_divide,
)

from turnout.functions.features import has_valid_age, outcome
from turnout.functions.times import utc_date
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import read_table
from turnout.streaming.dedupe import advance_state, deduplicate_stream
from turnout.streaming.job import StreamJob

WINDOW_DAYS = 7


class DailyAttendanceAggregator(StreamJob):
    """Maintains the ``days`` table: daily missed, attended and undecided appointment counts, including duplicates."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.days = VersionedOutput(root / "days")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        appointment_date = utc_date("appointment_day")
        return stream_df.filter(has_valid_age()).select(
            appointment_date.alias("appointment_date"), outcome().alias("outcome")
        )

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        counts_df = (
            batch_df.filter(isnotnull("appointment_date"))
            .groupBy("appointment_date")
            .agg(
                count("*").alias("row_count"),
                count_if(col("outcome") == 1).alias("missed"),
                count_if(col("outcome") == 0).alias("attended"),
                count_if(isnull("outcome")).alias("undecided"),
            )
        )
        totals_df = _merge_stored_counts(counts_df, self.days, "appointment_date")
        missed_rate = try_divide("missed", col("missed") + col("attended"))
        self.days.replace(totals_df.withColumn("missed_rate", missed_rate), batch_no)


class ModelMonitor(StreamJob):
    """Maintains the ``periods`` table: each model's accuracy and recall over seven-day windows that slide daily.

    Labelled predictions are deduplicated no matter how far apart the duplicates arrive.
    """

    output_mode = "update"

    def __init__(self, root: Location):
        super().__init__(root)
        self.periods = VersionedOutput(root / "periods")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        labelled_df = stream_df.filter(col("label").isin(0, 1)).select(
            "entry_id",
            "model_name",
            col("scored_at").cast("date").alias("day"),
            "label",
            "prediction",
        )
        return deduplicate_stream(labelled_df, ["entry_id", "model_name"], "day")

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.periods.has(batch_no):
            advance_state(batch_df)
            return
        is_correct = col("prediction") == col("label")
        is_positive = col("label") == 1
        daily_counts_df = batch_df.groupBy("model_name", "day").agg(
            count("*").alias("row_count"),
            count_if(is_positive).alias("positives"),
            count_if(is_correct).alias("correct"),
            count_if(is_correct & is_positive).alias("found"),
        )
        window_starts = explode(
            expr(f"transform(sequence(0, {WINDOW_DAYS - 1}), i -> date_sub(day, i))")
        )
        window_counts_df = daily_counts_df.withColumn(
            "period_start", window_starts
        ).drop("day")
        totals_df = _merge_stored_counts(
            window_counts_df, self.periods, "model_name", "period_start"
        )
        metrics = {
            "accuracy": col("correct") / col("row_count"),
            "recall": try_divide("found", "positives"),
        }
        self.periods.replace(totals_df.withColumns(metrics), batch_no)


def _merge_stored_counts(
    counts_df: DataFrame, table: VersionedOutput, *keys: str
) -> DataFrame:
    """Add a batch's counts to the stored totals, grouped by key."""
    if table.numbers():
        counts_df = counts_df.unionByName(table.read(schema=counts_df.schema))
    return counts_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts_df.columns if name not in keys)
    )


def stream_daily_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``appointments`` and return the final counts per appointment day."""
    job = DailyAttendanceAggregator(
        resolve_output_folder(spark, out_dir, "stream-attendance")
    )
    appointments_df = read_table(spark, data_dir, "appointments")
    job.replay(
        appointments_df.select("line_id", "age", "appointment_day", "no_show"),
        "line_id",
    )
    return job.days.read()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``predictions`` and return each model's final metrics per seven-day sliding window."""
    job = ModelMonitor(resolve_output_folder(spark, out_dir, "stream-monitor"))
    job.replay(
        read_table(spark, data_dir, "predictions").drop(
            "probability", "raw_prediction"
        ),
        "entry_id",
    )
    return job.periods.read().drop("correct", "found")
