"""Stateful deduplication of streaming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    isnotnull,
    min_by,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import StructType

from turnout.functions.fingerprints import row_hash
from turnout.functions.times import epoch_seconds, format_timestamp
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import BatchTable
from turnout.sources.tables import read_table
from turnout.streaming.job import StreamJob

# The watermark starts at the Unix epoch and treats earlier events as late. Shift event times forward by
# exactly 2,000 years so that the earliest valid timestamp, in year 1, falls after the epoch.
_EVENT_TIME_SHIFT = 5 * 146_097 * 86_400


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Emit one row per key: the lowest by ``order_by`` in the key's first micro-batch. Requires update mode.

    ``dropDuplicates`` shuffles all duplicates of a key to one task, whereas partial aggregation reduces them first.
    The batch timestamp distinguishes new keys from previously seen ones.
    """
    value_columns = [name for name in stream_df.columns if name not in keys]
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(*keys)
    aggregated_df = grouped.agg(
        *(min_by(name, order_by).alias(name) for name in value_columns),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return aggregated_df.filter("_is_new").select(*stream_df.columns)


def advance_state(batch_df: DataFrame) -> None:
    """Execute a retried batch whose output is already written, since Spark only updates state on execution."""
    batch_df.write.format("noop").mode("append").save()


class DeduplicationStream(StreamJob):
    """Base job that appends the output of ``prepare``, which must match ``schema``, to the ``passed`` table."""

    output_mode = "update"
    schema: str

    def __init__(self, root: Location):
        super().__init__(root)
        self.passed = BatchTable(root / "passed")

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.passed.has(batch_no):
            advance_state(batch_df)
        else:
            self.passed.append(batch_no, batch_df)

    def read(self) -> DataFrame:
        return self.passed.read(StructType.fromDDL(self.schema)).drop(BatchTable.key)


class RowHashDeduplicator(DeduplicationStream):
    """Deduplicates by ``row_hash``. State never expires."""

    schema = "row_hash string, line_id bigint, export_no int"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hashed_df = stream_df.select(
            row_hash().alias("row_hash"), "line_id", "export_no"
        )
        return deduplicate_stream(hashed_df, ["row_hash"], "line_id")


class RecentBookingDeduplicator(DeduplicationStream):
    """Deduplicates by appointment ID and booking time, dropping rows with no ID or an invalid time.

    Bookings ``watermark_delay`` or more behind the latest are evicted from state, or dropped if they arrive that late.
    """

    schema = "appointment_id bigint, scheduled_day string, line_id bigint"

    def __init__(self, root: Location, watermark_delay: str = "30 days"):
        super().__init__(root)
        self.memory = watermark_delay

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = timestamp_seconds(
            epoch_seconds("scheduled_day") + _EVENT_TIME_SHIFT
        )
        bookings_df = stream_df.select(
            "appointment_id", event_time.alias("booked"), "line_id"
        )
        valid_df = bookings_df.filter(isnotnull("appointment_id") & isnotnull("booked"))
        deduplicated_df = deduplicate_stream(
            valid_df.withWatermark("booked", self.memory),
            ["appointment_id", "booked"],
            "line_id",
        )
        scheduled_day = format_timestamp(unix_seconds("booked") - _EVENT_TIME_SHIFT)
        return deduplicated_df.select(
            "appointment_id", scheduled_day.alias("scheduled_day"), "line_id"
        )


def stream_unseen_fingerprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the re-sent exports in ``export_rows`` and return one row per distinct row hash."""
    job = RowHashDeduplicator(resolve_output_folder(spark, out_dir, "stream-unseen"))
    job.replay(
        read_table(spark, data_dir, "export_rows").drop("file_name"), "export_no"
    )
    return job.read()


def stream_dedupe_recent_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``appointments`` in file name order and return bookings deduplicated with a 30-day watermark."""
    job = RecentBookingDeduplicator(
        resolve_output_folder(spark, out_dir, "stream-bookings")
    )
    appointments_df = read_table(spark, data_dir, "appointments")
    job.replay(
        appointments_df.select(
            "file_name", "line_id", "appointment_id", "scheduled_day"
        ),
        "file_name",
    )
    return job.read()
