"""Streaming upsert of the latest raw record per appointment, allowing for out-of-order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from turnout.functions.features import has_valid_age
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.state import UpsertTable
from turnout.sources.tables import read_table
from turnout.streaming.job import StreamJob

COLUMNS = (
    "appointment_id",
    "export_no",
    "line_id",
    "appointment_day",
    "age",
    "sms_received",
    "no_show",
)


class LatestVersionUpserter(StreamJob):
    """Upserts one row per appointment into the ``latest`` table.

    Among rows with a valid age, keeps the one with the highest ``export_no``, breaking ties by lowest ``line_id``.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        precedence = struct(-col("export_no").cast("bigint"), "line_id")
        self.latest = UpsertTable(root / "latest", "appointment_id", precedence)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(isnotnull("appointment_id") & has_valid_age()).select(
            *COLUMNS
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(batch_id, batch_df)


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``export_rows`` and return the latest version of each appointment.

    Rows are replayed by file name, so exports arrive out of order.
    """
    job = LatestVersionUpserter(resolve_output_folder(spark, out_dir, "stream-latest"))
    job.replay(
        read_table(spark, data_dir, "export_rows").select("file_name", *COLUMNS),
        "file_name",
    )
    return job.latest.read()
