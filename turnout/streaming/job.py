"""Shared streaming job support: checkpointing, exactly-once batch processing and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from turnout.operators.ranges import Cuts
from turnout.sources.folders import Location, get_shared_folder, staging_folder
from turnout.sources.tables import staged_by

MAX_MICRO_BATCHES = 3
# Target on-disk input size per state partition when replaying a table.
BYTES_PER_STATE_PARTITION = 128 << 20

# RocksDB keeps state on disk so it can exceed executor memory; changelog checkpointing uploads only changes.
# Expired state is evicted with the next non-empty batch instead of in a separate no-data batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Prevents queries that start concurrently from resetting each other's session config.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs under ``root``.

    On restart, Spark retries the unfinished batch with the same batch number and rows. Every write is
    keyed by that number and applied at most once, so no row is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, root: Location):
        self.root = root
        self.checkpoint = root / "checkpoint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including any stateful ones."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        The first start permanently fixes the state partition count: ``spark.sql.shuffle.partitions`` if set
        on the session, otherwise ``state_partitions``.
        """
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(self.handle)
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(
            stream_df.sparkSession, _STATE_STORE_CONF | partition_conf
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all currently available input, then stop."""
        self.start(stream_df, state_partitions, availableNow=True).awaitTermination()

    def require_new(self) -> None:
        """Raise if a checkpoint already exists. Call this before streaming a whole table from the beginning."""
        if self.checkpoint.exists():
            raise FileExistsError(f"{self.root.path} already holds a stream")

    def replay(
        self, df: DataFrame, order_by: str, num_deliveries: int = MAX_MICRO_BATCHES
    ) -> None:
        """Replay a stored table through a new job as several file deliveries, restarting the job for each.

        Deliveries are ordered ranges of the ``order_by`` column, so rows with the same value arrive together.
        """
        self.require_new()
        partitioned_df = Cuts.sampled(df.select(order_by), num_deliveries).locate(
            df, "delivery", col(order_by)
        )
        with staged_by(partitioned_df, "delivery") as delivery_folders, staging_folder(
            get_shared_folder(self.root.spark)
        ) as staging:
            if not delivery_folders:
                # Deliver an empty table as one empty file so that the job still writes its outputs.
                delivery_folders = {0: staging / "empty"}
                df.write.parquet(delivery_folders[0].path)
            # Choose the partition count after staging, once an autoscaling cluster has scaled up for the table.
            partitions_by_size = (
                sum(folder.size() for folder in delivery_folders.values())
                // BYTES_PER_STATE_PARTITION
            )
            state_partitions = max(
                partitions_by_size, self.root.spark.sparkContext.defaultParallelism
            )
            landing_folder = (staging / "inbox").make()
            for delivery_no, folder in delivery_folders.items():
                self.catch_up(
                    self.deliver(folder, df.schema, landing_folder, delivery_no),
                    state_partitions,
                )

    def deliver(
        self,
        source: Location,
        schema: StructType,
        landing_folder: Location,
        delivery_no: int,
    ) -> DataFrame:
        """Move one delivery of Parquet files into the landing folder and return a stream over that whole folder."""
        source.move_to(landing_folder / str(delivery_no))
        return read_parquet_stream(landing_folder, schema)


def read_parquet_stream(folder: Location, schema: StructType | str) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    return (
        folder.spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder.path)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
