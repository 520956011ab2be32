"""State persisted across ingest runs: the history table, the hash store and upsert tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from turnout.functions.numbers import row_index_in_partition
from turnout.operators.dedupe import first_per_key
from turnout.operators.sizes import get_parallelism
from turnout.schema import FEATURES
from turnout.sources.folders import Location
from turnout.sources.outputs import BatchTable, VersionedOutput
from turnout.sources.tables import create_local_dataframe

HASH_SCHEMA = StructType([StructField("row_hash", StringType())])
HISTORY_SCHEMA = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("row_hash", StringType()),
        StructField("appointment_id", LongType()),
        *(StructField(name, IntegerType()) for name in (*FEATURES, "label")),
    ]
)


def read_hashes(location: Location) -> DataFrame:
    """Read the ``row_hash`` column of any Parquet table.

    A missing table is treated as empty. An unreadable table raises an error, because treating it as empty
    would append the whole export to the history again.
    """
    if not location.exists():
        return create_local_dataframe(location.spark, [], HASH_SCHEMA)
    return (
        location.spark.read.option("ignoreCorruptFiles", False)
        .parquet(location.path)
        .select("row_hash")
    )


class History:
    """Table of cleaned rows with one batch per run. ``entry_id`` is unique and increases across batches."""

    def __init__(self, folder: Location):
        self.batches = BatchTable(folder)

    def read(self, batch_numbers: Iterable[int] | None = None) -> DataFrame:
        return self.batches.read(HISTORY_SCHEMA, batch_numbers)

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows of one run, or an empty DataFrame if it found no new rows."""
        return self.read([batch_no] if self.batches.has(batch_no) else [])

    def append(
        self, batch_no: int, cleaned_df: DataFrame, after_entry: int | None = None
    ) -> None:
        """Append a batch idempotently. Entry IDs start after ``after_entry``, by default the highest stored ID."""
        if after_entry is None:
            latest_batch = self.batches.numbers()[-1:]
            after_entry = (
                self.read(latest_batch).agg(F.max("entry_id")).first()[0]
                if latest_batch
                else 0
            )
        # Interleave IDs across partitions so that a batch's ID range stays close to its row count.
        num_partitions = get_parallelism(cleaned_df.sparkSession)
        entry_id = (
            row_index_in_partition() * num_partitions
            + spark_partition_id()
            + (after_entry + 1)
        )
        entries_df = cleaned_df.coalesce(num_partitions).withColumn(
            "entry_id", entry_id
        )
        self.batches.append(batch_no, entries_df.select(*HISTORY_SCHEMA.names))


class HashStore:
    """Hashes of the raw rows seen by previous runs. A run is committed once it is recorded here.

    By default each run replaces the store, so a row missing from one run is treated as new if it reappears.
    With ``accumulate``, each run appends instead. This setting must not change for an existing store.
    ``inherited`` points to a read-only table of hashes used to seed the store.
    """

    def __init__(
        self,
        folder: Location,
        accumulate: bool = False,
        inherited: Location | None = None,
    ):
        self.runs = BatchTable(folder)
        self.accumulate = accumulate
        self.inherited = inherited

    def read(self) -> DataFrame:
        batch_numbers = self.runs.numbers()
        hashes_df = self.runs.read(
            HASH_SCHEMA, batch_numbers if self.accumulate else batch_numbers[-1:]
        ).select("row_hash")
        if self.inherited and (self.accumulate or not batch_numbers):
            return hashes_df.unionByName(read_hashes(self.inherited))
        return hashes_df

    def record(
        self, batch_no: int, all_rows: DataFrame, unknown_rows: DataFrame
    ) -> None:
        """Store the ``row_hash`` of every raw row in a run. An accumulating store only needs ``unknown_rows``."""
        hashes_df = (unknown_rows if self.accumulate else all_rows).select("row_hash")
        self.runs.publish(hashes_df.write.parquet, batch_no)


class UpsertTable:
    """Merge-on-read table that keeps the first row per key by ``precedence``, regardless of arrival order.

    Batches are stored alongside the base table and compacted into it once they reach half its size or
    ``MAX_WAITING_BATCHES`` are pending. This avoids rewriting a large table for every small batch.
    """

    MAX_WAITING_BATCHES = 100

    def __init__(self, folder: Location, key: str, precedence: Column):
        self.base = VersionedOutput(folder / "base")
        self.changes = BatchTable(folder / "changes")
        self.key = key
        self.precedence = precedence

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Upsert a batch. Batch numbers must increase; repeating one is a no-op."""
        deduplicated_df = first_per_key(df, [self.key], self.precedence)
        last_compacted_batch = self.base.last()
        if last_compacted_batch is None:
            self.base.replace(deduplicated_df, batch_no)
        elif batch_no > last_compacted_batch:
            self.changes.append(batch_no, deduplicated_df)
            pending_batches = self._waiting()
            pending_bytes = sum(
                self.changes.part(number).size() for number in pending_batches
            )
            if (
                2 * pending_bytes >= self.base.current().size()
                or len(pending_batches) >= self.MAX_WAITING_BATCHES
            ):
                self.base.replace(self.read(), pending_batches[-1])

    def read(self) -> DataFrame:
        base_df = self.base.read()
        pending_batches = self._waiting()
        if not pending_batches:
            return base_df
        changes_df = self.changes.read(base_df.schema, pending_batches).drop(
            BatchTable.key
        )
        return first_per_key(
            base_df.unionByName(changes_df), [self.key], self.precedence
        )

    def _waiting(self) -> list[int]:
        last_compacted_batch = self.base.last()
        return [
            number for number in self.changes.numbers() if number > last_compacted_batch
        ]
