"""Incremental ingestion of incoming files with Structured Streaming."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from turnout.plans.ingest.steps import (
    index_hashes,
    new_rows,
    prepare_export,
    prepare_parsed_records,
)
from turnout.schema import CLEANED_COLUMNS
from turnout.sources.chunks import with_line_ids, write_chunks
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.lines import (
    number_lines,
    read_original_file_names,
    scan_lines,
    write_lines,
)
from turnout.sources.outputs import BatchTable
from turnout.sources.records import parse_csv, stream_csv
from turnout.sources.state import HASH_SCHEMA, History, read_hashes
from turnout.sources.tables import (
    Materializer,
    create_local_dataframe,
    read_table,
    staged,
    staging_area,
    table_location,
)
from turnout.sources.uploads import parse_lines
from turnout.streaming.job import MAX_MICRO_BATCHES, StreamJob

_REJECTED_SCHEMA = "file_name string, line_no bigint, line_text string, reason string"


class IngestStream(StreamJob):
    """Appends cleaned rows not in ``known_hashes_df`` to ``history``, deduplicated by file and appointment.

    All rows of a file must arrive in the same batch. Known hashes are indexed once, so only the batch is shuffled.
    Hashes of all raw rows accumulate in ``hash_store``, which provides the known hashes for the next export's stream.
    """

    def __init__(self, root: Location, known_hashes_df: DataFrame | None = None):
        super().__init__(root)
        self.known = (
            create_local_dataframe(root.spark, [], HASH_SCHEMA)
            if known_hashes_df is None
            else index_hashes(known_hashes_df)
        )
        self.history = History(root / "history")
        self.hashes = BatchTable(root / "hash_store")

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        with staged(prepare_export(batch_df, self.known)) as prepared_df:
            self._append(prepared_df, batch_no)

    def _append(self, prepared_df: DataFrame, batch_no: int) -> None:
        self.history.append(batch_no, new_rows(prepared_df))
        self.hashes.append(batch_no, prepared_df.select("row_hash"))


class CsvIngestStream(IngestStream):
    """Ingests files from ``stream_csv``. Invalid records and files go to ``rejected_lines`` without failing the job."""

    def __init__(self, root: Location, known_hashes_df: DataFrame | None = None):
        super().__init__(root, known_hashes_df)
        self.quarantine = BatchTable(root / "rejected_lines")

    def parse(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        return with_line_ids(parse_csv(batch_df, materializer))

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        with staging_area(batch_df.sparkSession) as materializer:
            prepared_df, rejected_df = prepare_parsed_records(
                self.parse(batch_df, materializer), self.known, materializer
            )
            self.quarantine.append(batch_no, rejected_df)
            self._append(prepared_df, batch_no)

    def rejected_lines(self) -> DataFrame:
        return self.quarantine.read(StructType.fromDDL(_REJECTED_SCHEMA))


class ArchivedUploadStream(CsvIngestStream):
    """Replays a table of numbered lines as the original source files. Each line is one record."""

    def deliver(
        self,
        source: Location,
        schema: StructType,
        landing_folder: Location,
        delivery_no: int,
    ) -> DataFrame:
        write_lines(
            source.spark.read.schema(schema).parquet(source.path),
            landing_folder / f"delivery={delivery_no}",
        )
        self.file_names = read_original_file_names(
            landing_folder / f"delivery={delivery_no}"
        )
        text_df = landing_folder.spark.readStream.schema(
            "value string, delivery int, file string, piece int"
        ).text(landing_folder.path)
        return scan_lines(text_df, ".csv")

    def parse(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        return parse_lines(
            number_lines(batch_df, materializer, self.file_names)
        ).withColumn("line_id", col("line_no"))


def stream_ingest_appointments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest ``appointments`` as a file stream, skipping rows in ``hash_store``, and return the history."""
    known_hashes_df = read_hashes(table_location(spark, data_dir, "hash_store"))
    job = IngestStream(
        resolve_output_folder(spark, out_dir, "stream-ingest"), known_hashes_df
    )
    job.replay(read_table(spark, data_dir, "appointments"), "file_name")
    return job.history.read().select(
        "line_id", "file_name", "row_hash", *CLEANED_COLUMNS
    )


def stream_chunk_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``appointments`` into CSV chunks and ingest them as a stream, skipping rows in ``hash_store``."""
    root = resolve_output_folder(spark, out_dir, "stream-chunks")
    job = CsvIngestStream(
        root, read_hashes(table_location(spark, data_dir, "hash_store"))
    )
    job.require_new()
    chunk_count = write_chunks(
        read_table(spark, data_dir, "appointments"), root / "chunks"
    ).count()
    job.catch_up(
        stream_csv(
            root / "chunks", files_per_batch=ceil(chunk_count / MAX_MICRO_BATCHES)
        )
    )
    return job.history.read().select("file_name", "row_hash", *CLEANED_COLUMNS)


def stream_uploads_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the files archived in ``chunk_lines`` as a stream and return each ingested or quarantined line."""
    job = ArchivedUploadStream(resolve_output_folder(spark, out_dir, "stream-uploads"))
    job.replay(read_table(spark, data_dir, "chunk_lines"), "file_name")
    ingested_df = job.history.read().withColumns(
        {"line_no": col("line_id"), "reason": lit("ingested")}
    )
    return ingested_df.unionByName(
        job.rejected_lines(), allowMissingColumns=True
    ).select(
        "file_name",
        "line_no",
        col("reason").alias("line_status"),
        "line_text",
        "row_hash",
        *CLEANED_COLUMNS,
    )
