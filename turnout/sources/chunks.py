"""Losslessly write and read an export as a folder of numbered CSV files.

Each task writes its chunks under their final file names, which avoids renaming them all on a single machine.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    regexp_extract,
    shiftleft,
    try_add,
    zeroifnull,
)

from turnout.functions.csv_text import to_csv_record
from turnout.functions.numbers import row_index_in_partition
from turnout.operators.chunking import compute_chunk_boundaries, gather_chunks
from turnout.schema import SOURCE_FIELDS
from turnout.sources import task_files
from turnout.sources.folders import Location
from turnout.sources.outputs import NumberedFolders, VersionedOutput

CHUNK_ROWS = 10_000

_FILE_NAME_TEMPLATE = "chunk_%03d.csv"
_HEADER = ",".join(field.header for field in SOURCE_FIELDS)
_SCHEMA = ", ".join(f"`{field.header}` {field.type}" for field in SOURCE_FIELDS)
_READ_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    # Nulls are written as empty fields and empty strings as "". With the default nullValue, Spark reads both as null.
    "nullValue": "\0null\0",
}
# Number of low-order bits in ``line_id`` reserved for the row number within a chunk.
_ROW_BITS = 33


class _PendingSplits(NumberedFolders):
    """Archive folders for replaced chunks, created when a split starts and renamed to a version when it completes."""

    key = "unfinished"


def write_chunks(
    export: DataFrame, folder: Location, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Cut the export, in the order of its unique ``line_id``, into chunk_001.csv, chunk_002.csv, ... and list them.

    Earlier .csv files are moved to the subfolder ``_replaced``; other files stay. The folder is then read back
    and must hold every chunk with all its rows. Until then, ``require_whole_export`` refuses it.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk must hold at least one row")
    boundaries = compute_chunk_boundaries(export, "line_id", chunk_rows)
    manifest = boundaries.select(
        "chunk_no",
        format_string(_FILE_NAME_TEMPLATE, "chunk_no").alias("chunk_file"),
        "row_count",
        col("first_id").alias("first_line_id"),
        col("last_id").alias("last_line_id"),
    )

    # Shuffling and writing each row as a single string is faster than passing separate columns to Spark's CSV writer.
    records = export.select(
        "line_id",
        to_csv_record((field.name, field.type) for field in SOURCE_FIELDS).alias(
            "text"
        ),
    )
    folder_existed = folder.exists()
    pending = _PendingSplits(folder / "_replaced")
    completed = VersionedOutput(folder / "_replaced")
    split_no = max([-1, *pending.numbers(), *completed.numbers()]) + 1
    archive_folder = pending.part(split_no).make()
    if folder_existed:
        task_files.move_files(folder, (".csv", ".csv.crc"), archive_folder)
    chunked_records = gather_chunks(records, "line_id", boundaries, chunk_rows).select(
        "chunk_no", "text"
    )
    task_files.for_each_partition(
        chunked_records, partial(_write_chunk_files, folder_uri=folder.uri)
    )
    validate_chunks(folder, manifest)
    archive_folder.move_to(completed.part(split_no))
    return manifest


def require_complete_export(folder: Location) -> None:
    """Raise if the latest split into the folder started but did not pass validation."""
    pending, completed = (
        cls(folder / "_replaced").numbers() for cls in (_PendingSplits, VersionedOutput)
    )
    if max(pending, default=-1) > max(completed, default=-1):
        raise OSError(f"the last split into {folder.path} did not finish; split again")


def validate_chunks(folder: Location, manifest: DataFrame) -> None:
    """Raise unless the folder's .csv files and their row counts exactly match the manifest."""
    actual_counts = (
        read_chunks(folder).groupBy(col("file_name").alias("chunk_file")).count()
    )
    comparison = manifest.join(actual_counts, "chunk_file", "full")
    mismatch = comparison.filter(~col("row_count").eqNullSafe(col("count"))).first()
    if mismatch:
        raise OSError(
            f"{mismatch.chunk_file} holds {mismatch['count'] or 0} rows instead of {mismatch.row_count or 0}"
        )


def read_chunks(folder: Location) -> DataFrame:
    """Read chunks written by ``write_chunks``, adding ``file_name`` and ``line_id``. Malformed input fails the read.

    Use ``records.parse_csv`` for files of arbitrary size or origin.
    """
    raw_rows = (
        folder.spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).csv(folder.path)
    )
    with_file_name = raw_rows.withColumn(
        "file_name", col("_metadata.file_name")
    ).withMetadata("file_name", {})
    rows = with_file_name.selectExpr(
        "file_name", *(f"`{field.header}` AS {field.name}" for field in SOURCE_FIELDS)
    )
    return with_line_ids(rows, row_index_in_partition())


def chunk_number() -> Column:
    """Extract the chunk number from the end of ``file_name``, defaulting to 0."""
    return zeroifnull(
        regexp_extract("file_name", r"([0-9]+)\.csv\z", 1).try_cast("bigint")
    )


def with_line_ids(rows: DataFrame, place: Column | str = "line_no") -> DataFrame:
    """Add a ``line_id`` that increases in export order. ``place`` must increase within each chunk."""
    return rows.withColumn(
        "line_id", try_add(shiftleft(chunk_number(), _ROW_BITS), place)
    )


def _write_chunk_files(batches: Iterator[pa.RecordBatch], folder_uri: str) -> None:
    for chunk_no, buffers in groupby(_iter_chunk_buffers(batches), key=itemgetter(0)):
        with task_files.create(folder_uri, _FILE_NAME_TEMPLATE % chunk_no) as file:
            file.write(f"{_HEADER}\n".encode())
            for _, buffer in buffers:
                file.writelines([buffer, b"\n"])


def _iter_chunk_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Buffer]]:
    """Yield the chunk number and a buffer of newline-joined lines for each chunk in each batch."""
    for batch in batches:
        chunk_numbers, offsets = np.unique(
            batch["chunk_no"].to_numpy(), return_index=True
        )
        joined_lines = pc.binary_join(
            pa.ListArray.from_arrays([*offsets, len(batch)], batch["text"]), "\n"
        )
        yield from zip(
            chunk_numbers.tolist(), (text.as_buffer() for text in joined_lines)
        )
