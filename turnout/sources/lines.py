"""Read and write text files as a table of numbered lines (``file_name``, ``line_no``, ``line_text``).

A folder contains either plain files or the partitioned layout from ``write_lines``: one ``file=<name>`` subfolder
per file, holding that file's ordered parts. Neither layout requires a single task to process an entire file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    when,
)

from turnout.functions.file_names import decode_file_name, sanitize_file_name
from turnout.operators.sizes import materialize_for_size_estimate
from turnout.sources.folders import Location
from turnout.sources.tables import Materializer, materialize

LINES_PER_PART = 100_000

_BYTE_ORDER_MARK = "\ufeff"
# Maps each subfolder's sanitized name to the original file name, which may differ.
_NAMES_TABLE = "_index/names"


def read_lines(
    source: Location, extension: str = "", materializer: Materializer = materialize
) -> DataFrame:
    """Read lines from a file, or from a folder's files with ``extension``. Spark skips plain files '_*' and '.*'."""
    text_df = source.spark.read.text(source.path)
    return number_lines(
        scan_lines(text_df, extension),
        materializer,
        read_original_file_names(source) if "piece" in text_df.columns else None,
    )


def scan_lines(text_df: DataFrame, extension: str) -> DataFrame:
    """Select the columns that ``number_lines`` needs from a batch or streaming text source, filtered by extension."""
    is_partitioned = "piece" in text_df.columns
    scanned = text_df.select(
        col("file" if is_partitioned else "_metadata.file_name")
        .cast("string")
        .alias("file", metadata={}),
        (col("piece") if is_partitioned else lit(0)).alias("piece"),
        col("_metadata.file_block_start").alias("block_start", metadata={}),
        col("value").alias("line_text"),
    )
    return scanned.filter(col("file").endswith(extension))


def number_lines(
    scanned: DataFrame, materializer: Materializer, names: DataFrame | None = None
) -> DataFrame:
    """Assign line numbers directly from a scan of complete files. Partitioned files need their original ``names``.

    Large files are read in blocks by multiple tasks, each of which numbers its own lines. Cumulative line counts
    then give the offset to apply to each block's numbers, which avoids sorting the text.
    """
    lines = materializer(
        scanned.withColumn("read_order", monotonically_increasing_id())
    )
    block_keys = ["file", "piece", "block_start"]
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("read_order").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("piece", "block_start")
    )
    offsets = block_stats.select(
        *block_keys, (cumulative_lines - col("last")).alias("shift")
    )
    if names is None:
        offsets = offsets.withColumn("file_name", decode_file_name(col("file")))
    else:
        offsets = offsets.join(names, "file")
    return lines.join(materialize_for_size_estimate(offsets), block_keys).select(
        "file_name", (col("read_order") + col("shift")).alias("line_no"), "line_text"
    )


def read_original_file_names(folder: Location) -> DataFrame:
    """Read the ``file`` to ``file_name`` mapping saved by ``write_lines``. The folder path may be a glob pattern."""
    return folder.spark.read.schema("file string, file_name string").parquet(
        (folder / _NAMES_TABLE).path
    )


def write_lines(
    lines: DataFrame, folder: Location, piece_lines: int = LINES_PER_PART
) -> None:
    """Write a table of lines to a new folder of partitioned text files that round-trips through ``read_lines``."""
    index = col("line_no") - 1
    text = col("line_text")
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend another when it is part of the data.
    starts_with_bom = (index % piece_lines == 0) & text.startswith(_BYTE_ORDER_MARK)
    escaped_text = when(starts_with_bom, concat(lit(_BYTE_ORDER_MARK), text)).otherwise(
        text
    )
    keyed = lines.withColumns(
        {
            "file": sanitize_file_name(col("file_name")),
            "piece": floor(index / piece_lines),
        }
    )
    (
        keyed.repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "line_no")
        .select("file", "piece", escaped_text.alias("value"))
        .write.partitionBy("file", "piece")
        .option("maxRecordsPerFile", 0)
        .text(folder.path)
    )
    keyed.filter(col("line_no") == 1).select("file", "file_name").write.parquet(
        (folder / _NAMES_TABLE).path
    )
