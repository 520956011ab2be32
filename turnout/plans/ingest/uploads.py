"""Validate and ingest a folder of raw CSV uploads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from turnout.functions.csv_text import split_record
from turnout.functions.times import is_valid_timestamp
from turnout.operators.lookups import skew_aware_join
from turnout.operators.sizes import materialize_for_size_estimate
from turnout.plans.ingest.runs import Ingest
from turnout.schema import CLEANED_COLUMNS
from turnout.sources import uploads
from turnout.sources.chunks import CHUNK_ROWS, write_chunks
from turnout.sources.folders import Location, resolve_output_folder, staging_folder
from turnout.sources.lines import read_lines, write_lines
from turnout.sources.outputs import VersionedOutput
from turnout.sources.records import parse_csv, scan_csv
from turnout.sources.tables import Materializer, materialize, read_table, staging_area


def filter_accepted_lines(
    parsed_df: DataFrame, root: Location, materializer: Materializer = materialize
) -> DataFrame:
    """Return accepted lines as typed rows and write the rest to ``rejected_lines`` with a rejection reason."""
    accepted_df, rejected_df = uploads.split_accepted_rejected(
        materializer(uploads.with_rejections(parsed_df))
    )
    uploads.quarantine(rejected_df, root)
    return accepted_df


@contextmanager
def csv_export(file: Location, root: Location) -> Iterator[DataFrame]:
    """Yield a raw CSV file of any size as an export DataFrame, valid only inside the ``with`` block.

    A record's ``line_id`` is its starting line number. Empty fields become null, whether quoted or not.
    """
    with staging_area(file.spark) as materializer:
        accepted_df = filter_accepted_lines(
            parse_csv(scan_csv(file), materializer), root, materializer
        )
        yield accepted_df.withColumnRenamed("line_no", "line_id").replace("", None)


def split_csv_export(
    file: Location, root: Location, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Split a raw CSV file into the ``chunks`` folder and return the record and chunk counts in ``reports/split``."""
    with csv_export(file, root) as export:
        manifest_df = write_chunks(export, root / "chunks", chunk_rows)
        report_df = manifest_df.agg(
            lit(export.count()).cast("bigint").alias("records_read"),
            count("*").alias("chunks_written"),
            zeroifnull(F.sum("row_count")).alias("records_written"),
        )
    return VersionedOutput(root / "reports" / "split").replace(report_df)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return each file's status (read, ignored or bad header) and its line counts by parse result."""

    def count_lines(verdict: str) -> Column:
        return count_if(col("verdict") == verdict)

    status = (
        when(count_lines(uploads.IGNORED) > 0, uploads.IGNORED)
        .when(count_lines(uploads.BAD_HEADER) > 0, uploads.BAD_HEADER)
        .otherwise("read")
    )
    line_verdicts = (
        uploads.EMPTY,
        uploads.MALFORMED,
        uploads.BAD_NUMBER,
        uploads.ACCEPTED,
    )
    by_file = uploads.parse_lines(lines).groupBy("file_name")
    return by_file.agg(
        status.alias("file_status"),
        count("*").alias("line_count"),
        *(count_lines(verdict).alias(f"{verdict}_lines") for verdict in line_verdicts),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each file and column position, using well-formed lines."""
    headers = materialize_for_size_estimate(uploads.parse_headers(lines))
    field_counts = headers.select(
        "file_name", array_size("column_names").alias("field_count")
    )
    records = skew_aware_join(
        lines.filter(col("line_no") > 1),
        field_counts,
        ["file_name"],
        "line_no",
        "inner",
    )
    records = records.select(
        "file_name", "field_count", split_record(col("line_text")).alias("fields")
    )
    valid_fields = when(array_size("fields") == col("field_count"), col("fields"))
    values = records.select("file_name", posexplode(valid_fields)).withColumn(
        "value", nullif("col", lit(""))
    )

    value = col("value")
    value_type = (
        when(value.rlike(r"\A-?[0-9]++\z"), "integer")
        .when(is_valid_timestamp("value"), "timestamp")
        .when(value.rlike(r"\A-?[0-9]++\.[0-9]++\z"), "decimal")
    )
    type_aggs = (
        count_if(col("kind") == name).alias(f"{name}s")
        for name in ("integer", "decimal", "timestamp")
    )
    type_counts = (
        values.withColumn("kind", value_type)
        .groupBy("file_name", "pos")
        .agg(count(value).alias("values"), *type_aggs)
    )

    value_count = coalesce("values", lit(0))
    inferred_type = (
        when(value_count == 0, "empty")
        .when(value_count == col("integers"), "integer")
        .when(value_count == col("integers") + col("decimals"), "decimal")
        .when(value_count == col("timestamps"), "timestamp")
        .otherwise("string")
    )
    columns = headers.select(
        "file_name", posexplode("column_names").alias("pos", "column_name")
    )
    return columns.join(type_counts, ["file_name", "pos"], "left").select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        "column_name",
        value_count.alias("value_count"),
        inferred_type.alias("inferred_type"),
    )


def flag_type_mismatches(column_types: DataFrame) -> DataFrame:
    """Add ``differs``, true if the type is not the most common for that column name. Ties break alphabetically."""
    type_counts = column_types.groupBy("column_name", "inferred_type").count()
    most_common_type = min_by("inferred_type", struct(-col("count"), "inferred_type"))
    expected_types = materialize_for_size_estimate(
        type_counts.groupBy("column_name").agg(most_common_type.alias("usual_type"))
    )
    return skew_aware_join(
        column_types, expected_types, ["column_name"], spread_by="file_name"
    ).select(
        *column_types.columns,
        (col("inferred_type") != col("usual_type")).alias("differs"),
    )


def read_chunk_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse ``chunk_lines`` into typed rows, writing unparseable lines to ``rejected_lines``."""
    lines = read_table(spark, data_dir, "chunk_lines").filter(uploads.is_csv_file())
    return filter_accepted_lines(
        uploads.parse_lines(lines), resolve_output_folder(spark, out_dir, "upload")
    )


def audit_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the upload in ``chunk_lines`` before it is ingested."""
    return audit_lines(read_table(spark, data_dir, "chunk_lines"))


def infer_chunk_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each file in ``chunk_lines`` and flag type mismatches between files."""
    return flag_type_mismatches(
        materialize(infer_column_types(read_table(spark, data_dir, "chunk_lines")))
    )


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the upload archived in ``chunk_lines`` to a staging folder and ingest its files."""
    root = resolve_output_folder(spark, out_dir, "upload")
    with staging_folder(root) as staging_dir, staging_area(spark) as materializer:
        write_lines(read_table(spark, data_dir, "chunk_lines"), staging_dir / "upload")
        parsed_df = uploads.parse_lines(
            read_lines(staging_dir / "upload", ".csv", materializer)
        )
        appended_df = Ingest(root).run_parsed(
            parsed_df.withColumn("line_id", col("line_no"))
        )
    return appended_df.select(
        "file_name", col("line_id").alias("line_no"), "row_hash", *CLEANED_COLUMNS
    )
