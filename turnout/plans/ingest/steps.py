"""Ingest steps shared by the batch and streaming jobs.

An export contains ``file_name``, ``line_id`` (which defines row order) and the source fields.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    struct,
    unhex,
    when,
)

from turnout.functions.features import cleaned_columns, has_valid_age
from turnout.functions.file_names import sanitize_file_name
from turnout.functions.fingerprints import row_hash
from turnout.operators.dedupe import first_per_key
from turnout.operators.lookups import KeyIndex, with_exists_flag
from turnout.sources.tables import Materializer
from turnout.sources.uploads import split_accepted_rejected, with_rejections


def hash_and_clean(
    export: DataFrame, fingerprint: Callable[[], Column] = row_hash, *extra_cols: str
) -> DataFrame:
    """Project each row to its ``row_hash`` and cleaned columns, dropping the raw text before any shuffle."""
    return export.select(
        "line_id",
        "file_name",
        fingerprint().alias("row_hash"),
        *cleaned_columns(),
        *extra_cols,
    )


def index_hashes(known_hashes: DataFrame) -> KeyIndex:
    """Build a lookup index of the known hashes for reuse across batches."""
    return KeyIndex.of(_hashes_to_binary(known_hashes), "row_hash")


def mark_known_hashes(rows: DataFrame, known_hashes: DataFrame | KeyIndex) -> DataFrame:
    """Add ``is_known``, true if ``row_hash`` is in ``known_hashes``. Hashes are shuffled as binary, not hex."""
    lookup = (
        known_hashes
        if isinstance(known_hashes, KeyIndex)
        else _hashes_to_binary(known_hashes)
    )
    flagged_df = with_exists_flag(
        rows.withColumn("row_hash", unhex("row_hash")),
        lookup,
        "row_hash",
        "is_known",
        "line_id",
    )
    return flagged_df.withColumn("row_hash", lower(F.hex("row_hash")))


def prepare_export(
    export: DataFrame,
    known_hashes: DataFrame | KeyIndex,
    fingerprint: Callable[[], Column] = row_hash,
) -> DataFrame:
    """Hash and clean the export, then add the ``is_known`` flag."""
    return mark_known_hashes(hash_and_clean(export, fingerprint), known_hashes)


def prepare_parsed_records(
    parsed_df: DataFrame,
    known_hashes: DataFrame | KeyIndex,
    materializer: Materializer,
    fingerprint: Callable[[], Column] = row_hash,
) -> tuple[DataFrame, DataFrame]:
    """Prepare and materialize parsed CSV records (with ``line_id``) in one pass; return (accepted, rejected)."""
    hashed_df = hash_and_clean(with_rejections(parsed_df), fingerprint, "rejection")
    return split_accepted_rejected(
        materializer(mark_known_hashes(hashed_df, known_hashes))
    )


def new_rows(flagged_df: DataFrame, per_file: bool = True) -> DataFrame:
    """Return new rows with a valid age, deduplicated to the first per appointment (per file if ``per_file``)."""
    # Put the ID first: Spark sorts by these keys, and the ID alone resolves nearly every comparison.
    dedup_keys = ["appointment_id", "file_name"] if per_file else ["appointment_id"]
    return first_per_key(
        flagged_df.filter(_is_candidate()).drop("is_known"), dedup_keys, "line_id"
    )


def intake(flagged_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count raw rows, new rows and new rows with an invalid age for each file."""
    is_new = ~col("is_known")
    return flagged_df.groupBy("file_name").agg(
        count("*").alias("raw_rows"),
        count_if(is_new).alias("new_rows"),
        count_if(is_new & ~has_valid_age()).alias("bad_age_rows"),
        *extra_aggs,
    )


def build_file_report(intake_counts: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Reconcile each file's intake counts with the rows that were appended."""
    appended_counts = appended_df.groupBy("file_name").agg(
        count("*").alias("kept_rows")
    )
    return _reconcile_counts(
        intake_counts.join(appended_counts, "file_name", "left").fillna(0, "kept_rows")
    )


def build_expected_file_report(flagged_df: DataFrame) -> DataFrame:
    """Build the per-file report that would result from applying ``new_rows``."""
    # Wrap the ID in a struct so that null counts as one distinct value.
    appointment_count = count_distinct(when(_is_candidate(), struct("appointment_id")))
    return _reconcile_counts(intake(flagged_df, appointment_count.alias("kept_rows")))


def write_per_file(rows: DataFrame, path: str) -> None:
    """Write one ``file=<name>`` partition per source file. Very large files are rebalanced across several tasks."""
    output_df = rows.withColumn("file", sanitize_file_name(col("file_name")))
    output_df.hint("rebalance", "file").write.partitionBy("file").parquet(path)


def _hashes_to_binary(known_hashes: DataFrame) -> DataFrame:
    """Decode stored hashes to binary. Matching is exact, so values that are not lowercase hex are dropped."""
    digest = unhex("row_hash")
    return known_hashes.filter(lower(F.hex(digest)) == col("row_hash")).select(
        digest.alias("row_hash")
    )


def _reconcile_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "file_name",
        "raw_rows",
        "new_rows",
        "bad_age_rows",
        (col("new_rows") - col("bad_age_rows") - col("kept_rows")).alias(
            "duplicate_rows"
        ),
        "kept_rows",
        (col("new_rows") == 0).alias("skipped"),
    )


def _is_candidate() -> Column:
    return ~col("is_known") & has_valid_age()
