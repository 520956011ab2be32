"""Compare an export's fingerprints with each other and with a hash store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from turnout.functions.fingerprints import row_hash, safe_hash
from turnout.operators.bloom import BloomTable
from turnout.operators.lookups import with_exists_flag
from turnout.schema import SOURCE_COLUMNS
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import read_table


def find_collisions(export: DataFrame) -> DataFrame:
    """Return each ``row_hash`` shared by rows with different source values."""
    variants = export.groupBy(*SOURCE_COLUMNS).agg(
        count("*").alias("rows"), F.min("line_id").alias("line_id")
    )
    hashes = variants.groupBy(row_hash().alias("row_hash")).agg(
        count("*").alias("variant_count"),
        F.sum("rows").alias("row_count"),
        F.min("line_id").alias("first_line_id"),
    )
    return hashes.filter(col("variant_count") > 1)


def classify_rows(
    export: DataFrame, known_hashes: DataFrame, history: DataFrame
) -> DataFrame:
    """Classify each row as 'unchanged' (known hash), 'modified' (new hash, known appointment) or 'new'."""
    rows = export.select("line_id", "appointment_id", row_hash().alias("row_hash"))
    rows = with_exists_flag(
        rows, known_hashes, "row_hash", "is_known", spread_by="line_id"
    )
    rows = with_exists_flag(
        rows,
        history,
        "appointment_id",
        "in_history",
        spread_by="line_id",
        sample=export,
    )
    status = (
        when(col("is_known"), "unchanged")
        .when(col("in_history"), "modified")
        .otherwise("new")
    )
    return rows.select("line_id", "appointment_id", status.alias("row_status"))


def merge_hashes(export: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Return each distinct hash as 'added' (export only), 'stale' (store only) or 'kept' (both)."""
    exported = export.select(
        row_hash().alias("row_hash"), lit(False).alias("is_stored")
    )
    stored = known_hashes.select("row_hash", lit(True).alias("is_stored"))
    export_count = count_if(~col("is_stored"))
    status = (
        when(export_count == 0, "stale")
        .when(bool_or("is_stored"), "kept")
        .otherwise("added")
    )
    by_hash = exported.unionByName(stored).groupBy("row_hash")
    return by_hash.agg(status.alias("hash_status"), export_count.alias("export_count"))


def probe_bloom_filter(export: DataFrame, bloom_filter: BloomTable) -> DataFrame:
    """Return ``maybe_seen`` per row: false means definitely new, true means stored or, rarely, a false positive."""
    hashed = export.select("line_id", row_hash().alias("row_hash"))
    return bloom_filter.probe(
        hashed, "row_hash", "maybe_seen", spread_by="line_id"
    ).drop("row_hash")


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint ``export_rows`` with ``row_hash`` (used by hash stores) and ``safe_hash`` (detects every change)."""
    exports = read_table(spark, data_dir, "export_rows")
    return exports.select(
        "line_id", row_hash().alias("row_hash"), safe_hash().alias("safe_hash")
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes in ``export_rows`` that ingestion based on ``row_hash`` would miss."""
    return find_collisions(read_table(spark, data_dir, "export_rows"))


def classify_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform a dry run of change detection for ``appointments``."""
    table_names = ("appointments", "hash_store", "cleaned_history")
    return classify_rows(*(read_table(spark, data_dir, name) for name in table_names))


def merge_hash_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the hashes of ``appointments`` into the ``merged_hashes`` table, which is seeded from ``hash_store``."""
    store = VersionedOutput(
        resolve_output_folder(spark, out_dir, "hashes") / "merged_hashes"
    )
    known_hashes = (
        store.read() if store.numbers() else read_table(spark, data_dir, "hash_store")
    )
    return store.replace(
        merge_hashes(read_table(spark, data_dir, "appointments"), known_hashes)
    )


def approx_seen_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ``appointments`` against a Bloom filter of ``hash_store`` instead of the store itself."""
    bloom_filter = BloomTable.build(
        read_table(spark, data_dir, "hash_store"), "row_hash"
    )
    return probe_bloom_filter(read_table(spark, data_dir, "appointments"), bloom_filter)
