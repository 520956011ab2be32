"""Exact deduplication by most-significant-digit radix partitioning. Compares raw bytes rather than hashes.

All documents start in one group. Each pass splits every group by the next chunk of bytes (the radix digit). A
document whose chunk is unique within its group has no duplicate and is filtered out. A group whose chunk is shorter
than the chunk size is fully compared: its members are byte-identical. The other groups continue to the next pass
with only their remaining bytes.

Most texts differ early, so the first chunk is small. The chunk size then grows so that long duplicates need few passes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, substr, substring

from turnout.llm.corpus import bytes_or_empty, drop_documents, deduplicate_by_id
from turnout.llm.storage import keep, workspace
from turnout.operators.lookups import skew_aware_join
from turnout.sources.tables import Materializer

INITIAL_CHUNK_BYTES = 256
CHUNK_GROWTH_FACTOR = 8
MAX_CHUNK_BYTES = 1 << 20


def mark_exact_copies(
    docs: DataFrame, first_digit_bytes: int = INITIAL_CHUNK_BYTES
) -> DataFrame:
    """Add ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` to each document.

    Texts are compared without normalization. Null and empty texts form one group. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    unique_id_docs = deduplicate_by_id(docs).drop("keep_id", "group_size", "kept")
    keep_id = coalesce("keep_id", "doc_id")
    return unique_id_docs.join(
        _find_duplicates(unique_id_docs, first_digit_bytes), "doc_id", "left"
    ).withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id == col("doc_id"),
        }
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the document with the largest id. Columns are unchanged."""
    return drop_documents(
        docs, mark_exact_copies(docs.select("doc_id", "text")).filter("NOT kept")
    )


def _find_duplicates(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents whose text occurs more than once."""
    candidates = docs.select(
        "doc_id", lit(0).alias("group"), bytes_or_empty().alias("rest")
    )
    duplicate_dfs = []
    with workspace(docs.sparkSession) as materialize:
        while not duplicate_dfs or not candidates.isEmpty():
            refined = _refine_groups(candidates, chunk_bytes, materialize)
            duplicate_dfs.append(
                refined.filter("ended").select("doc_id", "keep_id", "group_size")
            )
            candidates = refined.filter("NOT ended").select(
                "doc_id", col("keep_id").alias("group"), "rest"
            )
            chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
        return keep(reduce(DataFrame.union, duplicate_dfs))


def _refine_groups(
    candidates: DataFrame, chunk_bytes: int, materialize: Materializer
) -> DataFrame:
    """Split each group by its next chunk and drop singletons. Each new group is keyed by its largest id.

    Counts are aggregated map-side before the shuffle, and the skew-aware join spreads large groups across all tasks.
    """
    chunked = candidates.withColumns(
        {
            "digit": substring("rest", 1, chunk_bytes),
            "rest": substr("rest", lit(chunk_bytes + 1)),
        }
    )
    groups = chunked.groupBy("group", "digit").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    joined = skew_aware_join(
        chunked,
        materialize(groups.filter("group_size > 1")),
        ["group", "digit"],
        spread_by="doc_id",
        how="inner",
    )
    return materialize(
        joined.select(
            "doc_id",
            "keep_id",
            "group_size",
            (length("digit") < chunk_bytes).alias("ended"),
            "rest",
        )
    )
