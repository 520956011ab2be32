"""Jobs that run the operators on a directory of tables: ``documents``, ``labels`` and ``pages``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from turnout.llm import (
    bpe,
    exact_dedup,
    main_text,
    mixing,
    passages,
    quality,
    simhash,
    toxicity,
    warc,
)
from turnout.llm.corpus import text_or_empty
from turnout.llm.storage import keep
from turnout.sources.folders import resolve_output_folder
from turnout.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def mixed_sources(
    spark: SparkSession, data_dir: str, config: mixing.MixConfig = mixing.MixConfig()
) -> DataFrame:
    """Sample a mixture with rebalanced sources and return each sampled document's epoch and position."""
    sampled = mixing.mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text"),
        config,
    )
    return sampled.drop("text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    hashed = encoded.select(
        "doc_id", "n_tokens", sha2("packed_ids", 256).alias("ids_sha256"), "ids"
    )
    return (
        bpe.decode(hashed, vocabulary)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return exact_dedup.mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. One third are ``held_out`` from training for evaluation."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, whether it is kept, and the learned rule that rejects it, if any."""
    statistics = keep(
        quality.compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    rules = quality.learn_quality_rules(
        statistics, read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back and return each page's record metadata."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, out_dir, "archives"),
    )
    records = warc.resolve_revisits(warc.read_archives(archives, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using an extractor fitted on a sample of the same pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.fit_extractor(pages))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.learn_toxicity(
        read_table(spark, data_dir, "documents").filter(~_is_held_out()), labels
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
