"""Convert raw documents to training tokens: filter toxicity, drop exact and near duplicates, mix sources, tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input columns. Null texts are
treated as empty strings, and empty input produces empty output. The two deduplication stages keep one row per ID
and pass through rows with a null ID; the other stages do not special-case duplicate or null IDs.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from turnout.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from turnout.llm.storage import keep, workspace
from turnout.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping the document with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to rebalance the sources. Each document may appear zero or more times."""
    packed_df = docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("others")
    )
    sampled_df = mixing.mix_sources(packed_df).select("others.*", "text")
    return sampled_df.select(*(f"`{name}`" for name in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE, returning ``doc_id``, ``n_tokens`` and token ``ids``."""
    return bpe.encode(docs, queries.load_vocabulary()).drop("packed_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]
    ).write.parquet(sys.argv[2])
