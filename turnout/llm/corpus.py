"""Document and word definitions shared by all operators, and helpers for running Python UDFs on text."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from turnout.operators.bloom import BloomTable
from turnout.operators.dedupe import last_per_key

# Matches the same words as Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A Bloom filter with this many blocks uses 40 MB and has capacity for 16 million ids.
MAX_BLOOM_FILTER_BLOCKS = 1 << 20

_ROWS_PER_BATCH = 256


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def bytes_or_empty(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(process_texts, spark_type)(bytes_or_empty(column))


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values using ``mapInArrow``, emitting one row per yielded tuple."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (result for row in iter_rows(batch) for result in func(*row))
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, schema)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Lazily convert a batch to tuples of Python values, one row at a time."""
    return (tuple(value.as_py() for value in row) for row in zip(*batch.columns))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric key so that all rows with the same key are in one table."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.Table.from_batches(pending)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    Only the ids are shuffled unless duplicates exist.
    """
    non_null_df = df.where(col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().where("count > 1").isEmpty():
        return non_null_df
    return last_per_key(
        non_null_df,
        [id_column],
        struct(text_or_empty(text_column), to_json(struct("*"))),
    )


def drop_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate by id and drop the ids in ``excluded_df``, keeping all columns and all rows with a null id."""
    remaining_df = deduplicate_by_id(docs_df).join(
        excluded_df.select("doc_id"), "doc_id", "left_anti"
    )
    return docs_df.where(col("doc_id").isNull()).unionByName(remaining_df)


def sample_by_hash(df: DataFrame, hash_column: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest 64-bit hash. A prefilter limits the sort to about twice that many."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(col(hash_column) <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_column)
        .limit(size)
    )


def prefilter_labelled_docs(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the id and text of all labelled documents, plus a few false positives, to reduce a later join's shuffle.

    Broadcasts a Bloom filter of the labelled ids. If it is too large to broadcast, all documents are returned.
    """
    long_id = col("doc_id").cast("long").alias("doc_id")
    texts_df = docs_df.select(long_id, "text")
    bloom = BloomTable.build(labels_df.select(long_id), "doc_id")
    if bloom.block_count > MAX_BLOOM_FILTER_BLOCKS:
        return texts_df
    probed_df = replace(bloom, blocks=broadcast(bloom.blocks)).probe(
        texts_df, "doc_id", "passes", spread_by="text"
    )
    return probed_df.where("passes").drop("passes")


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose numeric key may be in ``keys_df``, or all rows if the Bloom filter is too large to broadcast."""
    bloom = BloomTable.build(keys_df.select(column), column)
    if bloom.block_count > MAX_BLOOM_FILTER_BLOCKS:
        return df
    probed_df = replace(bloom, blocks=broadcast(bloom.blocks)).probe(
        df, column, "passes", spread_by="doc_id"
    )
    return probed_df.where("passes").drop("passes")


def with_label(df: DataFrame, labels_df: DataFrame, column: str) -> DataFrame:
    """Inner-join the 0/1 labels in ``column`` on ``doc_id`` as ``label``. Conflicting labels resolve to 1."""
    resolved_df = (
        labels_df.where(col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
    )
    return df.join(resolved_df, "doc_id")
