"""Byte-level BPE tokenization that encodes each distinct word in the corpus only once.

1. Split texts into pre-tokens, called words here. Each block of texts is dictionary-encoded: it stores its
   distinct words, plus the dictionary index of the word at each position.
2. Explode the block dictionaries and shuffle by word. Apply BPE merges to each distinct word, then join its
   token ids back to the blocks that contain it.
3. Reassemble each block's token ids in position order.

Each block emits a word only once, so frequent words cause no skew. The positions, which are most of the data, are
bucketed by block and never shuffled. Decoding joins each token id to a lookup table of token bytes.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
)

from turnout.llm.corpus import bytes_or_empty, apply_text_udf, iter_rows
from turnout.llm.storage import keep
from turnout.operators.sizes import get_parallelism
from turnout.sources.folders import create_temp_folder
from turnout.sources.tables import create_local_dataframe, write_bucketed

# Standard pre-tokenization regex for byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is sent to every task, so its size is capped.
MAX_VOCABULARY_BYTES = 16 << 20
BLOCK_BYTES = 32 << 20
# Shuffle the words in several passes to keep shuffle files well below the size of the corpus.
NUM_SHUFFLE_PASSES = 3

_BYTES_PER_DOCUMENT = 32
_POSITIONS_PER_RUN = 1 << 18
_IDS_PER_SLICE = 1 << 14
# Per-row overhead far exceeds the cost of a lookup, so pack several ids into each row and join them one by one.
_IDS_PER_ROW = 8
_RUNS_SCHEMA = "block long, doc_ids array<long>, ends array<int>, positions binary, known_words int, new_words array<binary>"
_ENCODED_SCHEMA = "doc_id long, ids array<int>, packed_ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id (also the merge rank), plus the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"expected at most {MAX_VOCABULARY_BYTES} bytes of tokens")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                },
                pattern,
            )

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.ranks.values()))

    def token_table(self, spark: SparkSession) -> DataFrame:
        return keep(
            create_local_dataframe(
                spark, self.ranks.items(), "token binary, id int"
            ).coalesce(1)
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Return token ids by merging the lowest-ranked adjacent pair (leftmost on ties) until no merge applies."""
        get_rank, size = self.ranks.get, len(word)
        if word in self.ranks:
            return [self.ranks[word]]
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        merges = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, middle, end = heapq.heappop(merges)
            if end_of[start] != middle or end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_of[end] = end, None, start
            if start and (rank := get_rank(word[start_of[start] : end])) is not None:
                heapq.heappush(merges, (rank, start_of[start], start, end))
            if end < size and (rank := get_rank(word[start : end_of[end]])) is not None:
                heapq.heappush(merges, (rank, start, end, end_of[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(end_of) if end]


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and ``packed_ids`` (little-endian uint32).

    Each pre-token is encoded independently, and there are no special tokens. Null or empty text produces no
    token ids. Rows with a null or duplicate ``doc_id`` are encoded like any other.
    """
    spark = docs_df.sparkSession
    pretokenize = partial(
        _pretokenize, pattern=vocabulary.pattern, block_bytes=block_bytes
    )
    runs_df = docs_df.select("doc_id", bytes_or_empty()).mapInArrow(
        pretokenize, _RUNS_SCHEMA
    )
    runs_df = write_bucketed(
        runs_df, create_temp_folder(spark) / "runs", "block", get_parallelism(spark)
    )

    words_df = runs_df.selectExpr(
        "block", "known_words", "posexplode(new_words) AS (place, word)"
    )
    words_df = words_df.selectExpr("block", "known_words + place AS number", "word")
    shards = (
        words_df.filter(crc32("word") % NUM_SHUFFLE_PASSES == shard)
        for shard in range(NUM_SHUFFLE_PASSES)
    )
    token_ids_df = reduce(
        DataFrame.union,
        (keep(_with_token_ids(shard_df, vocabulary)) for shard_df in shards),
    )

    cogrouped = (
        runs_df.drop("known_words", "new_words")
        .groupBy("block")
        .cogroup(token_ids_df.groupBy("block"))
    )
    id_type = vocabulary.id_type
    encoded_df = cogrouped.applyInArrow(
        lambda runs, words: _reassemble(runs, words, id_type), _ENCODED_SCHEMA
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "packed_ids"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with ``decoded``, the concatenated token bytes, without a shuffle. Other columns are kept.

    A null or empty array decodes to empty bytes. An array with an out-of-vocabulary id decodes to null.
    """
    passthrough_cols = encoded_df.drop("ids", "decoded").columns
    row = struct(
        *(f"`{name}`" for name in passthrough_cols), lit(True).alias("decoded")
    )
    starts = sequence(lit(1), greatest(F.size("ids"), lit(1)), lit(_IDS_PER_SLICE))
    # Spark buffers all rows exploded from one input row, so explode long documents one slice at a time.
    slices = posexplode(
        transform(starts, lambda start: F.slice("ids", start, _IDS_PER_SLICE))
    )
    sliced_df = encoded_df.select(row.alias("row"), slices.alias("slice", "ids"))
    offsets = explode(
        sequence(lit(0), greatest(F.size("ids") - 1, lit(0)), lit(_IDS_PER_ROW))
    )
    tokens_df = sliced_df.withColumn("place", offsets).selectExpr(
        "if(slice = 0 AND place = 0, row, NULL) AS row",
        "X'' AS bytes",
        *(f"get(ids, place + {i}) AS id_{i}" for i in range(_IDS_PER_ROW)),
    )
    lookup_df = broadcast(vocabulary.token_table(encoded_df.sparkSession))
    for i in range(_IDS_PER_ROW):
        tokens_df = tokens_df.withColumnRenamed(f"id_{i}", "id").join(
            lookup_df, "id", "left"
        )
        tokens_df = tokens_df.withColumn(
            "bytes", expr("concat(bytes, if(id IS NULL, X'', token))")
        ).drop("id", "token")
    decoded_df = tokens_df.mapInArrow(_concatenate_tokens, tokens_df.schema)
    return decoded_df.select(
        *(f"row.`{name}`" for name in passthrough_cols), col("bytes").alias("decoded")
    )


class _BlockEncoder:
    """Dictionary-encodes a block's words in first-seen order and emits its documents in runs of bounded size."""

    def __init__(self, name: int):
        self.name = name
        self.numbers = defaultdict(count().__next__)
        self._begin_run()

    def add(self, doc_id: int | None, words: list[str]) -> None:
        self.positions.extend(map(self.numbers.__getitem__, words))
        self.doc_ids.append(doc_id)
        self.ends.append(len(self.positions))

    def take_run(self) -> pa.RecordBatch:
        newest_first = islice(
            reversed(self.numbers), len(self.numbers) - self.known_words
        )
        new_words = [word.encode(errors="surrogateescape") for word in newest_first][
            ::-1
        ]
        run = {
            "block": pa.array([self.name], pa.int64()),
            "doc_ids": pa.array([self.doc_ids], pa.list_(pa.int64())),
            "ends": pa.array([self.ends], pa.list_(pa.int32())),
            "positions": pa.array([_pack(self.positions)]),
            "known_words": pa.array([self.known_words], pa.int32()),
            "new_words": pa.array([new_words], pa.list_(pa.binary())),
        }
        self._begin_run()
        return pa.record_batch(run)

    def _begin_run(self) -> None:
        self.doc_ids, self.ends, self.positions, self.known_words = (
            [],
            [],
            [],
            len(self.numbers),
        )


def _pretokenize(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    find_words = regex.compile(pattern).findall
    encoder = _BlockEncoder(TaskContext.get().partitionId() << 32)
    bytes_used = 0
    for batch in batches:
        for doc_id, text in iter_rows(batch):
            encoder.add(
                doc_id,
                find_words(text.decode(errors="surrogateescape"), concurrent=False),
            )
            bytes_used += len(text) + _BYTES_PER_DOCUMENT
            if (
                bytes_used >= block_bytes
                or len(encoder.positions) >= _POSITIONS_PER_RUN
            ):
                yield encoder.take_run()
            if bytes_used >= block_bytes:
                encoder = _BlockEncoder(encoder.name + 1)
                bytes_used = 0
    if encoder.ends:
        yield encoder.take_run()


def _with_token_ids(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each block's words with their token ids, packed in the smallest integer type that fits."""
    id_type = vocabulary.id_type
    ids = apply_text_udf(
        lambda word: np.array(vocabulary.encode_word(word), id_type).tobytes(),
        "binary",
        "word",
    )
    lookup_df = words_df.select("word").distinct().withColumn("ids", ids)
    return words_df.join(lookup_df.hint("merge"), "word").drop("word")


def _reassemble(runs: pa.Table, words: pa.Table, id_type: np.dtype) -> pa.Table:
    ids_by_word = words.sort_by("number")["ids"].combine_chunks()
    batches = []
    for run in runs.to_struct_array():
        doc_bounds = np.array([0, *run["ends"].as_py()], np.int32)
        ids_by_position = ids_by_word.take(
            _unpack(run["positions"].as_py(), doc_bounds[-1])
        )
        encoded_docs = pc.binary_join(
            pa.ListArray.from_arrays(doc_bounds, ids_by_position), b""
        ).to_pylist()
        offsets = (
            np.cumsum([0, *map(len, encoded_docs)], dtype=np.int32) // id_type.itemsize
        )
        ids = np.frombuffer(b"".join(encoded_docs), id_type).astype("<i4")
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(encoded_docs),
            [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)],
        )
        columns = [
            run["doc_ids"].values,
            pa.ListArray.from_arrays(offsets, ids),
            packed,
        ]
        batches.append(pa.record_batch(columns, ["doc_id", "ids", "packed_ids"]))
    return pa.Table.from_batches(batches)


def _concatenate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's tokens. Its rows arrive in order, and only the first has the passthrough columns."""
    pending = []
    for batch in batches:
        starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(starts):
            last_start = starts[-1].as_py()
            yield _concatenate_token_batches([*pending, batch.slice(0, last_start)])
            pending, batch = [], batch.slice(last_start)
        pending.append(batch)
    if pending:
        yield _concatenate_token_batches(pending)


def _concatenate_token_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    tokens = pa.concat_batches(batches)
    starts = pc.indices_nonzero(tokens["row"].is_valid())
    token_lists = pa.ListArray.from_arrays(
        [*starts.to_pylist(), len(tokens)], tokens["bytes"]
    )
    return pa.record_batch(
        [tokens["row"].take(starts), pc.binary_join(token_lists, b"")], ["row", "bytes"]
    )


def _pack(values: list[int]) -> bytes:
    """Byte-shuffle and compress integers. Most are small, so grouping bytes by significance compresses well."""
    return pa.compress(
        np.array(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack(packed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 4 * int(size), "zstd"), np.uint8
    ).reshape(4, size)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
