"""Find seeds (hashed word n-grams) shared by multiple documents, along with their first occurrence in the corpus.

A corpus has about as many seeds as words, so they are shuffled as packed arrays rather than one row per seed.
Documents are stored in blocks. Each block deduplicates its seeds before sending them to their hash buckets, so
frequent seeds do not cause skew. A bucket responds only for seeds that are shared.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from turnout.llm.partners import run_in_passes, estimate_shuffle_passes
from turnout.llm.storage import workspace
from turnout.llm.stretches import find_run_boundaries
from turnout.operators.sizes import estimate_size_bytes, get_parallelism
from turnout.sources.tables import Materializer

if TYPE_CHECKING:
    from turnout.llm.passages import Matching

# Approximate number of words per block and maximum seeds per bucket. A task holds one block or bucket at a time.
BLOCK_WORDS = 400_000

# Approximate size of one word's seed in a shuffle file.
_SEED_BYTES = 14
_TEXT_BYTES_PER_BATCH = 1 << 16
_DOCS_SCHEMA = "block long, doc_id long, word_count int, words binary"
_MESSAGES_SCHEMA = "address long, sender long, records binary"
_SEED_DTYPE = np.dtype(
    [("gram", "<i8"), ("doc_id", "<i8"), ("place", "<i4"), ("in_several", "?")]
)
_RESPONSE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("source_id", "<i8"), ("place", "<i4"), ("source_place", "<i4")]
)


class Hasher:
    def __init__(self, matching: "Matching"):
        self.matching = matching
        self.factors = (
            np.random.default_rng(0).integers(1 << 63, size=matching.min_words) | 1
        )

    @staticmethod
    def words(texts: list[bytes]) -> list[bytes]:
        """Return the packed word hashes of each text. A word's hash is the sum of its 8-byte chunk hashes."""
        joined = b" ".join([b"", *texts, b" " * 8]).lower()
        chars = np.frombuffer(joined, np.uint8)
        is_space = (chars == ord(" ")) | ((chars >= ord("\t")) & (chars <= ord("\r")))
        word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = word_bounds[::2] + 1
        lengths = word_bounds[1::2] - word_bounds[::2]
        hashes = _hash_chunks(joined, starts, lengths)

        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, counts)
        offsets = 8 * (
            np.arange(1, len(word_idx) + 1)
            - np.repeat(counts.cumsum() - counts, counts)
        )
        np.add.at(
            hashes,
            word_idx,
            _hash_chunks(
                joined, starts[word_idx] + offsets, lengths[word_idx] - offsets
            ),
        )

        packed = (hashes >> 32).astype("<u4").tobytes()
        bounds = 4 * np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return [packed[start:end] for start, end in pairwise(bounds.tolist())]

    def grams(self, words: np.ndarray, length: int) -> np.ndarray:
        return np.correlate(words.astype(np.int64), self.factors[:length])

    def winnow(self, kmers: np.ndarray) -> np.ndarray:
        """Select the minimum hash in each window as its seed."""
        return sliding_window_view(kmers, len(kmers) - self.matching.window + 1).min(
            axis=0
        )


class Block:
    """Documents concatenated in ID order. Block offsets count words from the start of the block."""

    def __init__(self, docs: pa.Table | pa.RecordBatch, hasher: Hasher):
        docs = docs.sort_by("doc_id")
        length = hasher.matching.seed_words
        word_counts = docs["word_count"].to_numpy()
        self.doc_ids = docs["doc_id"].to_numpy()
        self.packed = docs["words"].to_numpy(zero_copy_only=False)
        self.starts = np.concatenate([[0], word_counts.cumsum()])
        self.doc_nos = np.repeat(np.arange(len(docs), dtype=np.int32), word_counts)
        self.kmers = hasher.grams(
            np.frombuffer(b"".join([*self.packed, bytes(4 * length - 4)]), "<u4"),
            length,
        )
        self.is_seed = np.ones(len(self.kmers), bool)
        self.is_seed[self.starts[1:, None] - np.arange(1, length)] = False
        if hasher.matching.window > 1:
            for doc_slice in map(slice, self.starts, self.starts[1:] - length + 1):
                self.is_seed[doc_slice] = np.isin(
                    self.kmers[doc_slice], hasher.winnow(self.kmers[doc_slice])
                )

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each block offset to a document ID and a word position in that document."""
        doc_idx = self.doc_nos[offsets]
        return self.doc_ids[doc_idx], (offsets - self.starts[doc_idx]).astype(np.int32)


class Matches(NamedTuple):
    """Ascending block offsets of shared seeds, with each seed's first occurrence in the corpus."""

    spots: np.ndarray
    source_ids: np.ndarray
    source_places: np.ndarray


def map_matches(
    texts: DataFrame,
    hasher: Hasher,
    func: Callable[[Block, Matches], Iterable[tuple]],
    schema: str,
    store: Materializer,
) -> DataFrame:
    """Apply ``func`` to each block of (``doc_id``, ``text``) rows with shared seeds and materialize its output."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_block(block_docs: pa.Table, responses: pa.Table) -> pa.Table:
        rows = []
        if len(responses):
            block = Block(block_docs, hasher)
            rows += func(
                block,
                _expand_matches(block, _unpack_messages(responses, _RESPONSE_DTYPE)[0]),
            )
        return pa.Table.from_struct_array(pa.array(rows, row_type))

    with workspace(texts.sparkSession) as store_temp:
        to_blocks = partial(
            _build_blocks, hasher, to_arrow_type(DataType.fromDDL(_DOCS_SCHEMA))
        )
        docs = store_temp(texts.mapInArrow(to_blocks, _DOCS_SCHEMA))
        word_count = docs.agg(F.sum("word_count")).first()[0] or 0

        def match_seeds(part: int, parts: int) -> DataFrame:
            buckets = max(
                2 * get_parallelism(texts.sparkSession),
                word_count // (parts * BLOCK_WORDS),
            )
            requests = docs.mapInArrow(
                partial(_emit_seeds, hasher, part, parts, buckets), _MESSAGES_SCHEMA
            )
            return store_temp(
                requests.groupBy("address").applyInArrow(
                    _resolve_first_occurrences, _MESSAGES_SCHEMA
                )
            )

        responses = run_in_passes(
            estimate_shuffle_passes(_SEED_BYTES * word_count, docs), match_seeds
        )

        def process_responses(part: int, parts: int) -> DataFrame:
            grouped_docs, grouped_responses = (
                df.where(f"pmod(xxhash64({key}), {parts}) = {part}").groupBy(key)
                for df, key in ((docs, "block"), (responses, "address"))
            )
            return store(
                grouped_docs.cogroup(grouped_responses).applyInArrow(
                    process_block, schema
                )
            )

        return run_in_passes(
            estimate_shuffle_passes(
                4 * word_count + 2 * estimate_size_bytes(responses), docs
            ),
            process_responses,
        )


def may_be_in_passage(
    block: Block, offsets: np.ndarray, matching: "Matching"
) -> np.ndarray:
    """Return a mask of the shared seeds that lie in a document range with enough of them to form a passage.

    In a run of matching words, all but the last ``seed_words - 1`` start a shared seed, and a passage with n edits has
    at most n + 1 runs. This gives a minimum seed count for each length, in both the document and its source.
    """
    if matching.window > 1:
        return np.ones(len(offsets), bool)
    tail = matching.seed_words - 1
    size = len(block.kmers)
    density = max(matching.min_identity - tail * (1 - matching.min_identity), 0)
    is_shared = np.zeros(size, bool)
    all_offsets = np.arange(size)
    is_shared[offsets] = True
    # The large increment at each document boundary prevents ranges from spanning documents.
    deficit_after = (
        density * (all_offsets + 1) - is_shared.cumsum() + block.doc_nos * (2.0 * size)
    )
    deficit_before = deficit_after - density + is_shared
    starts = np.searchsorted(
        np.maximum.accumulate(deficit_before),
        deficit_after - tail * (1 - density) - 1e-3,
    )
    starts[all_offsets + matching.seed_words - starts < matching.min_words] = size
    return np.minimum.accumulate(starts[::-1])[::-1][offsets] <= offsets


def _hash_chunks(text: bytes, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Hash up to 8 bytes from each start offset, together with the number of bytes ``remaining`` in the word."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=1)[starts]
    remaining = remaining.view(np.uint64)
    hashes <<= 64 - 8 * np.minimum(remaining, 8)
    for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes ^= hashes >> 32
        hashes *= factor
        hashes += remaining
    return hashes


def _hash_texts(hasher: Hasher, texts: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Yield each document's ID and packed word hashes, working in small batches that fit in the CPU cache."""
    ends = pc.binary_length(texts["text"]).to_numpy().cumsum()
    for start, end in pairwise(find_run_boundaries(ends // _TEXT_BYTES_PER_BATCH)):
        yield from zip(
            texts["doc_id"][start:end].to_pylist(),
            hasher.words(texts["text"][start:end].to_pylist()),
        )


def _build_blocks(
    hasher: Hasher, row_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group hashed texts into blocks, skipping any too short for a passage. A block's ID is its first ``doc_id``."""
    rows, size = [], 0
    for doc_id, packed in (
        row for batch in batches for row in _hash_texts(hasher, batch)
    ):
        if (word_count := len(packed) // 4) >= hasher.matching.min_words:
            rows.append((rows[0][0] if rows else doc_id, doc_id, word_count, packed))
            size += word_count
        if size >= BLOCK_WORDS:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _emit_seeds(
    hasher: Hasher,
    part: int,
    parts: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each block's distinct seeds in hash partition ``part``, with their first occurrence in the block."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise(find_run_boundaries(block_ids)):
            block = Block(batch[start:end], hasher)
            offsets = np.flatnonzero(
                block.is_seed
                & (block.kmers.astype(np.uint8) * np.uint16(parts) >> 8 == part)
            )
            codes, ngrams = pd.factorize(block.kmers[offsets])
            first_offsets = offsets[
                find_run_boundaries(np.maximum.accumulate(codes))[:-1]
            ]
            seeds = np.zeros(len(ngrams), _SEED_DTYPE)
            seeds["gram"] = ngrams
            seeds["doc_id"], seeds["place"] = block.locate(first_offsets)
            seeds["in_several"][
                codes[block.doc_nos[offsets] != block.doc_nos[first_offsets][codes]]
            ] = True
            yield _pack_messages(block_ids[start], (ngrams >> 32) % buckets, seeds)


def _resolve_first_occurrences(parcels: pa.Table) -> pa.Table:
    """Find the first occurrence of each shared seed in a bucket and build responses for the requesting blocks."""
    seeds, senders = _unpack_messages(parcels, _SEED_DTYPE)
    codes, ngrams = pd.factorize(seeds["gram"])
    shared_idx = np.flatnonzero(seeds["in_several"] | (np.bincount(codes)[codes] > 1))
    seeds = seeds.take(shared_idx)
    codes = codes[shared_idx]
    first_ids = np.full(len(ngrams), np.iinfo(np.int64).max)
    first_positions = np.zeros(len(ngrams), np.int32)
    np.minimum.at(first_ids, codes, seeds["doc_id"].copy())
    is_first = seeds["doc_id"] == first_ids[codes]
    first_positions[codes[is_first]] = seeds["place"][is_first]
    responses = np.empty(len(seeds), _RESPONSE_DTYPE)
    responses["doc_id"], responses["place"] = seeds["doc_id"], seeds["place"]
    responses["source_id"], responses["source_place"] = (
        first_ids[codes],
        first_positions[codes],
    )
    return pa.Table.from_batches(
        [_pack_messages(parcels["address"][0].as_py(), senders[shared_idx], responses)]
    )


def _expand_matches(block: Block, responses: np.ndarray) -> Matches:
    """Expand each response to all occurrences of its seed in the block."""
    request_offsets = (
        block.starts[np.searchsorted(block.doc_ids, responses["doc_id"])]
        + responses["place"]
    )
    # Deduplicate the responses: a block split across batches requests a seed once per batch.
    ngrams, response_idx = np.unique(block.kmers[request_offsets], return_index=True)
    codes = pd.Index(ngrams).get_indexer(block.kmers)
    offsets = np.flatnonzero(block.is_seed & (codes >= 0))
    response_idx = response_idx[codes[offsets]]
    return Matches(
        offsets,
        responses["source_id"][response_idx],
        responses["source_place"][response_idx],
    )


def _pack_messages(
    sender: int, addresses: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Serialize records into one row per destination address."""
    order = np.argsort(addresses)
    addresses = addresses[order]
    packed = records.take(order).tobytes()
    bounds = find_run_boundaries(addresses)
    payloads = [
        packed[start:end]
        for start, end in pairwise((bounds * records.itemsize).tolist())
    ]
    columns = (
        addresses[bounds[:-1]],
        np.full(len(payloads), sender),
        pa.array(payloads, pa.binary()),
    )
    return pa.record_batch(list(columns), ["address", "sender", "records"])


def _unpack_messages(
    parcels: pa.Table, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of records and their senders."""
    payloads = parcels["records"].to_numpy()
    counts = [len(payload) // record_type.itemsize for payload in payloads]
    return np.frombuffer(b"".join(payloads), record_type), np.repeat(
        parcels["sender"].to_numpy(), counts
    )
