"""Pack seeds and their context words into segments before a shuffle, and unpack them afterwards.

A seed's context window (``stretch``) is many times longer than the seed, and adjacent windows overlap almost entirely.
Nearby seeds in a document with the same shuffle key (``home``) therefore share one row and one segment. A repeated
line or a run of a single word is then shuffled once rather than once per word.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from turnout.llm.corpus import rebatch_by_key

if TYPE_CHECKING:
    from turnout.llm.passages import Matching

# Seed states: needs no match; unmatched as in its last search; unmatched; unmatched and directly after an unmatched seed.
COVERED, SEARCHED, OPEN, STILL_OPEN = range(4)
# ``place`` is the first seed's position, and ``states`` has one byte per word from there to the last seed. Words of
# ``stretch`` outside ``low`` to ``high`` are padding. ``before`` is the word preceding every seed, or -1 if it varies.
# ``weight`` is an upper bound on the count of the most frequent n-gram among the seeds.
SEGMENT_SCHEMA = (
    "home long, doc_id long, place int, state int, before long, weight long, low int, high int, stretch binary,"
    " states binary"
)

_NO_SEED = -1
# Periodic text is split into rows of this many words, so that even one document can be distributed across many cells.
_PERIODIC_WORDS = 256
_DOCS_PER_BATCH = 500
_SEEDS_PER_BATCH = 1024


def pack(
    matching: "Matching", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``doc_id``, packed ``words`` and ``seeds`` into ``SEGMENT_SCHEMA`` rows.

    Each seed has ``gram``, ``place`` and ``state`` fields. The optional ``home`` field defaults to ``gram``.
    """
    return (
        _pack_segments(matching, docs)
        for docs in _slice_batches(batches, _DOCS_PER_BATCH)
    )


def unpack_segments(
    matching: "Matching", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed that has a candidate match, with a fixed-width context window and a cell ID per n-gram.

    Input segments must be sorted by ``cell`` and flagged as queries (``asks``) and/or sources (``offers``) in it.
    """
    margin = matching.margin
    width = matching.stretch_words
    cell_offset = 0
    factors = np.random.default_rng(0).integers(1 << 63, size=matching.seed_words) | 1
    for table in rebatch_by_key(_slice_batches(batches, _SEEDS_PER_BATCH), "cell"):
        (words, word_starts), (states, state_starts) = _unpack_binary_column(
            table["stretch"], "<u4"
        ), _unpack_binary_column(table["states"], "i1")
        seed_idx = np.flatnonzero(states != _NO_SEED)
        row_idx = np.searchsorted(state_starts, seed_idx, "right") - 1
        offsets = seed_idx - state_starts[row_idx]
        ngrams = (
            sliding_window_view(words, matching.seed_words)[
                word_starts[row_idx] + offsets + margin
            ]
            @ factors
        )
        cell, doc_id, position = (
            table[name].to_numpy()[row_idx] for name in ("cell", "doc_id", "place")
        )
        order = np.lexsort((position + offsets, doc_id, cell + ngrams))
        row_idx, offsets, state, doc_id = (
            row_idx[order],
            offsets[order],
            states[seed_idx[order]],
            doc_id[order],
        )
        cell = _bounds_to_run_ids(find_run_boundaries((cell + ngrams)[order]))
        context_starts = word_starts[row_idx] + offsets

        position, low, high, is_query, is_source = (
            table[name].to_numpy()[row_idx]
            for name in ("place", "low", "high", "asks", "offers")
        )
        is_query, is_source = _find_candidate_seeds(
            cell,
            doc_id,
            words[context_starts + margin - 1],
            state,
            is_query & (state >= OPEN),
            is_source,
        )
        seeds = {
            "cell": cell_offset + cell,
            "doc_id": doc_id,
            "place": (position + offsets).astype(np.int32),
        }
        seeds |= {
            "low": np.maximum(low - offsets, 0),
            "high": np.minimum(high - offsets, width),
        }
        seeds = pa.record_batch(
            seeds | {"state": state, "asks": is_query, "offers": is_source}
        ).filter(is_query | is_source)
        context_starts = context_starts[is_query | is_source]
        cell_offset = cell_offset + cell[-1] + 1
        for start in range(0, len(seeds), _SEEDS_PER_BATCH):
            contexts = sliding_window_view(words, width)[
                context_starts[start : start + _SEEDS_PER_BATCH]
            ]
            packed_contexts = _pack_binary_column(
                contexts, width * np.arange(len(contexts) + 1)
            )
            yield seeds.slice(start, _SEEDS_PER_BATCH).append_column(
                "stretch", packed_contexts
            )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the end of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _pack_segments(matching: "Matching", docs: pa.RecordBatch) -> pa.RecordBatch:
    seeds = pa.RecordBatch.from_struct_array(docs["seeds"].flatten())
    margin = matching.margin
    ngram, position, state = (
        seeds[name].to_numpy() for name in ("gram", "place", "state")
    )
    shuffle_key = seeds["home"].to_numpy() if "home" in seeds.column_names else ngram
    doc_idx = np.repeat(np.arange(len(docs)), docs["seeds"].value_lengths())

    # Pack an n-gram's first occurrence in a document separately, so the rest of a single-word run shares a preceding word.
    order, rank = np.lexsort((position, ngram, doc_idx)), np.zeros(len(doc_idx), int)
    bounds = find_run_boundaries(doc_idx[order], ngram[order])
    rank[order] = np.arange(len(doc_idx)) - bounds[_bounds_to_run_ids(bounds)]
    order = np.lexsort((position, rank > 0, shuffle_key, doc_idx))
    doc_idx, shuffle_key, rank, position, state = (
        values[order] for values in (doc_idx, shuffle_key, rank, position, state)
    )
    chunk_id = np.where(rank > 0, position // _PERIODIC_WORDS, -1)
    bounds = find_run_boundaries(
        doc_idx, shuffle_key, chunk_id, (np.diff(position, prepend=0) > margin).cumsum()
    )
    first_idx = bounds[:-1]
    row_idx = _bounds_to_run_ids(bounds)
    spans = position[bounds[1:] - 1] - position[first_idx] + 1
    rank_spans = (
        np.maximum.reduceat(rank, first_idx) - np.minimum.reduceat(rank, first_idx) + 1
    )

    state_starts = np.concatenate([[0], spans.cumsum()])
    states = np.full(state_starts[-1], _NO_SEED, np.int8)
    states[(state_starts[:-1] - position[first_idx])[row_idx] + position] = state

    packed = bytes(4 * margin).join(
        [b"", *docs["words"].to_numpy(zero_copy_only=False), b""]
    )
    word_counts = pc.binary_length(docs["words"]).to_numpy() // 4
    context_starts = ((word_counts + margin).cumsum() - word_counts - margin)[
        doc_idx
    ] + position
    widths = spans + matching.stretch_words - 1
    byte_ranges = zip(
        (4 * context_starts[first_idx]).tolist(),
        (4 * (context_starts[first_idx] + widths)).tolist(),
    )

    prev_word = np.frombuffer(packed, "<u4")[context_starts + margin - 1].astype(
        np.int64
    )
    prev_word_varies = np.logical_or.reduceat(
        prev_word != prev_word[first_idx][row_idx], first_idx
    )
    needs_all_sources = np.logical_or.reduceat(
        (state == OPEN) | ((state == STILL_OPEN) & prev_word_varies[row_idx]), first_idx
    )
    return pa.record_batch(
        {
            "home": shuffle_key[first_idx],
            "doc_id": docs["doc_id"].take(doc_idx[first_idx]),
            "place": position[first_idx],
            "state": np.where(
                needs_all_sources, OPEN, np.maximum.reduceat(state, first_idx)
            ),
            "before": np.where(prev_word_varies, -1, prev_word[first_idx]),
            "weight": np.minimum(rank_spans, np.diff(bounds)),
            "low": np.maximum(margin - position[first_idx], 0),
            "high": np.minimum(
                word_counts[doc_idx[first_idx]] - position[first_idx] + margin, widths
            ).astype(np.int32),
            "stretch": pa.array(
                [packed[start:end] for start, end in byte_ranges], pa.binary()
            ),
            "states": _pack_binary_column(states, state_starts),
        }
    )


def _find_candidate_seeds(
    cell: np.ndarray,
    doc_id: np.ndarray,
    prev_word: np.ndarray,
    state: np.ndarray,
    is_query: np.ndarray,
    is_source: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted seeds, return masks of the queries that have a candidate source and the sources they may match.

    A ``STILL_OPEN`` seed skips sources with the same preceding word, because the previous seed checks the same run.
    """
    indices = np.arange(len(cell))
    bounds = find_run_boundaries(cell)
    doc_bounds = find_run_boundaries(cell, doc_id)
    doc_start = doc_bounds[_bounds_to_run_ids(doc_bounds)]
    shares_prev_word = prev_word == prev_word[(bounds[:-1] + bounds[1:]) // 2][cell]
    is_continuation = shares_prev_word & (state == STILL_OPEN)

    def find_first_source(source_mask: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            np.where(source_mask, indices, len(cell)), bounds[:-1]
        )[cell]

    def find_last_query_doc(query_mask: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(np.where(query_mask, doc_start, 0), bounds[:-1])[
            cell
        ]

    is_query = is_query & (
        np.where(
            is_continuation,
            find_first_source(is_source & ~shares_prev_word),
            find_first_source(is_source),
        )
        < doc_start
    )
    return is_query, is_source & (
        indices
        < np.where(
            shares_prev_word,
            find_last_query_doc(is_query & ~is_continuation),
            find_last_query_doc(is_query),
        )
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the start offset of each row."""
    values = np.frombuffer(b"".join(column.to_numpy()), dtype)
    counts = pc.binary_length(column).to_numpy() // values.itemsize
    return values, counts.cumsum() - counts


def _pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode ``values`` as a binary column with one row per pair of consecutive ``bounds``."""
    buffers = (
        pa.py_buffer(array)
        for array in ((bounds * values.itemsize).astype(np.int32), values)
    )
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])
