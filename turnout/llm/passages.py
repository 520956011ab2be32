"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Use every word k-mer of a document as a seed, unless the caller enables winnowing.
2. Join each seed to its first occurrence in the corpus (see ``seeds``). A passage in n documents therefore produces
   n - 1 matches per seed instead of all pairs.
3. Chain the matches between a document and each source, in order and with gap penalties.
4. Fetch the source slice for each chain and align the document against it.
5. Check shared seeds that remain uncovered against all their other earlier occurrences (see ``partners``) and align
   the matching candidates. Skip seeds with too few shared seeds nearby to form a passage. Repeat until no new
   passages are found.

Alignment is greedy and can be suboptimal in periodic text. As a fallback, full windows of ``min_words`` words are
also joined wherever all seeds are shared but the alignments show no exact match. This guarantees that every exact
repeat of that length is found. Words are compared by hash after ASCII lowercasing.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    row_number,
)

from turnout.llm import chaining
from turnout.llm.corpus import (
    WORD_PATTERN,
    bytes_or_empty,
    map_rows,
    deduplicate_by_id,
    bloom_filter_by_keys,
    text_or_empty,
)
from turnout.llm.partners import (
    prefilter_documents,
    find_candidate_matches,
    select_required_seeds,
)
from turnout.llm.seeds import Block, Hasher, Matches, map_matches, may_be_in_passage
from turnout.llm.storage import keep, workspace
from turnout.llm.stretches import (
    COVERED,
    OPEN,
    SEARCHED,
    STILL_OPEN,
    find_run_boundaries,
)
from turnout.operators.lookups import skew_aware_join
from turnout.operators.sizes import fits_broadcast
from turnout.sources.tables import Materializer

# Fewer matches with a source are usually spurious. They stay open for the candidate search, which checks them faster.
_SMALL_ANCHOR_COUNT = 7

# ``shared`` and ``repeated`` are bitmaps with one bit per word. A request holds a source range and all chains on it.
_CHAINED_SCHEMA = (
    "doc_id long, word_count int, words binary, shared binary, repeated binary,"
    " requests array<struct<source_id: long, source_from: int, source_to: int, chains: binary>>"
)
_ALIGNED_SCHEMA = (
    "doc_id long, passages array<struct<start_word: int, end_word: int, source_doc_id: long, source_start_word: int,"
    " source_end_word: int, identity: double>>, hashes array<long>, places array<int>, open array<boolean>,"
    " seeds array<long>, shared_places array<int>, states array<int>, grew boolean"
)
_DOCUMENT_COLUMNS = ("doc_id", "words", "shared", "repeated")
# Chains are serialized as anchor runs: (chain index, position, source position, length).
_RUN_FORMAT = "<4i"


@dataclass(frozen=True)
class Matching:
    """Matching parameters. Passages meet ``min_words`` and ``min_identity``, with no edit over ``reach`` words.

    A seed is the minimum of ``window`` consecutive k-mers. Seeds up to about ``max_gap`` words apart can be chained.
    With the defaults, every passage contains a seed: identity 0.8 guarantees an exact match of four words, but not
    five. Longer seeds or a wider window are faster, but require an exact match of ``seed_words + window - 1`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    window: int = 1
    max_gap: int = 40
    reach: int = 16

    def __post_init__(self):
        if (
            self.seed_words + self.window - 1 > self.min_words
            or self.reach > self.min_words
        ):
            raise ValueError(
                "a window of seeds and the longest edit must fit into min_words"
            )

    @property
    def min_equal(self) -> int:
        """Minimum number of matching words in a passage."""
        return ceil(self.min_words * self.min_identity - 1e-9)

    @property
    def margin(self) -> int:
        """Number of context words on each side of a seed used to find candidate matches."""
        return self.min_words + self.reach

    @property
    def stretch_words(self) -> int:
        return 2 * self.margin + self.seed_words


class _SourceSlice(NamedTuple):
    """A slice of a source's packed words, beginning at ``start``. ``word_count`` is the full document's length."""

    doc_id: int
    word_count: int
    start: int
    words: bytes


class _Chain(NamedTuple):
    """``size`` anchors from ``first`` to ``last``, stored as runs or as candidate matches with a ``sure`` flag."""

    source: _SourceSlice
    size: int
    first: chaining.Anchor
    last: chaining.Anchor
    runs: list[chaining.AnchorRun] | None = None
    partners: list[tuple[int, int, bool]] | None = None


def find_repeated_passages(
    docs: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return one row for each passage that repeats text from a document with a smaller id.

    Returns ``doc_id``, ``start_word``, ``end_word``, ``source_doc_id``, ``source_start_word``, ``source_end_word``
    and ``identity``. Word offsets are zero-based and end-exclusive. Passages from different sources may overlap.
    Repeats within a document are ignored, and null or short texts have no passages. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", bytes_or_empty().alias("text")
    )
    hasher = Hasher(matching)
    with workspace(docs.sparkSession) as materialize:
        chained = map_matches(
            texts,
            hasher,
            partial(_chain_block_matches, matching),
            _CHAINED_SCHEMA,
            materialize,
        )
        aligned = _align_to_other_sources(
            _align_to_first_sources(chained, hasher, materialize),
            chained,
            hasher,
            materialize,
        )
        passages = aligned.select("doc_id", inline("passages"))
        return keep(
            passages.unionByName(
                _find_remaining_exact_passages(aligned, matching.min_words, materialize)
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows with their document's passages removed from ``text``, leaving only first occurrences."""

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.as_py() or [])
                for text, doc_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    spans = passages.groupBy("doc_id").agg(
        collect_list(array("start_word", "end_word")).alias("spans")
    )
    rows = docs.select(
        "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
    )
    rows = skew_aware_join(rows, spans, ["doc_id"], spread_by="text")
    cleaned_row = col("row").withField(
        "text", arrow_udf(remove_spans_batch, "string")("text", "spans")
    )
    return rows.select(inline(array(cleaned_row)))


def _with_first_occurrence(
    probes: DataFrame, ngrams: DataFrame, materialize: Materializer
) -> DataFrame:
    """Keep probes whose n-gram is in multiple documents, adding its first ``source_id`` and ``source_place``."""
    ngram_bounds = ngrams.groupBy("gram").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last")
    )
    shared = ngram_bounds.filter("first.doc_id < last")
    first_occurrences = shared.selectExpr(
        "gram", "first.doc_id AS source_id", "first.place AS source_place"
    )
    return skew_aware_join(
        probes,
        materialize(first_occurrences),
        ["gram"],
        spread_by="doc_id",
        how="inner",
    )


def _chain_block_matches(
    matching: Matching, block: Block, matches: Matches
) -> Iterator[tuple]:
    """Yield candidate seeds and chains for each document in the block that may contain a passage or be its source."""
    doc_ids, positions = block.locate(matches.spots)
    is_repeat = matches.source_ids != doc_ids
    repeat_indices = np.flatnonzero(is_repeat)
    repeat_indices = repeat_indices[
        np.lexsort((matches.source_ids[repeat_indices], doc_ids[repeat_indices]))
    ]
    key_changes = np.flatnonzero(
        np.diff(doc_ids[repeat_indices]) | np.diff(matches.source_ids[repeat_indices])
    )
    bounds = np.concatenate([[0], key_changes + 1, [len(repeat_indices)]])
    margin = matching.min_words
    requests = defaultdict(list)
    for group in np.flatnonzero(
        np.diff(bounds) * matching.window >= _SMALL_ANCHOR_COUNT
    ):
        group_indices = repeat_indices[bounds[group] : bounds[group + 1]]
        doc_id = int(doc_ids[group_indices[0]])
        source_id = int(matches.source_ids[group_indices[0]])
        for doc_positions, source_positions, sizes in _chain_by_source_range(
            positions[group_indices],
            matches.source_places[group_indices],
            matching.max_gap,
        ):
            source_from = max(int(source_positions[0]) - margin, 0)
            source_to = int(source_positions[-1]) + matching.seed_words + margin
            requests[doc_id].append(
                (
                    source_id,
                    source_from,
                    source_to,
                    _pack_chains(doc_positions, source_positions, sizes),
                )
            )

    is_dense = may_be_in_passage(block, matches.spots, matching)
    masks = np.zeros((2, block.starts[-1]), bool)
    masks[0, matches.spots], masks[1, matches.spots] = is_dense, is_dense & is_repeat
    has_seeds = np.logical_or.reduceat(masks[0], block.starts[:-1])
    for doc_index in np.flatnonzero(has_seeds):
        doc_id, (start, end) = (
            int(block.doc_ids[doc_index]),
            block.starts[doc_index : doc_index + 2].tolist(),
        )
        shared, repeated = np.packbits(masks[:, start:end], axis=1)
        yield doc_id, end - start, block.packed[
            doc_index
        ], shared.tobytes(), repeated.tobytes(), requests[doc_id]


def _pack_chains(
    positions: Sequence[int], source_positions: Sequence[int], sizes: Sequence[int]
) -> bytes:
    """Run-length encode chains. Both positions strictly increase, so a run continues while their sum grows by two."""
    anchors = np.array(
        [np.arange(len(sizes)).repeat(sizes), positions, source_positions], np.int64
    )
    bounds = find_run_boundaries(
        anchors[0], anchors[1] + anchors[2] - np.arange(0, 2 * len(positions), 2)
    )
    return np.array(
        [*anchors[:, bounds[:-1]], bounds[1:] - bounds[:-1]], "<i4"
    ).T.tobytes()


def _chain_by_source_range(
    positions: np.ndarray, source_positions: np.ndarray, max_gap: int
) -> Iterator[tuple]:
    """Chain the anchors and yield positions, source positions and chain sizes, grouped by source range.

    Two fast paths skip the search: most duplicates form a single chain, and a repeated word forms one per anchor.
    """
    steps = positions[1:] - positions[:-1]
    source_steps = source_positions[1:] - source_positions[:-1]
    scores = (2 * max_gap - steps - source_steps).cumsum()
    is_linked = (
        (source_steps > 0) & (abs(steps - source_steps) <= max_gap) & (scores > 0)
    )
    if is_linked.all() and (scores[:-1] < scores[-1:]).all():
        yield positions, source_positions, [len(positions)]
    elif not source_steps.any():
        yield positions, source_positions, np.ones_like(positions)
    else:
        chains_by_range = defaultdict(list)
        anchors = list(zip(positions.tolist(), source_positions.tolist()))
        for chain in chaining.regroup_chains_by_occurrence(
            chaining.chain_anchors(anchors, max_gap), max_gap
        ):
            chains_by_range[chain[0][1], chain[-1][1]].append(chain)
        for chains in chains_by_range.values():
            yield *zip(*(anchor for chain in chains for anchor in chain)), list(
                map(len, chains)
            )


def _with_source_words(chained: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each request to its slice of source words. The join is salted to handle skew from heavily copied sources."""
    sources = docs.select(col("doc_id").alias("source_id"), "words")
    requests = skew_aware_join(
        chained.select("doc_id", inline("requests")),
        sources,
        ["source_id"],
        "doc_id",
        "inner",
    )
    source_slice = expr(
        "substring(words, 4 * source_from + 1, 4 * (source_to - source_from)) AS source"
    )
    word_count = expr("length(words) div 4 AS source_word_count")
    response = F.struct(
        *requests.drop("doc_id", "source_to", "words").columns, word_count, source_slice
    )
    return requests.groupBy("doc_id").agg(collect_list(response).alias("answers"))


def _align_to_first_sources(
    chained: DataFrame, hasher: Hasher, materialize: Materializer
) -> DataFrame:
    """Align the chains. Only documents with a chain are shuffled for the join with their source slices."""
    has_chains = F.size("requests.source_id") > 0
    with workspace(chained.sparkSession) as materialize_temp:
        responses = materialize_temp(_with_source_words(chained, chained))
        rows = (
            chained.filter(has_chains)
            .select(*_DOCUMENT_COLUMNS)
            .join(responses, "doc_id", "left")
        )
        rows = rows.unionByName(
            chained.filter(~has_chains).select(*_DOCUMENT_COLUMNS),
            allowMissingColumns=True,
        )
        return materialize(
            map_rows(rows, partial(_align_document, hasher), _ALIGNED_SCHEMA)
        )


def _align_to_other_sources(
    aligned: DataFrame, docs: DataFrame, hasher: Hasher, materialize: Materializer
) -> DataFrame:
    """Iteratively add passages for open seeds. Only documents that just gained a passage can gain another.

    Seeds with an unchanged state reuse their candidate matches, since a new search would return the same ones.
    """
    seeds = _explode_seeds(aligned)
    is_open = col("state") >= OPEN
    required_seeds = select_required_seeds(
        seeds,
        _explode_seeds(aligned.filter(array_max("states") >= OPEN)).filter(is_open),
        materialize,
    )
    occurrences = required_seeds.select("doc_id", inline("seeds")).drop("state", "home")
    candidates = materialize(
        find_candidate_matches(docs, required_seeds, hasher.matching, materialize)
    )
    while not candidates.isEmpty():
        realigned = _realign_with_candidates(
            aligned, candidates, docs, hasher, materialize
        )
        aligned = aligned.join(realigned, "doc_id", "left_anti").unionByName(realigned)
        seeds = _explode_seeds(realigned.filter("grew"))
        candidates = candidates.join(
            seeds.filter(col("state") == SEARCHED), ["doc_id", "place"], "left_semi"
        )
        open_seeds = materialize(seeds.filter(is_open))
        if not open_seeds.isEmpty():
            seeds = occurrences.join(
                open_seeds.drop("gram"), ["doc_id", "place"], "left"
            ).fillna({"state": COVERED})
            required_seeds = select_required_seeds(seeds, open_seeds, materialize)
            candidates = candidates.unionByName(
                find_candidate_matches(
                    docs, required_seeds, hasher.matching, materialize
                )
            )
        candidates = materialize(candidates)
    return aligned


def _explode_seeds(aligned: DataFrame) -> DataFrame:
    return aligned.selectExpr(
        "doc_id",
        "inline(arrays_zip(seeds, shared_places, states)) AS (gram, place, state)",
    )


def _realign_with_candidates(
    aligned: DataFrame,
    candidates: DataFrame,
    docs: DataFrame,
    hasher: Hasher,
    materialize: Materializer,
) -> DataFrame:
    """Return the documents that have candidate matches, additionally aligned against those candidates."""
    margin = 2 * hasher.matching.min_words
    # These anchors do not bound the passage, so fetch the full range the document could match, once per source.
    request = F.struct(
        "source_id",
        expr(f"greatest(least_offset - {margin}, 0) AS source_from"),
        expr(f"int(greatest_offset + 2 * word_count + {margin}) AS source_to"),
        col("anchors.place").alias("places"),
        col("anchors.source_place").alias("source_places"),
        array(F.size("anchors")).alias("sizes"),
        col("anchors.sure").alias("sure"),
    )
    pairs = candidates.groupBy("doc_id", "source_id").agg(
        expr("sort_array(collect_list(struct(place, source_place, sure))) AS anchors"),
        expr("min(source_place - 2 * place) AS least_offset"),
        expr("max(source_place - 2 * place) AS greatest_offset"),
    )
    with workspace(docs.sparkSession) as materialize_temp:
        if not fits_broadcast(docs):
            required_ids = candidates.selectExpr(
                "explode(array(doc_id, source_id)) AS doc_id"
            ).distinct()
            docs = materialize_temp(
                prefilter_documents(
                    docs.drop("requests"), materialize_temp(required_ids)
                )
            )
        pairs = pairs.join(docs.select("doc_id", "word_count"), "doc_id")
        requests = materialize_temp(
            pairs.groupBy("doc_id").agg(collect_list(request).alias("requests"))
        )
        rows = materialize_temp(
            _with_source_words(requests, docs).join(
                aligned.select("doc_id", "passages"), "doc_id"
            )
        )
        rows = rows.join(docs, "doc_id").select(
            *_DOCUMENT_COLUMNS, "answers", "passages"
        )
        return materialize(
            map_rows(rows, partial(_align_document, hasher), _ALIGNED_SCHEMA)
        )


def _align_document(
    hasher: Hasher,
    doc_id: int,
    packed: bytes,
    shared: bytes,
    repeated: bytes,
    answers: list[dict] | None,
    known: list[dict] | None = None,
) -> Iterator[tuple]:
    """Yield the document's passages, windows that may be repeats missed by alignment, and shared seeds.

    A seed is ``repeated`` if it occurs in an earlier document. If that document also contains the seed's full
    context, it can serve as the source instead, so the seed is omitted. ``known`` holds the passages the document
    had at the last candidate search for its open seeds.
    """
    matching, words = hasher.matching, _unpack(packed)
    min_words = matching.min_words
    kmers = hasher.grams(words, matching.seed_words)
    bitmaps = np.frombuffer(shared + repeated, np.uint8).reshape(2, -1)
    is_shared, is_repeat = np.unpackbits(bitmaps, axis=1, count=len(kmers)).view(bool)

    def all_seeds_in(seed_mask: np.ndarray) -> np.ndarray:
        """Return, for each window of ``min_words`` words, whether all its seeds are in ``seed_mask``."""
        if matching.window > 1:
            seed_mask = np.isin(hasher.winnow(kmers), kmers[seed_mask])
        return _all_in_window(
            seed_mask, min_words - matching.seed_words - matching.window + 2
        )

    needs_exact_check = all_seeds_in(is_shared)
    redundant = np.zeros(len(kmers), bool)
    covered = np.zeros(len(words), bool)
    passages = [tuple(passage.values()) for passage in known or []]
    for start, end, *_ in passages:
        covered[start:end] = True
    previous_states = (
        None if known is None else _seed_states(is_shared, covered, matching)
    )
    answers = [
        response
        for response in answers or []
        if _has_one_chain(response) or _has_sufficient_overlap(hasher, words, response)
    ]
    for chain in sorted(_iter_chains(answers), key=_chain_sort_key):
        passages += _align_chain(
            packed, chain, matching, covered, needs_exact_check, redundant
        )
    positions = np.flatnonzero(needs_exact_check).astype(np.int32)
    windows = [], [], []
    if len(positions):
        is_open = all_seeds_in(is_repeat) & ~_all_in_window(covered, min_words)
        windows = (
            hasher.grams(words[positions[0] : positions[-1] + min_words], min_words)[
                positions - positions[0]
            ],
            positions,
            is_open[positions],
        )
    states = _seed_states(is_shared, covered, matching)
    if known is not None:
        states[(states == previous_states) & (states != COVERED)] = SEARCHED
    states[~is_repeat] = COVERED
    # With winnowing, the same k-mer may not be selected as a seed in the earlier document.
    positions = np.flatnonzero(
        is_shared if matching.window > 1 else is_shared & ~redundant
    ).astype(np.int32)
    yield doc_id, passages, *windows, kmers[positions], positions, states[
        positions
    ], len(passages) > len(known or [])


def _has_sufficient_overlap(hasher: Hasher, words: np.ndarray, response: dict) -> bool:
    """Return whether short n-grams shared with the document cover enough source words to form a passage."""
    ngram_size = min(hasher.matching.seed_words, 2)
    doc_ngrams = np.sort(hasher.grams(words, ngram_size))
    source_ngrams = hasher.grams(_unpack(response["source"]), ngram_size)
    is_in_doc = (
        doc_ngrams.take(doc_ngrams.searchsorted(source_ngrams), mode="clip")
        == source_ngrams
    )
    return (
        np.count_nonzero(np.convolve(is_in_doc, np.ones(ngram_size)))
        >= hasher.matching.min_equal
    )


def _has_one_chain(response: dict) -> bool:
    return (
        "sure" in response
        or struct.unpack_from(
            _RUN_FORMAT, response["chains"], -struct.calcsize(_RUN_FORMAT)
        )[0]
        == 0
    )


def _iter_chains(answers: list[dict]) -> Iterator[_Chain]:
    for response in answers:
        source = _SourceSlice(
            response["source_id"],
            response["source_word_count"],
            response["source_from"],
            response["source"],
        )
        if "sure" in response:
            candidates = list(
                zip(response["places"], response["source_places"], response["sure"])
            )
            yield _Chain(
                source,
                len(candidates),
                candidates[0][:2],
                candidates[-1][:2],
                partners=candidates,
            )
            continue
        for _, rows in groupby(
            struct.iter_unpack(_RUN_FORMAT, response["chains"]), itemgetter(0)
        ):
            runs, size = [], 0
            for _, position, source_position, count in rows:
                runs.append((position, source_position, count))
                size += count
            yield _Chain(
                source,
                size,
                runs[0][:2],
                (position + count - 1, source_position + count - 1),
                runs,
            )


def _chain_sort_key(chain: _Chain) -> tuple:
    return -chain.size, chain.first[0], chain.source.doc_id, chain.first[1]


def _seed_states(
    is_shared: np.ndarray, covered: np.ndarray, matching: Matching
) -> np.ndarray:
    is_open = is_shared & ~_all_in_window(covered, matching.seed_words)
    states = np.full(len(is_open), COVERED, np.int32)
    states[is_open] = OPEN
    states[1:][is_open[1:] & is_open[:-1]] = STILL_OPEN
    return states


def _align_chain(
    packed: bytes,
    chain: _Chain,
    matching: Matching,
    covered: np.ndarray,
    needs_exact_check: np.ndarray,
    redundant: np.ndarray,
) -> Iterator[tuple]:
    """Yield the chain's passages that cover new words, updating ``covered`` in place.

    Also clears ``needs_exact_check`` for windows, and sets ``redundant`` for seed contexts, inside an exact match.
    """
    min_words = matching.min_words
    source = chain.source
    source_offset = chain.source.start
    words_before = chain.first[1] - source_offset
    words_after = source_offset + len(source.words) // 4 - chain.last[1]
    low = max(chain.first[0] - 2 * max(words_before, min_words), 0)
    high = chain.last[0] + 2 * max(words_after, min_words)
    if covered[chain.first[0]] and _fast_all(covered[low:high]):
        return
    doc_slice = packed[4 * low : 4 * high]
    anchors = tuple(
        [
            (doc_pos - low, source_pos - source_offset, detail)
            for doc_pos, source_pos, detail in chain.runs or chain.partners
        ]
    )
    if chain.runs:
        alignments = [_align_along_runs(doc_slice, source.words, anchors, matching)]
    else:
        words = _unpack(doc_slice)
        source_words = _unpack(source.words)
        extensions = _extend_anchors(
            words, source_words, anchors, covered[low:high], matching
        )
        alignments = (
            (blocks, _extract_passages(words, source_words, blocks, matching))
            for blocks in extensions
        )
    for blocks, passages in alignments:
        for position, source_position, length in blocks:
            if length >= min_words:
                start = low + position
                source_start = source_offset + source_position
                needs_exact_check[start : start + length - min_words + 1] = False
                # No margin is needed where both documents start or end, as both contexts are truncated there.
                left_margin = 0 if start == source_start == 0 else matching.margin
                right_margin = (
                    0
                    if len(covered) - start
                    == source.word_count - source_start
                    == length
                    else matching.margin
                )
                if length >= left_margin + matching.seed_words + right_margin:
                    redundant[
                        start
                        + left_margin : start
                        + length
                        - right_margin
                        - matching.seed_words
                        + 1
                    ] = True
        for passage in passages:
            start = low + passage.start
            end = low + passage.end
            if not _fast_all(covered[start:end]):
                covered[start:end] = True
                yield start, end, source.doc_id, source_offset + passage.source_start, source_offset + passage.source_end, passage.identity


@lru_cache(maxsize=1)
def _align_along_runs(
    stretch: bytes, source_stretch: bytes, runs: tuple, matching: Matching
) -> tuple[list, list]:
    """Return a chain's alignment and passages. Cached because periodic text produces consecutive identical calls."""
    words = _unpack(stretch)
    source_words = _unpack(source_stretch)
    blocks = chaining.align(words, source_words, runs, matching.reach)
    return blocks, _extract_passages(words, source_words, blocks, matching)


def _extract_passages(
    words: np.ndarray,
    source_words: np.ndarray,
    blocks: list[chaining.MatchingBlock],
    matching: Matching,
) -> list[chaining.Passage]:
    return list(
        chaining.passages(
            words,
            source_words,
            blocks,
            matching.min_words,
            matching.min_identity,
            matching.reach,
        )
    )


def _unpack(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u4")


def _extend_anchors(
    words: np.ndarray,
    source_words: np.ndarray,
    anchors: Sequence[tuple],
    covered: np.ndarray,
    matching: Matching,
) -> Iterator[list[chaining.MatchingBlock]]:
    """Yield the alignment around each uncovered anchor, skipping unconfirmed anchors on an earlier alignment."""
    blocks_by_diagonal = defaultdict(list)
    for position, source_position, is_confirmed in anchors:
        if _fast_all(covered[position : position + matching.seed_words]):
            continue
        if is_confirmed or not any(
            block.place <= position < block.end
            for block in blocks_by_diagonal[position - source_position]
        ):
            blocks = chaining.extend(
                words, source_words, (position, source_position), matching.reach
            )
            for block in blocks:
                blocks_by_diagonal[block.place - block.source_place].append(block)
            yield blocks


def _fast_all(flags: np.ndarray) -> bool:
    """Equivalent to ``flags.all()``, but several times faster on short arrays."""
    return False not in flags.tobytes()


def _all_in_window(flags: np.ndarray, width: int) -> np.ndarray:
    flags, current_width = flags.copy(), 1
    while step := min(current_width, width - current_width):
        flags = flags[:-step] & flags[step:]
        current_width = current_width + step
    return flags


def _find_remaining_exact_passages(
    aligned: DataFrame, min_words: int, materialize: Materializer
) -> DataFrame:
    """Build passages from repeated windows that no aligned passage covers."""
    explode_expr = "inline(arrays_zip(hashes, places, open)) AS (gram, place, is_open)"
    open_windows = materialize(
        aligned.filter(array_contains("open", True))
        .selectExpr("doc_id", explode_expr)
        .filter("is_open")
    )
    windows = bloom_filter_by_keys(
        aligned.selectExpr("doc_id", explode_expr), open_windows, "gram"
    )
    repeats = _with_first_occurrence(open_windows, windows, materialize).filter(
        "source_id < doc_id"
    )
    run_id = col("place") - row_number().over(
        Window.partitionBy("doc_id", "source_id").orderBy("place")
    )
    runs = repeats.withColumn("run", run_id).groupBy(
        "doc_id", col("source_id").alias("source_doc_id"), "run"
    )
    return runs.agg(
        F.min("place").alias("start_word"),
        (F.max("place") + min_words).alias("end_word"),
        F.min("source_place").alias("source_start_word"),
        (F.max("source_place") + min_words).alias("source_end_word"),
        lit(1.0).alias("identity"),
    ).drop("run")


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    """Remove the given word spans and their trailing whitespace from the text."""
    if not spans:
        return text
    word_offsets = [
        *(match.start() for match in re.finditer(WORD_PATTERN, text)),
        len(text),
    ]
    segments, cursor = [], 0
    for start, end in sorted(spans):
        start, end = (
            word_offsets[min(word_index, len(word_offsets) - 1)]
            for word_index in (start, end)
        )
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
