"""Find sources for open seeds (those not yet covered by a passage) among all their occurrences in earlier documents.

Occurrences of a seed are shuffled to the same cell, each with its surrounding segment of words. Each open occurrence
(the query) is compared with earlier ones (the sources) until their segments align to form a passage or no sources
remain. Identical segments are deduplicated, and a per-cell bigram index narrows the candidates to those with enough
overlap for a passage. The seeds of a line are shuffled together (see ``stretches``). To handle skew, a frequent line
is partitioned across grids of cells such that every query and source that must be compared still share a cell.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise
from math import ceil
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from turnout.llm import chaining
from turnout.llm.corpus import bloom_filter_by_keys, rebatch_by_key
from turnout.llm.storage import workspace
from turnout.llm.stretches import (
    OPEN,
    STILL_OPEN,
    SEGMENT_SCHEMA,
    pack,
    unpack_segments,
)
from turnout.operators.lookups import skew_aware_join
from turnout.operators.sizes import estimate_size_bytes, fits_broadcast, get_parallelism
from turnout.sources.tables import Materializer

if TYPE_CHECKING:
    from turnout.llm.passages import Matching

# Approximate maximum number of queries, and of sources, per seed in one cell.
CELL_SIDE = 10_000

# Cells are scaled down to one task's share of all occurrences, but not below this size.
_MIN_CELL_SIDE = 2_000
# Large shuffles run in sequential passes so that their files are never all on disk at once. The budget per pass is
# _PART_BYTES or _PART_SHARE times the size of the stored words, whichever is larger.
_PART_BYTES = 64 << 20
_PART_SHARE = 1.6
_MAX_PARTS = 16
# Maximum number of n-grams that share a bucket key (the ``home`` column).
_HOME_WORDS = 128
# A segment's most frequent bigrams are pruned, but only so far that a source must still match this many of the rest.
_RARE_PAIRS = 5
_HITS_PER_BATCH = 1 << 19
_QUERIES_PER_BATCH = 128
_RUNS_PER_BATCH = 2048
_MATCHES_SCHEMA = (
    "doc_id long, place int, source_id long, source_place int, sure boolean"
)


def estimate_shuffle_passes(shuffled_bytes: int, docs: DataFrame) -> int:
    """Estimate the number of shuffle passes. Each reads the full input, so the count must not grow with the corpus."""
    return min(
        1
        + int(
            shuffled_bytes / max(_PART_SHARE * estimate_size_bytes(docs), _PART_BYTES)
        ),
        _MAX_PARTS,
    )


def run_in_passes(
    num_passes: int, run_pass: Callable[[int, int], DataFrame]
) -> DataFrame:
    """Call ``run_pass(i, num_passes)`` for each pass and union the results."""
    return reduce(
        lambda acc, df: acc.unionByName(df),
        (run_pass(i, num_passes) for i in range(num_passes)),
    )


def prefilter_documents(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``docs`` to the IDs in the materialized ``rows`` without shuffling ``docs``. May keep false positives."""
    ids = rows.select("doc_id")
    return (
        docs.join(ids, "doc_id", "left_semi")
        if fits_broadcast(ids)
        else bloom_filter_by_keys(docs, ids, "doc_id")
    )


def select_required_seeds(
    seeds: DataFrame, open_seeds: DataFrame, materialize: Materializer
) -> DataFrame:
    """Collect, per document, the ``seeds`` whose n-gram is in ``open_seeds`` for that document or a later one.

    Both inputs have ``doc_id``, ``gram``, ``place`` and ``state`` columns. Each n-gram gets a bucket key, ``home``:
    the minimum hash of the text chunks in which it is open. The n-grams of a line are open in the same chunks, so
    most share a bucket.
    """
    bucket_key = expr(f"min(xxhash64(doc_id, place div {_HOME_WORDS})) AS home")
    with workspace(seeds.sparkSession) as materialize_temp:
        open_ngrams = materialize_temp(
            open_seeds.groupBy("gram").agg(F.max("doc_id").alias("last"), bucket_key)
        )
        if not fits_broadcast(open_ngrams):
            seeds = materialize_temp(bloom_filter_by_keys(seeds, open_ngrams, "gram"))
        required = skew_aware_join(
            seeds, open_ngrams, ["gram"], spread_by="doc_id", how="inner"
        ).filter("doc_id <= last")
        return materialize(
            required.groupBy("doc_id").agg(
                expr("collect_list(struct(gram, place, state, home)) AS seeds")
            )
        )


def find_candidate_matches(
    docs: DataFrame,
    required_seeds: DataFrame,
    matching: "Matching",
    materialize: Materializer,
) -> DataFrame:
    """Return ``doc_id``, ``place``, ``source_id`` and ``source_place`` for open seeds that may be part of a passage.

    ``docs`` has ``doc_id`` and packed ``words`` columns; ``required_seeds`` comes from ``select_required_seeds``.
    ``sure`` is true if the segments around a match contain the passage. Other matches need full-text verification.
    """
    with workspace(docs.sparkSession) as materialize_temp:
        docs_with_seeds = required_seeds.join(
            prefilter_documents(docs.select("doc_id", "words"), required_seeds),
            "doc_id",
        )
        segments = materialize_temp(
            docs_with_seeds.mapInArrow(partial(pack, matching), SEGMENT_SCHEMA)
        )
        total_weight, word_count = segments.selectExpr(
            "nvl(sum(weight), 0)", "nvl(sum(high - low), 0)"
        ).first()
        num_passes = estimate_shuffle_passes(4 * word_count, docs)
        side = min(
            max(
                total_weight // (get_parallelism(docs.sparkSession) * num_passes),
                _MIN_CELL_SIDE,
            ),
            CELL_SIDE,
        )
        bucket_weights = segments.groupBy("home").agg(F.sum("weight").alias("weight"))
        hot_keys = materialize_temp(
            bucket_weights.filter(f"weight > {side}").select("home")
        )
        grids = materialize_temp(
            _plan_grids(
                skew_aware_join(segments, hot_keys, ["home"], "doc_id", "inner"), side
            )
        )

        def search(pass_idx: int, num_passes: int) -> DataFrame:
            cells = _cells(
                segments.filter(pmod("home", lit(num_passes)) == pass_idx), grids
            )
            ordered = cells.repartition("cell").sortWithinPartitions("cell")
            return materialize(
                ordered.mapInArrow(
                    lambda batches: _search_cells(
                        matching, unpack_segments(matching, batches)
                    ),
                    _MATCHES_SCHEMA,
                )
            )

        matches = run_in_passes(num_passes, search)
    # Each cell stops at its own first confirmed match. Drop matches after the earliest one across all cells, so that
    # the choice does not depend on the grid layout.
    source = struct("source_id", "source_place")
    first_confirmed = F.min(when(col("sure"), source)).over(
        Window.partitionBy("doc_id", "place")
    )
    return (
        matches.withColumn("is_late", source > first_confirmed)
        .filter("is_late IS NOT TRUE")
        .drop("is_late")
    )


def _plan_grids(stretches: DataFrame, side: int) -> DataFrame:
    """Compute each bucket's dominant preceding word (``usual``) and its ``inside`` and ``outside`` grid sizes."""

    def build_grid_expr(query_count: str, source_count: str) -> str:
        return f"struct(ceil(({query_count}) / {side}) AS height, ceil(({source_count}) / {side}) AS width)"

    by_text = stretches.groupBy("home", "before", xxhash64("stretch", "states")).agg(
        expr("max(weight) AS sources"),
        expr(f"sum(if(state >= {OPEN}, weight, 0)) AS open"),
        expr(f"sum(if(state = {STILL_OPEN}, weight, 0)) AS still_open"),
    )
    sums = (F.sum(name).alias(name) for name in ("sources", "open", "still_open"))
    by_preceding_word = by_text.groupBy("home", "before").agg(*sums)
    totals = by_preceding_word.groupBy("home").agg(
        expr("max(struct(still_open, sources, before)) AS most"),
        expr("sum(sources) AS sources"),
        expr("sum(open) AS open"),
    )
    inside = build_grid_expr("most.still_open", "sources - most.sources")
    outside = build_grid_expr("open - most.still_open", "sources")
    return totals.selectExpr(
        "home", "most.before AS usual", f"{inside} AS inside", f"{outside} AS outside"
    )


def _cells(stretches: DataFrame, grids: DataFrame) -> DataFrame:
    """Assign each segment to its bucket's cell as a source (``offers``) and, if it is open, as a query (``asks``).

    A skewed bucket is split into grids of cells. Its open segments are replicated across one row as queries, and the
    first occurrence of each distinct segment is replicated down one column as a source. Within a frequent line or a
    run of one repeated word, most segments follow the dominant preceding word and need not be compared with each
    other. These query a separate grid that has only the remaining segments as sources.
    """
    seeds = skew_aware_join(stretches, grids, ["home"], spread_by="doc_id")
    is_open = f"state >= {OPEN}"
    segment_cols = "low", "high", "stretch", "states"
    salt = "xxhash64(doc_id, place)"
    grid_expr = "if(is_inside, inside, outside) AS grid"
    queries = seeds.selectExpr(
        "*", f"state = {STILL_OPEN} AND before <=> usual AS is_inside"
    ).selectExpr("*", grid_expr)
    queries = queries.filter(f"grid IS NULL OR {is_open} AND grid.width > 0")
    queries = queries.selectExpr(
        "*", "explode(sequence(0, nvl(grid.width, 1) - 1)) AS at"
    ).selectExpr(
        f"xxhash64(home, is_inside, pmod({salt}, grid.height), at) AS cell",
        *(
            f"{is_open} AS asks",
            "grid IS NULL AS offers",
            "doc_id",
            "place",
            *segment_cols,
        ),
    )
    by_segment = seeds.filter("usual IS NOT NULL").groupBy(
        xxhash64(*segment_cols), *grids.columns, "before", *segment_cols
    )
    sources = by_segment.agg(expr("min(struct(doc_id, place)) AS first"))
    sources = sources.selectExpr(
        "*",
        "first.*",
        "explode(array_distinct(array(false, before != usual))) AS is_inside",
    )
    sources = sources.selectExpr("*", grid_expr).filter("grid.height > 0")
    sources = sources.selectExpr(
        "*", "explode(sequence(0, grid.height - 1)) AS at"
    ).selectExpr(
        f"xxhash64(home, is_inside, at, pmod({salt}, grid.width)) AS cell",
        *("false AS asks", "true AS offers", "doc_id", "place", *segment_cols),
    )
    return queries.unionByName(sources)


def _search_cells(
    matching: "Matching", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_key(batches, "cell"):
        if matches := list(_CellBatch(matching, cells).partners()):
            *row_indices, is_confirmed = zip(*matches)
            query_cols, source_cols = (
                cells.select(["doc_id", "place"]).take(list(rows)).columns
                for rows in row_indices
            )
            names = ["doc_id", "place", "source_id", "source_place", "sure"]
            yield from pa.table(
                [*query_cols, *source_cols, pa.array(is_confirmed)], names
            ).to_batches()


class _CellBatch:
    """A batch of complete cells, with rows sorted by cell, document and position."""

    def __init__(self, matching: "Matching", cells: pa.Table):
        columns = (
            cells[name].to_numpy()
            for name in ("cell", "doc_id", "state", "low", "high", "asks", "offers")
        )
        cell, doc_id, self.state, self.low, self.high, self.asks, self.offers = columns
        # Cell IDs are mixed into hashes, so even adjacent IDs must differ in their high bits.
        self.cell = cell * 0x2545F4914F6CDD1D
        self.matching = matching
        self.margin = matching.margin
        self.words = np.frombuffer(
            b"".join(cells["stretch"].to_numpy()), "<u4"
        ).reshape(len(cells), -1)
        halves = self.words.view("<u2")
        self.pairs = halves[:, 1:-2:2] ^ halves[:, 2::2]
        self.in_reach = sliding_window_view(
            np.pad(self.pairs.ravel(), matching.reach + 2), matching.reach + 1
        )
        # Lookup tables from each bigram hash to its first and last column in the current query row.
        self.columns = np.arange(self.pairs.shape[1], dtype=np.int32)
        self.first_at = np.full(1 << 16, len(self.columns), np.int32)
        self.last_at = np.full(1 << 16, -1, np.int32)
        self.before = self.words[:, self.margin - 1].copy()
        self.cell_start = _run_starts(self.cell)
        self.doc_start = np.maximum(self.cell_start, _run_starts(doc_id))
        self.factors = (
            np.random.default_rng(0).integers(1 << 63, size=self.words.shape[1]) | 1
        )
        # Edit count of the weakest valid passage. It has at most edits + 1 matching runs, and a run of n words has
        # n - 1 bigrams.
        self.edits = matching.min_equal / matching.min_identity - matching.min_equal
        self.min_pairs = max(ceil(matching.min_equal - self.edits - 1 - 1e-9), 1)

    def partners(self) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(query row, source row, is_passage)`` for each query's candidates, up to the first confirmed match.

        Identical queries are deduplicated: only the last is searched, and its results are reused for the rest.
        """
        segment_hashes = self.words @ self.factors + self.cell
        query_rows = np.flatnonzero(self.asks)
        query_keys = segment_hashes[query_rows] + self.state[query_rows]
        order = np.argsort(query_keys, kind="stable")
        query_rows = query_rows[order]
        group_starts = _run_starts(query_keys[order])
        last_in_group = np.flatnonzero(np.diff(group_starts, append=len(query_rows)))
        rank = np.zeros(len(segment_hashes), int)
        rank[query_rows[last_in_group]] = last_in_group
        source_rows = np.flatnonzero(self.offers)
        distinct_sources = np.sort(
            source_rows[np.unique(segment_hashes[source_rows], return_index=True)[1]]
        )
        candidates = self.candidates(
            np.sort(query_rows[last_in_group]), distinct_sources
        )
        while batch := dict(islice(candidates, _QUERIES_PER_BATCH)):
            for row, source, is_passage in self.tried(batch):
                group = query_rows[group_starts[rank[row]] : rank[row] + 1]
                yield from (
                    (query, source, is_passage)
                    for query in group[self.doc_start[group] > source].tolist()
                )

    def candidates(
        self, queries: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query with the sorted sources from earlier documents that may share ``min_pairs`` bigrams."""
        # Within a frequent line, most seeds follow the same word and need not be compared with each other.
        by_preceding_word = np.lexsort((self.before, self.cell_start))
        midpoints = (
            self.cell_start + np.searchsorted(self.cell_start, self.cell_start, "right")
        ) // 2
        is_dominant = self.before == self.before[by_preceding_word[midpoints]]
        is_inner = (is_dominant & (self.state == STILL_OPEN))[queries]
        groups = []
        last_query = np.full(len(self.cell), -1)
        for rows, group_sources in (
            (queries[~is_inner], sources),
            (queries[is_inner], sources[~is_dominant[sources]]),
        ):
            rows = rows[np.less(*self.earlier(rows, group_sources))]
            np.maximum.at(last_query, self.cell_start[rows], rows)
            groups.append(
                (
                    rows,
                    group_sources[
                        group_sources < last_query[self.cell_start[group_sources]]
                    ],
                )
            )
        index = _PairIndex(
            self,
            np.unique(np.concatenate([rows for group in groups for rows in group])),
        )
        for rows, group_sources in groups:
            if len(rows):
                yield from self.sharing_rare_pairs(index, rows, group_sources)

    def earlier(
        self, rows: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the index range of ``sources`` from earlier documents in the same cell."""
        return np.searchsorted(sources, self.cell_start[rows]), np.searchsorted(
            sources, self.doc_start[rows]
        )

    def sharing_rare_pairs(
        self, index: "_PairIndex", rows: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        postings, starts, counts = index.look_up(rows, sources)
        has_enough_bigrams = np.count_nonzero(counts, axis=1) >= self.min_pairs
        rows = rows[has_enough_bigrams]
        starts = starts[has_enough_bigrams]
        counts = counts[has_enough_bigrams]
        first, end = self.earlier(rows, sources)
        counts, min_overlap = self.rare_pairs(counts, end - first)
        hit_counts = counts.sum(axis=1)
        needs_full_scan = (min_overlap < 1) | (hit_counts > _RARE_PAIRS * (end - first))
        for i in np.flatnonzero(needs_full_scan):
            yield int(rows[i]), sources[first[i] : end[i]]
        indexed = np.flatnonzero(~needs_full_scan)
        for batch in np.split(
            indexed,
            np.flatnonzero(np.diff(hit_counts[indexed].cumsum() // _HITS_PER_BATCH))
            + 1,
        ):
            sizes = counts[batch].ravel()
            hits = np.repeat(
                starts[batch].ravel() - sizes.cumsum() + sizes, sizes
            ) + np.arange(sizes.sum())
            keys, overlap = np.unique(
                np.repeat(rows[batch] << 32, hit_counts[batch]) | postings[hits],
                return_counts=True,
            )
            queries, candidates = np.divmod(
                keys[overlap >= min_overlap[np.searchsorted(rows, keys >> 32)]], 1 << 32
            )
            is_earlier = candidates < self.doc_start[queries]
            queries, bounds = np.unique(queries[is_earlier], return_index=True)
            yield from zip(
                queries.tolist(), np.split(candidates[is_earlier], bounds[1:])
            )

    def rare_pairs(
        self, counts: np.ndarray, source_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's counts with frequent bigrams zeroed, and how many of the rest a passage must contain."""
        matching = self.matching
        rare_counts = counts.copy()
        num_pruned = max(self.min_pairs - _RARE_PAIRS, 0)
        min_overlap = np.full(len(counts), self.min_pairs - num_pruned)
        if num_pruned:
            np.put_along_axis(
                rare_counts,
                np.argpartition(counts, -num_pruned)[:, -num_pruned:],
                0,
                axis=1,
            )

        # Within a long common line, prune all of its bigrams. A passage either needs more words than the line has or
        # must extend beyond it.
        hot_rows = np.flatnonzero(rare_counts.sum(axis=1) > source_counts)
        is_common = counts[hot_rows] * 4 > source_counts[hot_rows, None]
        is_common[:, self.margin] = True
        bigram_counts = is_common.sum(axis=1)
        word_counts = 2 * bigram_counts - (is_common[:, 1:] & is_common[:, :-1]).sum(
            axis=1
        )
        num_missing = np.maximum(
            self.min_pairs - bigram_counts, (matching.min_equal - word_counts + 1) // 2
        )
        low = is_common.argmax(axis=1)
        high = self.columns[-1] - is_common[:, ::-1].argmax(axis=1)
        must_extend = (num_missing <= 1) & (high + 2 - low < matching.min_words)
        is_far = (
            np.maximum(low[:, None] - self.columns, self.columns - high[:, None])
            > matching.reach + 2
        )
        rare_counts[hot_rows] = np.where(
            is_common | (is_far & must_extend[:, None]), 0, counts[hot_rows]
        )
        min_overlap[hot_rows] = np.where(must_extend, 1, num_missing)
        return rare_counts, min_overlap

    def tried(self, pending: dict[int, np.ndarray]) -> Iterator[tuple[int, int, bool]]:
        """Yield each row's matches, checking candidates in growing batches because the first few often resolve it."""
        batch_size = 8
        while pending:
            batches = [sources[:batch_size] for sources in pending.values()]
            rows, *runs = self.screened(
                np.repeat(list(pending), list(map(len, batches))),
                np.concatenate(batches),
            )
            for first, end in pairwise(
                np.flatnonzero(np.diff(rows, prepend=-1, append=-1)).tolist()
            ):
                row = int(rows[first])
                for source, is_passage in self.verdicts(
                    row, *(column[first:end] for column in runs)
                ):
                    yield row, source, is_passage
                    if is_passage:
                        del pending[row]
                        break
            pending = {
                row: sources[batch_size:]
                for row, sources in pending.items()
                if len(sources) > batch_size
            }
            batch_size = min(16 * batch_size, 4096)

    def screened(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return the row, source, start and end of exact matches around the seed that form or may extend to a passage."""
        # If the preceding word also matches, the previous seed already checks the same run.
        is_new = (self.state[rows] != STILL_OPEN) | (
            self.before[rows] != self.before[sources]
        )
        candidates = np.stack([rows, sources])[:, is_new]
        batches = np.split(
            candidates,
            range(_RUNS_PER_BATCH, candidates.shape[1], _RUNS_PER_BATCH),
            axis=1,
        )
        return np.hstack([self.hopeful_runs(*batch) for batch in batches])

    def hopeful_runs(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        margin = self.margin
        mismatches = self.words.take(rows, axis=0) != self.words.take(sources, axis=0)
        mismatches[:, 0] = mismatches[:, -1] = True
        start = np.maximum(
            margin + 1 - mismatches[:, margin::-1].argmax(axis=1), self.low[rows]
        )
        end = np.minimum(
            margin + mismatches[:, margin:].argmax(axis=1), self.high[rows]
        )
        may_extend = self.meets(
            rows, sources, start - 2 - self.matching.reach
        ) | self.meets(rows, sources, end)
        return np.stack([rows, sources, start, end])[
            :, may_extend | (end - start >= self.matching.min_words)
        ]

    def meets(
        self, rows: np.ndarray, sources: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each source may share a bigram with its query row within ``reach`` columns from its start."""
        reach = self.matching.reach
        width = len(self.columns)
        query_bigrams, source_bigrams = (
            self.in_reach[idx * width + starts + reach + 2].T.copy()
            for idx in (rows, sources)
        )
        is_shared = np.zeros(query_bigrams.shape, bool)
        for bigrams in source_bigrams:
            is_shared |= query_bigrams == bigrams
        columns = starts.astype(np.int32) + self.columns[: reach + 1, None]
        return (
            is_shared & (columns >= self.low[rows]) & (columns < self.high[rows] - 1)
        ).any(axis=0)

    def verdicts(
        self, row: int, sources: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[int, bool]]:
        """Yield each source that may share a passage and whether it is confirmed. Long exact matches skip alignment."""
        first_long_idx = [
            *(end - start >= self.matching.min_words).tolist(),
            True,
        ].index(True)
        if first_long_idx:
            short_matches = sources[:first_long_idx]
            for source in short_matches[
                self.may_agree(
                    row,
                    short_matches,
                    start[:first_long_idx, None],
                    end[:first_long_idx, None],
                )
            ].tolist():
                is_passage, may_extend = self.align(row, source)
                if is_passage or may_extend:
                    yield source, is_passage
        if first_long_idx < len(sources):
            yield int(sources[first_long_idx]), True

    def may_agree(
        self, row: int, sources: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Check whether each source's best possible alignment score is high enough for a passage.

        Aligned words occur in runs of two or more: the seed's run, and bigrams both rows have on the same side of it.
        """
        source_bigrams = self.pairs.take(sources, axis=0)
        columns = self.columns
        query_cols = columns[self.low[row] : self.high[row] - 1]
        query_bigrams = self.pairs[row, query_cols].astype(np.intp)
        np.minimum.at(self.first_at, query_bigrams, query_cols)
        np.maximum.at(self.last_at, query_bigrams, query_cols)
        hits = (columns >= start) & (columns < end - 1)
        hits |= np.maximum(self.first_at.take(source_bigrams), columns) < start - 1
        hits |= np.minimum(self.last_at.take(source_bigrams), columns) >= end
        self.first_at[query_bigrams], self.last_at[query_bigrams] = len(columns), -1
        # With this edit penalty, the weakest valid passage gives a lower bound on the score of any passage.
        penalty = self.matching.min_identity / 2
        scores = np.where(
            np.hstack([hits[:, :1], hits[:, 1:] | hits[:, :-1], hits[:, -1:]]),
            1,
            -penalty,
        )
        max_scores = (
            sum(
                scores[:, self.margin :: step].cumsum(axis=1).max(axis=1)
                for step in (1, -1)
            )
            - 1
        )
        return max_scores >= self.matching.min_equal - penalty * self.edits - 1e-9

    def align(self, row: int, source_row: int) -> tuple[bool, bool]:
        """Return whether the seed is part of a passage and whether the alignment may extend beyond the segments."""
        matching = self.matching
        query, source = (
            self.words[i, self.low[i] : self.high[i]] for i in (row, source_row)
        )
        query_pos, source_pos = (
            self.margin - int(self.low[i]) for i in (row, source_row)
        )
        blocks = chaining.extend(query, source, (query_pos, source_pos), matching.reach)
        passages = chaining.passages(
            query,
            source,
            blocks,
            matching.min_words,
            matching.min_identity,
            matching.reach,
        )
        left_extent = max(
            query_pos - blocks[0].place, source_pos - blocks[0].source_place
        )
        right_extent = (
            max(blocks[-1].end - query_pos, blocks[-1].source_end - source_pos)
            - matching.seed_words
        )
        may_extend = max(left_extent, right_extent) + matching.reach + 2 > self.margin
        return (
            any(passage.start <= query_pos < passage.end for passage in passages),
            may_extend,
        )


class _PairIndex:
    """Inverted index of the positions of bigrams that repeat within a cell, sorted by cell and bigram, then row.

    An alignment through the seed never matches a bigram before it with one after it, so each side is indexed separately.
    """

    def __init__(self, cells: _CellBatch, rows: np.ndarray):
        self.shape = cells.pairs.shape
        columns = np.arange(self.shape[1])
        position_bits = cells.pairs.size.bit_length()
        # Pack the (cell, bigram) hash into the high bits and the position into the low bits, so that a plain sort
        # groups positions by cell and bigram.
        keys = cells.words[rows, :-1] * cells.factors[0]
        keys += cells.words[rows, 1:] * cells.factors[1]
        keys += cells.cell[rows, None]
        keys[:, cells.margin :] += cells.factors[2]
        keys &= -1 << position_bits
        keys += rows[:, None] * len(columns)
        keys += columns
        keys = keys[
            (columns >= cells.low[rows, None]) & (columns < cells.high[rows, None] - 1)
        ]
        keys.sort()
        equals_previous = np.zeros(len(keys) + 1, bool)
        equals_previous[1:-1] = (keys[1:] ^ keys[:-1]).view(
            np.uint64
        ) < 1 << position_bits
        is_repeated = equals_previous[:-1] | equals_previous[1:]
        keys = keys[is_repeated]
        keys &= (1 << position_bits) - 1
        self.places = keys
        self.is_first = ~equals_previous[:-1][is_repeated]
        self.rows = keys.astype(np.int32) // len(columns)
        self.is_first_in_row = self.is_first | (self.rows != np.roll(self.rows, 1))

    def look_up(
        self, rows: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return source postings and, per bigram of each row, the offset and count of earlier sources containing it."""
        is_source = np.zeros(self.shape[0], bool)
        is_source[sources] = True
        is_posting = is_source.take(self.rows) & self.is_first_in_row
        end_offsets = is_posting.cumsum(dtype=np.int32) - is_posting
        start_offsets = np.maximum.accumulate(end_offsets * self.is_first)
        starts, counts = np.zeros((2, *self.shape), np.int32)
        starts.ravel()[self.places] = start_offsets
        counts.ravel()[self.places] = end_offsets - start_offsets
        return self.rows[is_posting], starts[rows], counts[rows]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.arange(len(values)) * (values != np.roll(values, 1))
    )
