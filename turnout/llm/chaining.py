"""Seed-chain-extend alignment of passages shared by two texts. Positions are word offsets; words are 32-bit hashes."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

Anchor = tuple[int, int]
# A run of anchors that are consecutive in both texts: (start position, source start position, anchor count).
AnchorRun = tuple[int, int, int]

_EMPTY_ENTRY = (float("-inf"), None)
_WORDS_PER_BATCH = 512


class MatchingBlock(NamedTuple):
    """A contiguous run of words that match in both texts."""

    place: int
    source_place: int
    length: int

    @property
    def end(self) -> int:
        return self.place + self.length

    @property
    def source_end(self) -> int:
        return self.source_place + self.length


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, item index) entries."""

    def __init__(self, size: int):
        self.nodes = [_EMPTY_ENTRY] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        nodes = self.nodes
        end = len(self.nodes)
        index = index + 1
        # Stopping early is safe: each node on the update path covers the previous one, so its maximum is no smaller.
        while index < end and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def best_below(self, index: int) -> tuple[float, int | None]:
        best = _EMPTY_ENTRY
        while index:
            if self.nodes[index][0] > best[0]:
                best = self.nodes[index]
            index &= index - 1
        return best


def chain_anchors(anchors: Sequence[Anchor], max_gap: int) -> list[list[Anchor]]:
    """Group (text position, source position) anchors into chains that increase in both, highest score first.

    Each anchor scores ``2 * max_gap``, with a gap penalty of 1 per word skipped in either text. The penalty separates
    into one term per anchor, so finding the best predecessor is a prefix-maximum query and chaining is O(n log n).
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    source_positions = sorted(source_pos for _, source_pos in anchors)
    tree = MaxFenwickTree(len(anchors))
    scores, predecessors = [], []
    for index, (pos, source_pos) in enumerate(anchors):
        rank = bisect_left(source_positions, source_pos)
        value, predecessor = tree.best_below(rank)
        prefix_score = value - pos - source_pos
        scores.append(2 * max_gap + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)
        tree.offer(rank, (scores[-1] + pos + source_pos, index))

    chains, unused = [], set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def regroup_chains_by_occurrence(
    chains: list[list[Anchor]], max_gap: int
) -> list[list[Anchor]]:
    """Split chains where they jump between occurrences of a passage, then merge the segments of each occurrence."""

    def is_collinear(before: Anchor, after: Anchor) -> bool:
        step = after[0] - before[0]
        source_step = after[1] - before[1]
        return min(step, source_step) > 0 and abs(step - source_step) <= max_gap

    segments, occurrences = [], []
    for chain in chains:
        breakpoints = [
            i for i in range(1, len(chain)) if not is_collinear(chain[i - 1], chain[i])
        ]
        segments += (
            chain[start:end] for start, end in pairwise([0, *breakpoints, len(chain)])
        )
    for segment in sorted(segments):
        if (
            occurrences
            and is_collinear(occurrences[-1][-1], segment[0])
            and segment[0][0] - occurrences[-1][-1][0] <= max_gap
        ):
            occurrences[-1] += segment
        else:
            occurrences.append(segment)
    return occurrences


def align(
    words: np.ndarray, source: np.ndarray, runs: Sequence[AnchorRun], reach: int
) -> list[MatchingBlock]:
    """Return the matching blocks along a chain and beyond its ends, bridging gaps of up to ``reach`` words each."""
    pos, source_pos, _ = runs[0]
    *_, first = _extend_match(words[:pos][::-1], source[:source_pos][::-1], 0, 0, reach)
    blocks = []
    for pos, source_pos, count in [
        (pos - first.end, source_pos - first.source_end, 1),
        *runs,
    ]:
        overlap = (
            max(blocks[-1].end - pos, blocks[-1].source_end - source_pos, 0)
            if blocks
            else 0
        )
        if overlap < count:
            extension = _extend_match(
                words, source, pos + overlap, source_pos + overlap, reach
            )
            blocks += [block for block in extension if block.length]
    return blocks


def extend(
    words: np.ndarray, source: np.ndarray, anchor: Anchor, reach: int
) -> list[MatchingBlock]:
    """Return the matching block containing the anchor, plus those found by extending it in both directions."""
    pos, source_pos = anchor
    left_match, *left_blocks = _extend_match(
        words[:pos][::-1], source[:source_pos][::-1], 0, 0, reach
    )
    preceding = [
        MatchingBlock(pos - block.end, source_pos - block.source_end, block.length)
        for block in reversed(left_blocks)
    ]
    return [
        *preceding,
        *_extend_match(
            words,
            source,
            pos - left_match.length,
            source_pos - left_match.length,
            reach,
        ),
    ]


def passages(
    words: np.ndarray,
    source: np.ndarray,
    blocks: list[MatchingBlock],
    min_words: int,
    min_identity: float,
    reach: int,
) -> Iterator[Passage]:
    """Yield the longest aligned segments whose identity, matches / (matches + edits), is at least ``min_identity``."""
    if len(blocks) == 1:
        (block,) = blocks
        if block.length >= min_words:
            yield Passage(
                block.place, block.end, block.source_place, block.source_end, 1.0
            )
        return
    segments = [[]]
    for block in blocks:
        if segments[-1] and _gap(segments[-1][-1], block) > reach:
            segments.append([])
        segments[-1].append(block)
    while segments:
        segment = _trim_blocks(segments.pop())
        if not segment or segment[-1].end - segment[0].place < min_words:
            continue
        gaps = (
            (words[a.end : b.place], source[a.source_end : b.source_place])
            for a, b in pairwise(segment)
        )
        cum_edits = list(
            accumulate(
                (
                    edit_distance(gap.tolist(), source_gap.tolist())
                    for gap, source_gap in gaps
                ),
                initial=0,
            )
        )
        cum_matches = list(accumulate((block.length for block in segment), initial=0))
        low, high = _find_longest_valid_range(
            segment, cum_matches, cum_edits, min_identity
        )
        first = segment[low]
        last = segment[high]
        num_matches = cum_matches[high + 1] - cum_matches[low]
        if last.end - first.place >= min_words:
            identity = num_matches / (num_matches + cum_edits[high] - cum_edits[low])
            yield Passage(
                first.place, last.end, first.source_place, last.source_end, identity
            )
            segments += [segment[:low], segment[high + 1 :]]


def edit_distance(words: Sequence, other_words: Sequence) -> int:
    costs = list(range(len(other_words) + 1))
    for row, word in enumerate(words, 1):
        prev_costs, costs = costs, [row]
        for column, other in enumerate(other_words):
            costs.append(
                min(
                    prev_costs[column] + (word != other),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def _extend_match(
    words: np.ndarray, source: np.ndarray, place: int, source_place: int, reach: int
) -> Iterator[MatchingBlock]:
    """Extend a match word by word, resynchronizing at the nearest shared bigram after each mismatch."""
    while True:
        length = _common_prefix_length(words, source, place, source_place)
        yield MatchingBlock(place, source_place, length)
        place = place + length
        source_place = source_place + length
        window = words[place : place + reach + 2]
        source_window = source[source_place : source_place + reach + 2]
        offsets = _find_resync_offsets(window.tobytes(), source_window.tobytes())
        if not offsets:
            return
        place = place + offsets[0]
        source_place = source_place + offsets[1]


def _common_prefix_length(
    words: np.ndarray, source: np.ndarray, place: int, source_place: int
) -> int:
    shift = source_place - place
    end = min(len(words), len(source) - shift)
    for low in range(place, end, _WORDS_PER_BATCH):
        high = min(low + _WORDS_PER_BATCH, end)
        if (
            mismatch_index := (words[low:high] != source[low + shift : high + shift])
            .tobytes()
            .find(True)
        ) >= 0:
            return low + mismatch_index - place
    return end - place


@lru_cache(maxsize=256)
def _find_resync_offsets(packed: bytes, source_packed: bytes) -> tuple[int, int] | None:
    """Return each text's offset to the nearest shared bigram, or None. Cached because periodic text repeats inputs."""
    words = memoryview(packed).cast("I").tolist()
    source = memoryview(source_packed).cast("I").tolist()
    if min(len(words), len(source)) > 2:
        # Fast path: most edits affect a single word.
        for offset, source_offset in ((0, 1), (1, 0), (1, 1)):
            if (
                words[offset] == source[source_offset]
                and words[offset + 1] == source[source_offset + 1]
            ):
                return offset, source_offset
    bigrams = list(pairwise(words))
    source_bigrams = list(pairwise(source))
    candidates = [
        (bigrams.index(pair), source_bigrams.index(pair))
        for pair in set(bigrams).intersection(source_bigrams)
    ]
    return min(candidates, key=lambda offsets: (max(offsets), offsets), default=None)


def _gap(before: MatchingBlock, after: MatchingBlock) -> int:
    return max(after.place - before.end, after.source_place - before.source_end)


def _trim_blocks(blocks: list[MatchingBlock]) -> list[MatchingBlock]:
    """Drop leading and trailing blocks that are shorter than the adjacent gap, as they are likely spurious matches."""
    low, high = 0, len(blocks) - 1
    while low < high and blocks[low].length < _gap(blocks[low], blocks[low + 1]):
        low += 1
    while low < high and blocks[high].length < _gap(blocks[high - 1], blocks[high]):
        high -= 1
    return blocks[low : high + 1]


def _find_longest_valid_range(
    blocks: list[MatchingBlock],
    cum_matches: list[int],
    cum_edits: list[int],
    min_identity: float,
) -> tuple[int, int]:
    """Return the first and last block indices of the longest range meeting ``min_identity``, using prefix sums."""

    def identity_deficit(num_matches: int, num_edits: int) -> float:
        return num_edits * min_identity - num_matches * (1 - min_identity)

    max_deficits = list(accumulate(map(identity_deficit, cum_matches, cum_edits), max))
    starts = (
        bisect_left(max_deficits, deficit - 1e-9)
        for deficit in map(identity_deficit, cum_matches[1:], cum_edits)
    )
    return max(
        zip(starts, range(len(blocks))),
        key=lambda bounds: blocks[bounds[1]].end - blocks[bounds[0]].place,
    )
