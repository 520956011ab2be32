"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint is mapped to its Hamming distances from a set of reference fingerprints (pivots). By the
triangle inequality, two fingerprints within ``max_distance`` bits differ by at most that much in their distance to any
pivot. Pairs with a larger difference are pruned, and the remaining candidates are verified by exact Hamming distance.

The pivots also drive candidate generation. When the bits are split into ``max_distance + 1`` windows, a near-duplicate
pair matches exactly in at least one, so its pivot distances within that window are equal. These partial distances
form a cell ID, which serves as the blocking key. Oversized cells are split again on the remaining bits until every
cell is small. No matching pair is lost, and tasks stay small even for a large corpus or a dense cluster.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col
from xxhash import xxh64_intdigest

from turnout.llm.components import EDGES_SCHEMA, to_star_edges, find_component_roots
from turnout.llm.corpus import (
    drop_documents,
    deduplicate_by_id,
    apply_text_udf,
    rebatch_by_key,
)
from turnout.llm.storage import keep, workspace
from turnout.operators.lookups import skew_aware_join
from turnout.operators.sizes import get_parallelism
from turnout.sources.tables import Materializer

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
NUM_PIVOTS = 32
MAX_CELL_SIZE = 512

_SHINGLES_PER_BATCH = 1 << 16
_MEMBERS_SCHEMA = "node long, fingerprint long, cell long, free_bits long"


def simhash(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "long", column
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null, empty and blank texts
    are matched like any other. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    fingerprints = keep(
        unique_docs.select(
            "doc_id", simhash(shingle_words=shingle_words).alias("fingerprint")
        )
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, leaving its columns unchanged."""
    return drop_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
            "doc_id <> component_id"
        ),
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table with one ``fingerprint`` per unique ``doc_id``.

    Identical fingerprints are deduplicated before the search and represented by their smallest ID.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(
        1 << 64, size=NUM_PIVOTS, dtype=np.uint64
    )
    spark = fingerprints.sparkSession
    with workspace(spark) as store:
        nodes = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").cast("long").alias("node")
            )
        )
        cells = _build_candidate_cells(
            nodes, pivots, max_distance, max_cell_size, store
        )
        partitioned = cells.repartition(
            get_parallelism(spark), "cell"
        ).sortWithinPartitions("cell")
        edges = store(
            partitioned.mapInArrow(
                partial(
                    _build_spanning_forest, pivots=pivots, max_distance=max_distance
                ),
                EDGES_SCHEMA,
            )
        )
        nodes_with_roots = nodes.join(
            find_component_roots(edges, store), "node", "left"
        )
        components = keep(
            nodes_with_roots.select(
                "fingerprint", coalesce("parent", "node").alias("component_id")
            )
        )
    clustered = skew_aware_join(
        fingerprints, components, ["fingerprint"], spread_by="doc_id"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _build_candidate_cells(
    nodes: DataFrame,
    pivots: np.ndarray,
    max_distance: int,
    max_size: int,
    store: Materializer,
) -> DataFrame:
    """Return (``cell``, ``node``, ``fingerprint``) rows such that every near-duplicate pair shares a cell."""
    pending = nodes.selectExpr("node", "fingerprint", "0L AS cell", "-1L AS free_bits")
    split_cells = partial(_split_cells, pivots=pivots, windows=max_distance + 1)
    completed = []
    while True:
        members = store(pending.mapInArrow(split_cells, _MEMBERS_SCHEMA))
        # A cell with fewer free bits than windows has only a few members, all within max_distance of each other.
        cell_sizes = (
            members.filter(bit_count("free_bits") > max_distance)
            .groupBy("cell")
            .count()
        )
        oversized_cells = store(cell_sizes.filter(col("count") > max_size))
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed, members).drop("free_bits")
        completed.append(
            skew_aware_join(
                members, oversized_cells, ["cell"], spread_by="node", how="left_anti"
            )
        )
        pending = skew_aware_join(
            members, oversized_cells, ["cell"], spread_by="node", how="left_semi"
        )


def _split_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, windows: int
) -> Iterator[pa.RecordBatch]:
    """Split each cell's free bits into windows and assign each member to one subcell per window."""
    for batch in batches:
        fingerprints, cells, free_bits = (
            _to_uint64(batch[name]) for name in ("fingerprint", "cell", "free_bits")
        )
        for window in _partition_mask_bits(free_bits, windows):
            subcells = _mix_hash(cells ^ window)
            for pivot in pivots:
                subcells = _mix_hash(
                    subcells + np.bitwise_count((fingerprints ^ pivot) & window)
                )
            columns = [
                batch["node"],
                batch["fingerprint"],
                subcells.view(np.int64),
                (free_bits ^ window).view(np.int64),
            ]
            yield pa.record_batch(columns, ["node", "fingerprint", "cell", "free_bits"])


def _partition_mask_bits(masks: np.ndarray, num_windows: int) -> np.ndarray:
    window_masks = np.zeros((num_windows, len(masks)), np.uint64)
    remaining = masks.copy()
    for i in range(64):
        lowest_bit = remaining & -remaining
        window_masks[i % num_windows] |= lowest_bit
        remaining ^= lowest_bit
    return window_masks


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Build a spanning forest of each cell's near-duplicate pairs, vectorized across cells one row offset at a time."""
    for members in rebatch_by_key(batches, "cell"):
        nodes = members["node"].to_numpy()
        fingerprints = _to_uint64(members["fingerprint"])
        cells = members["cell"]
        distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
        cell_ends = np.searchsorted(cells.to_numpy(), cells.to_numpy(), side="right")
        indices, offset = np.arange(len(nodes)), 1
        forest = np.empty((2, 0), np.int64)
        while (indices := indices[indices + offset < cell_ends[indices]]).size:
            matches = indices
            for pivot_distances in distances:
                matches = matches[
                    np.abs(pivot_distances[matches] - pivot_distances[matches + offset])
                    <= max_distance
                ]
            matches = matches[
                np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
                <= max_distance
            ]
            forest = np.hstack([forest, [nodes[matches], nodes[matches + offset]]])
            if forest.shape[1] > 4 * len(nodes):
                forest = np.stack(to_star_edges(*forest))
            offset += 1
        yield pa.record_batch(list(to_star_edges(*forest)), ["node", "parent"])


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))
