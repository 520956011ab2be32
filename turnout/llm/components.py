"""Distributed connected components over an edge list, without collecting the edges or a component in one place."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from turnout.operators.lookups import skew_aware_join
from turnout.sources.tables import Materializer

EDGES_SCHEMA = "node long, parent long"


def find_component_roots(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    Input edges must have the smaller endpoint in ``parent``. Each iteration hooks every node to its smallest parent,
    moves its other edges to that parent, and applies one pointer-jumping step. Tasks then merge their edges locally.
    This repeats until only star graphs remain. Joins match one row per node, and high-degree nodes are salted.
    """
    while True:
        edges_df = materialize(edges_df.mapInArrow(_merge_batches, EDGES_SCHEMA))
        hooks_df = materialize(
            edges_df.groupBy("node").agg(
                F.min("parent").alias("hook"), F.max("parent").alias("other")
            )
        )
        grandparents_df = hooks_df.select(
            col("node").alias("parent"), col("hook").alias("grandparent")
        )
        joined_df = materialize(
            skew_aware_join(edges_df, grandparents_df, ["parent"], spread_by="node")
        )
        if (
            joined_df.filter("grandparent IS NOT NULL").isEmpty()
            and hooks_df.filter("hook < other").isEmpty()
        ):
            return hooks_df.select("node", col("hook").alias("parent"))
        src = when(col("parent") == col("hook"), col("node")).otherwise(col("hook"))
        dst = coalesce("grandparent", "parent")
        rewired_df = joined_df.join(hooks_df, "node").filter(src != dst)
        edges_df = rewired_df.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return nodes[is_child], nodes[roots][is_child]


def _merge_batches(
    batches: Iterator[pa.RecordBatch], max_links: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    pending, num_edges = [], 0
    for batch in batches:
        pending.append(batch)
        num_edges += len(batch)
        if num_edges >= max_links:
            yield _merge_edges(pending)
            pending, num_edges = [], 0
    if pending:
        yield _merge_edges(pending)


def _merge_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return pa.record_batch(
        list(to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())),
        ["node", "parent"],
    )
