"""Tree ensembles stored as a table with one row per node.

The root of a tree is node 1, and node n has left child 2n (value <= threshold) and right child 2n + 1. Traversal
stops at a node that has no split or whose selected child is missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pandas_udf,
    struct,
    when,
)

from turnout.functions.numbers import ratio_or_zero, sigmoid
from turnout.models.predictions import score_distinct_inputs, with_prediction_columns
from turnout.operators.bounded import collect_at_most
from turnout.operators.running import with_running_aggregates
from turnout.schema import BOOSTED, FEATURES, FOREST
from turnout.sources.tables import materialize

# Maximum number of nodes per broadcast (about 80 MB). Larger ensembles are scored in multiple passes.
MAX_NODES_PER_PASS = 2_000_000

EFFECT_COLUMNS = tuple(f"{name}_effect" for name in FEATURES)


@dataclass(frozen=True)
class StoredEnsemble:
    name: str
    nodes: DataFrame
    node_count: int
    total_weight: float
    root_sum: float

    @classmethod
    def all_in(cls, nodes: DataFrame) -> list["StoredEnsemble"]:
        root_weight = when(col("node_no") == 1, col("tree_weight"))
        aggregates = (
            count("*"),
            F.sum(root_weight),
            F.sum(root_weight * col("node_value")),
        )
        model_stats = collect_at_most(
            nodes.groupBy("model_name").agg(*aggregates), 2, "ensembles"
        )
        if unknown := {stats.model_name for stats in model_stats} - {FOREST, BOOSTED}:
            raise ValueError(f"unknown kinds of ensemble: {sorted(unknown)}")
        return [
            cls(name, nodes.where(col("model_name") == name), *stats)
            for name, *stats in sorted(model_stats)
        ]

    def predict(self, rows: DataFrame, spread_by: str) -> DataFrame:
        scored = score_distinct_inputs(rows, FEATURES, spread_by, self._with_sums)
        total = col("tree_sum")
        if self.name == FOREST:
            scored = with_prediction_columns(
                scored,
                array(self.total_weight - total, total),
                total / self.total_weight,
            )
        else:
            scored = with_prediction_columns(
                scored, array(-total, total), sigmoid(2 * total)
            )
        return scored.drop("tree_sum")

    def explain(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add ``base_score``, the per-feature contributions in ``EFFECT_COLUMNS``, and their sum as ``score``.

        The score is the probability for a forest and half the log odds for boosted trees. At each split on the
        decision path, the change in the tree's output is attributed to the split feature.
        """
        divisor = self.total_weight if self.name == FOREST else 1.0
        summed = score_distinct_inputs(
            rows, FEATURES, spread_by, partial(self._with_sums, names=EFFECT_COLUMNS)
        )
        contributions = {"base_score": lit(self.root_sum / divisor)} | {
            name: col(name) / divisor for name in EFFECT_COLUMNS
        }
        return summed.withColumns(contributions).withColumn(
            "score", expr(" + ".join(contributions))
        )

    def _with_sums(
        self, patterns: DataFrame, names: Sequence[str] = ("tree_sum",)
    ) -> DataFrame:
        """Add the columns in ``names``, either ``tree_sum`` or ``EFFECT_COLUMNS``, summed over all trees."""
        summed = patterns.withColumns(dict.fromkeys(names, lit(0.0)))
        for pass_no, trees in enumerate(self._passes()):
            scored = (materialize(summed) if pass_no else summed).withColumn(
                "pass", _traverse_trees(trees, names)
            )
            summed = scored.withColumns(
                {name: col(name) + col("pass")[name] for name in names}
            ).drop("pass")
        return summed

    def _passes(self) -> list[DataFrame]:
        """Split the nodes into batches of whole trees, one per scoring pass.

        Each batch stays within ``MAX_NODES_PER_PASS`` as long as no single tree exceeds half that limit.
        """
        if self.node_count <= MAX_NODES_PER_PASS:
            return [self.nodes]
        batch_size = MAX_NODES_PER_PASS // 2
        tree_offsets = with_running_aggregates(
            materialize(self.nodes.groupBy("tree_no").count()),
            [],
            [col("tree_no")],
            sums=["count"],
        )
        nodes_with_offsets = materialize(self.nodes.join(tree_offsets, "tree_no"))
        return [
            nodes_with_offsets.where(f"count_before div {batch_size} = {pass_no}")
            for pass_no in range(ceil(self.node_count / batch_size))
        ]


def compute_feature_importances(nodes: DataFrame) -> DataFrame:
    """Compute each feature's fraction of the row-weighted split gain per model. Forest trees are weighted equally."""
    weighted_gain = col("gain") * col("row_count")
    tree_gains = nodes.groupBy("model_name", "tree_no").agg(
        F.sum(when(isnotnull("feature"), weighted_gain)).alias("total"),
        *(
            F.sum(when(col("feature") == name, weighted_gain)).alias(name)
            for name in FEATURES
        ),
    )
    divisor = when(col("model_name") == FOREST, col("total")).otherwise(1.0)
    model_gains = tree_gains.groupBy("model_name").agg(
        *(
            F.sum(ratio_or_zero(name, divisor)).alias(name)
            for name in ("total", *FEATURES)
        )
    )
    feature_gains = model_gains.unpivot(
        ["model_name", "total"], list(FEATURES), "feature", "credit"
    )
    return feature_gains.select(
        "model_name", "feature", ratio_or_zero("credit", "total").alias("importance")
    )


def _traverse_trees(trees: DataFrame, names: Sequence[str]) -> Column:
    """Return a struct column holding either the weighted sum of tree outputs or the ``EFFECT_COLUMNS``.

    Traversal is vectorized over each batch of rows, one tree level at a time.
    """
    columns = (
        "tree_no",
        "node_no",
        "tree_weight",
        "feature",
        "threshold",
        "node_value",
    )
    nodes = trees.select(*columns).limit(MAX_NODES_PER_PASS + 1).toArrow().to_pandas()
    if len(nodes) > MAX_NODES_PER_PASS:
        raise ValueError(
            f"the trees are too large to be divided into passes of {MAX_NODES_PER_PASS} nodes"
        )
    broadcast_nodes = trees.sparkSession.sparkContext.broadcast(_nodes_to_arrays(nodes))

    @pandas_udf(", ".join(f"{name} double" for name in names))
    def score_batch(features: pd.DataFrame) -> pd.DataFrame:
        roots, depths, split_features, thresholds, children, outputs = (
            broadcast_nodes.value
        )
        values = features.to_numpy(np.float64).ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        effects = np.zeros(len(values))
        for root, depth in zip(roots, depths):
            node_idx = np.full(len(features), root)
            for _ in range(depth):
                value_idx = row_offsets + split_features.take(node_idx)
                parent_idx = node_idx
                node_idx = children.take(
                    2 * node_idx + (values.take(value_idx) > thresholds.take(node_idx))
                )
                if names == EFFECT_COLUMNS:
                    effects[value_idx] += outputs.take(node_idx) - outputs.take(
                        parent_idx
                    )
            total += outputs.take(node_idx)
        return pd.DataFrame(
            effects.reshape(features.shape) if names == EFFECT_COLUMNS else total,
            columns=names,
        )

    return score_batch(struct(*FEATURES))


def _nodes_to_arrays(nodes: pd.DataFrame) -> tuple:
    """Flatten nodes into arrays indexed by position. A node with no split or a missing child points to itself."""
    nodes = nodes.astype({"node_no": "int64"}).sort_values(
        ["tree_no", "node_no"], ignore_index=True
    )
    positions = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    has_split = nodes.feature.notna() & nodes.threshold.notna()

    def get_child_indices(side: int) -> np.ndarray:
        child_idx = positions.get_indexer(
            pd.MultiIndex.from_arrays([nodes.tree_no, 2 * nodes.node_no + side])
        )
        return np.where(has_split & (child_idx >= 0), child_idx, nodes.index)

    roots = np.flatnonzero(nodes.node_no == 1)
    max_node_numbers = nodes.groupby("tree_no").node_no.transform("max")[roots]
    return (
        roots,
        [int(node_no).bit_length() - 1 for node_no in max_node_numbers],
        pd.Index(FEATURES).get_indexer(nodes.feature).clip(min=0),
        nodes.threshold.to_numpy(np.float64),
        np.column_stack([get_child_indices(0), get_child_indices(1)]).ravel(),
        (nodes.tree_weight * nodes.node_value).to_numpy(),
    )
