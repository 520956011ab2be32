"""Temperature-based source mixing: downsample large sources and upsample small ones, within configured limits.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 preserves the original
distribution, and 0 weights all sources equally. The exponent is found by bisection. Each source is then split into
blocks, which are read in a new permutation every epoch until the source's token quota is reached.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from turnout.llm.corpus import WORD_PATTERN, text_or_empty
from turnout.llm.storage import keep, workspace
from turnout.operators.bounded import collect_at_most
from turnout.operators.lookups import skew_aware_join
from turnout.operators.running import with_row_numbers, with_running_aggregates
from turnout.sources.tables import Materializer

# The solver groups sources by size. Reaching this many distinct sizes requires over 10^13 tokens.
MAX_SOURCE_SIZES = 5_000_000

_BISECTION_ITERATIONS = 60
_ADDED_COLUMNS = ("n_tokens", "source_weight", "epoch", "position")


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for source mixing.

    ``target_entropy`` is the minimum entropy of the source weights, in nats. It defaults to three quarters of the
    way from the entropy of the original distribution to that of a uniform one. ``max_epochs`` limits the passes over
    a source and takes precedence if the two conflict; with an infinite target, it is the only constraint.
    ``budget_tokens`` is the output size in tokens and defaults to the corpus size.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 1 << 14
    seed: int = 42


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixConfig
) -> float:
    """Return the exponent in [0, 1] that satisfies ``config``, given the number of sources of each size in tokens.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    total_tokens = sizes @ source_counts
    budget = total_tokens if config.budget_tokens is None else config.budget_tokens

    def entropy(exponent: float) -> float:
        weights = _compute_source_weights(sizes, source_counts, exponent)
        return -(weights * np.log(weights)) @ source_counts

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            budget * _compute_source_weights(sizes, source_counts, exponent) / sizes
        ).max() <= config.max_epochs * (1 + 1e-12)

    if not is_within_epoch_limit(1.0):
        raise ValueError(
            f"{budget} tokens are more than {config.max_epochs} epochs of the whole corpus"
        )
    target = (
        (entropy(1) + 3 * entropy(0)) / 4
        if config.target_entropy is None
        else config.target_entropy
    )
    return max(
        _bisect_threshold(lambda exponent: entropy(exponent) < target),
        _bisect_threshold(is_within_epoch_limit),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), token_count: Column | None = None
) -> DataFrame:
    """Resample the corpus, returning one row with all input columns for each time a document is sampled.

    Adds ``n_tokens``, ``source_weight``, a zero-based ``epoch``, and ``position``, the fraction of the source's quota
    consumed before this row. Sorting by ``position`` interleaves the sources evenly. A document is sampled if its
    midpoint falls within the quota, so each source deviates from its quota by at most half a document.

    ``token_count`` gives each row's token count and defaults to its word count. Null is treated as a separate source.
    Rows with null or duplicate ids are included. Zero-token rows are sampled along with adjacent rows, unless the whole
    source has no tokens. The result is deterministic for given rows and seed, regardless of order or partitioning.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    hashed_docs = docs.select(
        struct(
            *(
                col(f"`{name}`")
                for name in docs.columns
                if name.lower() not in _ADDED_COLUMNS
            )
        ).alias("row"),
        to_json(array("source")).alias("source"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("lot"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    )
    with workspace(docs.sparkSession) as materialize:
        doc_sizes = materialize(hashed_docs.drop("row"))
        if _has_duplicate_skew(doc_sizes, config):
            hashed_docs = keep(_salt_duplicate_hashes(hashed_docs, materialize))
            doc_sizes = hashed_docs.drop("row")
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("n_tokens").alias("size"), count("*").alias("documents")
        )
        quotas = keep(
            _plan_source_quotas(materialize(source_sizes.filter("size > 0")), config)
        )

        def assign_blocks(df: DataFrame) -> DataFrame:
            with_quotas = skew_aware_join(
                df, quotas, ["source"], spread_by="lot", how="inner", sample=doc_sizes
            )
            return with_quotas.withColumn("block", pmod("lot", "blocks"))

        blocks = (
            assign_blocks(doc_sizes)
            .groupBy("source", "block", "size", "quota")
            .agg(F.sum("n_tokens").alias("tokens"))
        )
        block_epochs = materialize(
            blocks.withColumn(
                "epoch", explode(expr("sequence(0, int(floor(quota / size)))"))
            )
        )
        return _sample_rows(
            assign_blocks(hashed_docs),
            keep(_schedule_blocks(block_epochs, config.seed)),
        )


def _has_duplicate_skew(df: DataFrame, config: MixConfig) -> bool:
    """Check for skew from rows with the same id and text, which share a hash and would land in one block and task."""
    hash_counts = df.groupBy("lot").agg(
        count("*").alias("copies"), F.sum("n_tokens").alias("tokens")
    )
    return not hash_counts.filter(
        (col("copies") > 1) & (greatest("copies", "tokens") > config.block_tokens)
    ).isEmpty()


def _salt_duplicate_hashes(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Salt each hash with a per-hash row number. The numbering is nondeterministic only among identical rows."""
    ranked = materialize(
        df.withColumns(
            {"rank": xxhash64(to_json("row")), "serial": monotonically_increasing_id()}
        )
    )
    numbered = with_row_numbers(ranked, ["lot"], [col("rank"), col("serial")])
    return numbered.withColumn("lot", xxhash64("lot", "row_no")).select(*df.columns)


def _compute_source_weights(
    sizes: np.ndarray, source_counts: np.ndarray, exponent: float
) -> np.ndarray:
    scaled_shares = (sizes / (sizes @ source_counts)) ** exponent
    return scaled_shares / (scaled_shares @ source_counts)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Find the point in [0, 1] where a monotonic predicate becomes true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _plan_source_quotas(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``source_weight``, token ``quota`` and number of ``blocks``."""
    size_histogram = collect_at_most(
        source_sizes.groupBy("size").count(),
        MAX_SOURCE_SIZES,
        "different sizes of sources",
    )
    weight, budget = lit(0.0), 0
    if size_histogram:
        sizes, source_counts = np.array(sorted(size_histogram), dtype=float).T
        exponent = solve_exponent(sizes, source_counts, config)
        weight = F.pow("size", exponent) / float(sizes**exponent @ source_counts)
        budget = (
            float(sizes @ source_counts)
            if config.budget_tokens is None
            else config.budget_tokens
        )
    quota = F.round(weight * budget).cast("long")
    num_blocks = ceil(greatest("size", "documents") / config.block_tokens)
    return source_sizes.withColumns(
        {"source_weight": weight, "quota": quota, "blocks": num_blocks}
    )


def _schedule_blocks(block_epochs: DataFrame, seed: int) -> DataFrame:
    """Return ``start``, the cumulative token offset in the source, for each block and epoch within the quota."""
    sort_keys = [
        col("epoch"),
        xxhash64("source", "epoch", "block", lit(seed)),
        col("block"),
    ]
    scheduled = with_running_aggregates(
        block_epochs, ["source"], sort_keys, sums=["tokens"]
    ).filter("tokens_before <= quota")
    return scheduled.select(
        "source", "block", "epoch", col("tokens_before").alias("start")
    )


def _sample_rows(df: DataFrame, schedule: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("source", "block")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = df.withColumn(
        "offset", zeroifnull(F.sum("n_tokens").over(preceding_window))
    )
    scheduled = with_offsets.join(schedule, ["source", "block"])
    sampled = scheduled.filter(
        "epoch * size < quota AND start + offset + n_tokens / 2 <= quota"
    )
    return sampled.selectExpr(
        "row.*",
        "n_tokens",
        "source_weight",
        "epoch",
        "(start + offset) / quota AS position",
    )
