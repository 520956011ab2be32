"""Training data aggregated into patterns: distinct combinations of features and label, each with a row count.

The features are small integers, so the number of patterns levels off while the history keeps growing.
A single aggregation scans the history; the estimators' hundreds of passes read only the patterns, using the
counts as weights. No rows are dropped, and every weighted sum equals the row-level sum. The patterns are
expanded back into rows only for the random forest, whose bootstrap samples individual rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, isqrt, sqrt

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from turnout.functions.features import all_not_null
from turnout.functions.splits import TEST, TRAIN, split_name
from turnout.operators.bounded import MAX_RUNS, collect_at_most
from turnout.schema import FEATURES
from turnout.sources.tables import materialize

ClassWeights = tuple[float, float]
UNWEIGHTED: ClassWeights = (1.0, 1.0)

# Training uses one task per core, adjusted to keep the number of examples per task within these limits.
MIN_EXAMPLES_PER_TASK = 20_000
MAX_EXAMPLES_PER_TASK = 2_000_000
# A random forest stores a bootstrap count and node id per tree and row; a pass of 100 trees reads about 1.5 kB per row.
MAX_FOREST_ROWS_PER_TASK = 100_000
# Slices are hash-partitioned, so each task needs many of them for the load to be balanced.
_MAX_SLICE_ROWS = 1_000

# Tells the estimators that there are two classes, even if only one occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_UNUSABLE = "unusable"

# Summary statistics over pattern counts. The sums are integers, so a constant feature's standard deviation is exactly 0.
_SUMMARY_AGGREGATES = {
    "patterns": "count(*)",
    "rows": "sum(row_count)",
    "missed": "sum(row_count * label)",
    **{name: f"sum(cast(row_count AS decimal(18, 0)) * {name})" for name in FEATURES},
    **{
        f"{name}_squared": f"sum(cast(row_count AS decimal(18, 0)) * (bigint({name}) * {name}))"
        for name in FEATURES
    },
}


class NoUsableRowsError(ValueError):
    """Raised when the training set is empty, since tree models need at least one row."""


def is_usable() -> Column:
    """Return whether a history row has the non-null id and features needed for training or testing."""
    return all_not_null("appointment_id", *FEATURES)


def held_out(history: DataFrame) -> DataFrame:
    """Return the usable rows in the test split."""
    return history.filter(is_usable() & (split_name() == TEST))


def count_patterns(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return each pattern with its ``row_count``, additionally grouped by ``group_cols``."""
    return rows.groupBy(*group_cols, *FEATURES, "label").agg(
        F.count("*").alias("row_count")
    )


def count_training_patterns(history: DataFrame) -> DataFrame:
    return count_patterns(history.filter(is_usable() & (split_name() == TRAIN)))


def merge_pattern_counts(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy(*FEATURES, "label").agg(
        F.sum("row_count").alias("row_count")
    )


def compute_balanced_weights(label_counts: Sequence[int]) -> ClassWeights:
    """Return class weights that give both labels the same total weight: rows / (2 x rows with the label)."""
    attended, missed = (
        sum(label_counts) / (2 * count) if count else 0.0 for count in label_counts
    )
    return attended, missed


def build_assembler(columns: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


@dataclass(frozen=True)
class TrainingSet:
    """Training patterns, with the row count per label and the features' sample standard deviations."""

    patterns: DataFrame
    pattern_count: int
    label_rows: tuple[int, int]
    deviations: tuple[float, ...]

    @classmethod
    def of(cls, patterns: DataFrame) -> "TrainingSet":
        """Build a training set from all the given pattern counts."""
        return cls.from_sums(patterns, [patterns.agg(*_summary_aggregates()).first()])

    @classmethod
    def from_sums(cls, patterns: DataFrame, sums: Sequence[Row]) -> "TrainingSet":
        totals = {
            name: sum(int(part_sums[name] or 0) for part_sums in sums)
            for name in _SUMMARY_AGGREGATES
        }
        n = totals["rows"]
        stddevs = tuple(
            (
                sqrt(
                    (n * totals[f"{name}_squared"] - totals[name] ** 2) / (n * (n - 1))
                )
                if n > 1
                else 0.0
            )
            for name in FEATURES
        )
        return cls(
            patterns,
            totals["patterns"],
            (n - totals["missed"], totals["missed"]),
            stddevs,
        )

    @property
    def row_count(self) -> int:
        return sum(self.label_rows)

    @property
    def has_both_labels(self) -> bool:
        return all(self.label_rows)

    def require_rows(self) -> None:
        if not self.row_count:
            raise NoUsableRowsError("there are no usable rows to train on")

    def examples(self, class_weights: ClassWeights) -> DataFrame:
        """Return ``features``, ``label`` and ``weight`` for an estimator, with one example per pattern."""
        patterns = self._arranged(
            self.patterns, self.pattern_count, MAX_EXAMPLES_PER_TASK
        )
        return _to_weighted_examples(patterns, class_weights, col("row_count"))

    def row_examples(self, class_weights: ClassWeights) -> DataFrame:
        """Like ``examples``, but one per original row. Frequent patterns are first sliced across tasks to avoid skew."""
        slice_size = min(max(isqrt(self.row_count), 1), _MAX_SLICE_ROWS)
        offsets = explode(sequence(lit(0), col("row_count") - 1, lit(slice_size)))
        slices = self.patterns.withColumn("start", offsets)
        slices = self._arranged(
            slices, self.row_count, MAX_FOREST_ROWS_PER_TASK, "start"
        )
        exploded = slices.withColumn(
            "row_no",
            explode(expr(f"sequence(1, least({slice_size}, row_count - start))")),
        )
        return _to_weighted_examples(exploded, class_weights, lit(1))

    @staticmethod
    def _arranged(
        patterns: DataFrame, example_count: int, max_per_task: int, *extra_cols: str
    ) -> DataFrame:
        """Repartition and sort independently of the history's storage layout, so seeded training is reproducible."""
        cores = patterns.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(cores, ceil(example_count / MIN_EXAMPLES_PER_TASK)),
            example_count // max_per_task + 1,
        )
        key_cols = [*FEATURES, "label", "row_count", *extra_cols]
        return patterns.repartition(num_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        )


@dataclass(frozen=True)
class DividedTally:
    """Materialized pattern counts grouped by a ``part`` column, such as the split, fold or batch.

    A single scan of the rows is enough to build a training set for any subset of parts.
    """

    patterns: DataFrame
    sums: Mapping[str | int, Row]

    @classmethod
    def of(cls, rows: DataFrame, part: Column, *extra_cols: Column) -> "DividedTally":
        """Count patterns per ``part``, keeping ``extra_cols`` as additional grouping columns."""
        patterns = materialize(count_patterns(rows, part.alias("part"), *extra_cols))
        sums = collect_at_most(
            patterns.groupBy("part").agg(*_summary_aggregates()), MAX_RUNS, "parts"
        )
        return cls(patterns, {row.part: row for row in sums})

    def select(self, parts: Iterable[str | int]) -> TrainingSet:
        present = [part for part in parts if part in self.sums]
        return TrainingSet.from_sums(
            self.patterns.filter(col("part").isin(present)),
            [self.sums[p] for p in present],
        )


@dataclass(frozen=True)
class Split:
    """The train/test split of a history's usable rows, and the number of unusable rows."""

    training: TrainingSet
    test: TrainingSet
    unusable_rows: int

    @classmethod
    def of(cls, history: DataFrame) -> "Split":
        splits = DividedTally.of(
            history, when(is_usable(), split_name()).otherwise(_UNUSABLE)
        )
        return cls(
            splits.select([TRAIN]),
            splits.select([TEST]),
            splits.select([_UNUSABLE]).row_count,
        )

    @property
    def label_rows(self) -> tuple[int, int]:
        """The number of usable rows per label, across both splits."""
        attended, missed = (
            sum(counts)
            for counts in zip(self.training.label_rows, self.test.label_rows)
        )
        return attended, missed

    @property
    def class_weights(self) -> ClassWeights:
        return compute_balanced_weights(self.label_rows)


def _to_weighted_examples(
    patterns: DataFrame, class_weights: ClassWeights, rows: Column
) -> DataFrame:
    class_weight = when(col("label") == 1, class_weights[1]).otherwise(class_weights[0])
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    return (
        build_assembler()
        .transform(patterns)
        .select("features", label, (class_weight * rows).alias("weight"))
    )


def _summary_aggregates() -> list[Column]:
    return [
        expr(f"{aggregate} AS {name}")
        for name, aggregate in _SUMMARY_AGGREGATES.items()
    ]
