"""Decision lists of threshold rules, learned by sequential covering as in IREP and RIPPER.

Each rule is grown on two thirds of the uncovered rows by greedily adding the condition with the highest FOIL gain,
then pruned on the remaining third. The rows it covers are removed before the next rule is learned.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, gt, le

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MAX_RULES = 20
MAX_CONDITIONS = 4
MIN_RULE_SUPPORT = 2

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return (gt if self.above else le)(values, self.value)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"


@dataclass(frozen=True)
class Rule:
    tests: tuple[Threshold, ...]

    def covers(self, features: Features) -> np.ndarray:
        return reduce(
            and_,
            (condition.holds(features[condition.feature]) for condition in self.tests),
        )

    def condition(self) -> Column:
        return reduce(
            and_, (condition.holds(col(condition.feature)) for condition in self.tests)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each predict the positive class. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a single CASE expression that returns the first matching rule as a string, or null."""
        empty_case = when(lit(False), lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.condition(), str(rule)),
            self.rules,
            empty_case,
        )


def learn_decision_list(features: Features, target: np.ndarray) -> DecisionList:
    """Learn rules that predict where ``target`` is true. Input rows should be in random order.

    Training stops when a new rule's precision is 50% or lower. Single-class input produces no rules.
    """
    uncovered = np.ones(len(target), bool)
    rules = []
    while len(rules) < MAX_RULES:
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (target, ~target):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        conditions = _grow_rule(features, target, uncovered & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, target, prune_mask)
        covered = uncovered & rule.covers(features)
        true_positives = (covered & target).sum()
        false_positives = (covered & ~target).sum()
        if true_positives < MIN_RULE_SUPPORT or true_positives <= false_positives:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Features, target: np.ndarray, mask: np.ndarray
) -> list[Threshold]:
    conditions = []
    while (
        len(conditions) < MAX_CONDITIONS
        and target[mask].any()
        and not target[mask].all()
    ):
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_thresholds(name, values[mask], target[mask])
        ]
        (gain, _), condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features[condition.feature])
    return conditions


def _find_best_thresholds(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return the feature's best threshold in each direction, scored by FOIL gain and then by normalized margin."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    counts_below, positives_below = (
        np.bincount(value_indices, weights).cumsum()[:-1] for weights in (None, target)
    )
    sides = {
        False: (counts_below, positives_below),
        True: (len(target) - counts_below, target.sum() - positives_below),
    }
    splits = []
    for above, (counts, positives) in sides.items():
        gains = positives * np.log2(np.maximum(positives, 1) / counts / target.mean())
        best = gains.argmax()
        low, high = unique_values[best : best + 2]
        score = (
            float(gains[best]),
            float((high - low) / (unique_values[-1] - unique_values[0])),
        )
        splits.append((score, Threshold(feature, above, float(low + high) / 2)))
    return splits


def _prune_rule(
    conditions: list[Threshold],
    features: Features,
    target: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the pruning set."""

    def score_rule(rule: Rule) -> int:
        covered = mask & rule.covers(features)
        return (covered & target).sum() - (covered & ~target).sum()

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
