"""Ordered threshold rules, learned by sequential covering and evaluated as one Spark ``CASE``.

Each rule is grown on two thirds of the rows that no earlier rule covers, by adding the condition
with the highest FOIL gain, and pruned on the other third (Cohen 1995, "Fast Effective Rule
Induction"). Learning stops when no further rule meets the precision threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from reachcast.functions.validity import all_of

Statistics = Mapping[str, np.ndarray]

_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A predicate on one feature: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that predicts ``verdict`` unless an earlier rule matches."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, with a default prediction for rows that match none."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self) -> Column:
        """Return the predicted label for each row."""
        return self._first([rule.verdict for rule in self.rules], lit(self.default))

    def reason(self) -> Column:
        """Return the first matching rule for each row as a string, or null if none matches."""
        return self._first([str(rule) for rule in self.rules], lit(None).cast("string"))

    def _first(self, outcomes: Sequence[bool | str], otherwise: Column) -> Column:
        case = when(lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes, strict=True):
            case = case.when(
                all_of(c.holds(col(c.statistic)) for c in rule.conditions), outcome
            )
        return case.otherwise(otherwise)


def learn_decision_list(
    features: Statistics, labels: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Learn rules for the minority class; the majority class (true on a tie) is the default.

    The rows must be in random order. A rule must cover ``min_support`` rows of its class, and reach
    ``min_precision`` both on all rows that it covers and on those held out for pruning.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    fold = np.empty(len(labels), np.int64)
    fold[np.argsort(is_target, kind="stable")] = np.arange(len(labels)) % _PRUNING_FOLDS

    rules = []
    uncovered = np.ones(len(labels), bool)
    failures = 0
    while failures < _PRUNING_FOLDS:
        holdout = uncovered & (fold == failures)
        unpruned = _grow_rule(features, is_target, uncovered & ~holdout)
        conditions = _prune_rule(unpruned, features, is_target, holdout)
        covered = _covered_rows(conditions, features, uncovered)
        meets_precision = all(
            is_target[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        if (
            conditions
            and meets_precision
            and is_target[covered].sum() >= max(min_support, 1)
        ):
            rules.append(Rule(conditions, not default))
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules), default)


def _covered_rows(
    conditions: Sequence[Condition], features: Statistics, mask: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        mask = mask & condition.holds(features[condition.statistic])
    return mask


def _grow_rule(
    features: Statistics, is_target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    conditions = []
    while 0 < is_target[mask].sum() < mask.sum():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], is_target[mask])
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[:2])[2])
        mask = _covered_rows(conditions[-1:], features, mask)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, margin, condition)`` for the best positive-gain split in each direction.

    The margin is used to break ties.
    """
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    rows_below = np.cumsum(np.bincount(level_idx))[:-1]
    positives_below = np.cumsum(np.bincount(level_idx, is_target))[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (is_target.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for is_above, (n_positives, n_rows) in counts_by_side.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / is_target.mean()
        )
        best_idx = int(gains.argmax())
        if gains[best_idx] > 1e-9:
            low, high = levels[best_idx : best_idx + 2].tolist()
            midpoint = (low + high) / 2
            condition = Condition(name, is_above, midpoint if midpoint < high else low)
            splits.append((gains[best_idx], (high - low) / values.std(), condition))
    return splits


def _prune_rule(
    conditions: list[Condition],
    features: Statistics,
    is_target: np.ndarray,
    holdout: np.ndarray,
) -> tuple[Condition, ...]:
    """Drop trailing conditions, keeping the shortest prefix with the best holdout score."""

    def score_prefix(length: int) -> int:
        covered = _covered_rows(conditions[:length], features, holdout)
        return 2 * is_target[covered].sum() - covered.sum()

    return tuple(
        conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
    )
