"""Decision lists of threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

import dataclasses
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MIN_PRECISION = 0.8
MIN_COVERED = 3

_PRUNING_SPLIT_MODULUS = 3


@dataclasses.dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns keyed by feature name."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclasses.dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features):
        """Evaluate the rule on NumPy arrays or Spark columns keyed by feature name."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    cases = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(rule.covers(features), str(rule))
    return cases


def _round_between(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        float(low),
    )


def _find_best_condition(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Search all thresholds for the condition with the highest FOIL information gain on the selected rows."""
    best, best_gain = None, 1e-9
    for name, column in features.items():
        values, inverse = np.unique(column[mask], return_inverse=True)
        counts = np.cumsum(np.bincount(inverse))
        positives = np.cumsum(np.bincount(inverse, is_target[mask]))
        for above in (True, False) if len(values) > 1 else ():
            n, tp = (
                (counts[-1] - counts[:-1], positives[-1] - positives[:-1])
                if above
                else (counts[:-1], positives[:-1])
            )
            gains = tp * np.log2(np.maximum(tp, 1) / n * counts[-1] / positives[-1])
            idx = gains.argmax()
            if gains[idx] > best_gain:
                best = Condition(
                    name, above, _round_between(values[idx], values[idx + 1])
                )
                best_gain = gains[idx]
    return best


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, mask: np.ndarray
) -> list[Rule]:
    """Greedily add conditions until only positives are covered or no gain remains. Return the rule after each step."""
    conditions = []
    while is_target[mask].any() and (
        condition := _find_best_condition(features, is_target, mask)
    ):
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return [Rule(tuple(conditions[: length + 1])) for length in range(len(conditions))]


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_covered: int = MIN_COVERED,
) -> list[Rule]:
    """Learn an ordered list of rules that identify the target rows. Input rows must be in random order.

    Each rule is grown on two thirds of the uncovered rows, then pruned to the prefix with the fewest errors on the
    remaining third; ties go to the shorter rule. Learning stops when a rule covers too few positives or its precision
    is too low.
    """

    def count_tp_fp(rule: Rule, mask: np.ndarray) -> tuple[int, int]:
        covered_labels = is_target[mask & rule.covers(features)]
        return np.count_nonzero(covered_labels), np.count_nonzero(~covered_labels)

    rules = []
    is_uncovered = np.ones(len(is_target), bool)
    while True:
        rank_in_class = np.where(
            is_target,
            np.cumsum(is_uncovered & is_target),
            np.cumsum(is_uncovered & ~is_target),
        )
        in_pruning_set = is_uncovered & (rank_in_class % _PRUNING_SPLIT_MODULUS == 0)
        best_rule, best_score = None, 0
        for rule in _grow_rule(features, is_target, is_uncovered & ~in_pruning_set):
            (tp, fp), score = count_tp_fp(rule, is_uncovered), operator.sub(
                *count_tp_fp(rule, in_pruning_set)
            )
            if score > best_score and tp >= max(min_covered, min_precision * (tp + fp)):
                best_rule, best_score = rule, score
        if not best_rule:
            return rules
        rules.append(best_rule)
        is_uncovered &= ~best_rule.covers(features)
