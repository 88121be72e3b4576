"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

The algorithm follows IREP and RIPPER (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]

# A rule can fail because of a bad random split, so stop only after this many consecutive failures.
ATTEMPTS = 3
BEAM_WIDTH = 5


class Condition(NamedTuple):
    """The predicate `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, statistics: Statistics | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays (for training) or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(
        self, statistics: Statistics | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Return whether each row satisfies all conditions."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(statistics), str(rule))
    return case


def learn_rules(
    statistics: Statistics,
    targets: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that match the rows flagged in `targets`, and return them in evaluation order.

    Candidates are grown from the top few conditions on two thirds of the uncovered rows, then
    pruned on the other third, where their precision must exceed 50%. A rule's support is its true
    positives minus its weighted false positives, divided by its number of conditions. The weight
    makes support zero at `min_precision`. The best candidate is accepted if it reaches
    `min_support`. This favours a simple, direct rule over a proxy that needs extra conditions.
    """
    rng = np.random.default_rng(0)
    remaining = np.ones(len(targets), bool)

    def compute_support(rule: Rule, prune_mask: np.ndarray) -> float:
        covered = rule.holds(statistics) & remaining
        is_validated = (
            2 * targets[covered & prune_mask].sum() > (covered & prune_mask).sum()
        )
        penalty = (~targets[covered]).sum() * min_precision / (1 - min_precision)
        return is_validated * (targets[covered].sum() - penalty) / len(rule.conditions)

    rules, failures = [], 0
    while failures < ATTEMPTS and (targets & remaining).sum() >= min_support:
        prune_mask = np.zeros_like(remaining)
        for class_mask in (targets, ~targets):
            prune_mask[
                rng.permutation(np.flatnonzero(class_mask & remaining))[1::3]
            ] = True
        grow_mask = remaining & ~prune_mask
        seeds = _best_conditions(statistics, targets, grow_mask)[:BEAM_WIDTH]
        grown = (_grow_rule(seed, statistics, targets, grow_mask) for seed in seeds)
        pruned = (
            _prune_rule(conditions, statistics, targets, prune_mask)
            for conditions in grown
        )
        best_rule = max(
            pruned, key=partial(compute_support, prune_mask=prune_mask), default=None
        )
        if best_rule and compute_support(best_rule, prune_mask) >= min_support:
            rules.append(best_rule)
            remaining &= ~best_rule.holds(statistics)
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(
    seed: Condition, statistics: Statistics, targets: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until only positive rows are covered or no condition has any gain."""
    conditions, candidates = [], [seed]
    while candidates:
        conditions.append(candidates[0])
        mask = mask & candidates[0].holds(statistics)
        candidates = _best_conditions(statistics, targets, mask)
    return conditions


def _best_conditions(
    statistics: Statistics, targets: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Return the best condition per statistic and direction on `mask`, by descending FOIL gain."""
    candidates = (
        _best_condition(name, values[mask], targets[mask], above)
        for name, values in statistics.items()
        for above in (True, False)
    )
    return [
        condition for gain, _, condition in sorted(candidates, reverse=True) if gain > 0
    ]


def _best_condition(
    name: str, values: np.ndarray, targets: np.ndarray, above: bool
) -> tuple[float, float, Condition]:
    """Return (gain, relative gap width, condition) for the best threshold.

    Every gap between adjacent distinct values is tried. The width breaks ties between statistics.
    """
    order = np.argsort(-values if above else values)
    values = values[order]
    positives = np.cumsum(targets[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, Condition(name, above, 0.0)
    gains = positives[splits] * np.log2(
        positives[splits] / (splits + 1) / targets.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(name, above, _simplest_threshold_between(low, high)),
    )


def _simplest_threshold_between(low: float, high: float) -> float:
    """Return the number with the fewest digits in the middle half of a gap, for readable rules."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        x for x in rounded if abs(x - midpoint) <= (high - low) / 4 and x < high
    )
    return next(candidates, low)


def _prune_rule(
    conditions: Sequence[Condition],
    statistics: Statistics,
    targets: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Prune a rule to the shortest prefix of `conditions` with the highest precision on `mask`."""

    def precision(rule: Rule) -> float:
        covered = targets[rule.holds(statistics) & mask]
        return (covered.sum() + 1) / (len(covered) + 2)

    best = max(
        (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))),
        key=precision,
    )
    # Deduplicate by statistic and direction, keeping the last bound because it is the tightest.
    return Rule(
        tuple({(cond.statistic, cond.above): cond for cond in best.conditions}.values())
    )
