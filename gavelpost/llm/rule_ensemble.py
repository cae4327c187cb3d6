"""RuleFit: sparse logistic regression over rules from trees (Friedman and Popescu, 2008)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

from gavelpost.llm.logistic import fit_lasso, probability, sigmoid

_LEARNING_RATE = 0.5
_MIN_SAMPLES_LEAF = 3
_MIN_RULE_WEIGHT = 1e-6


class Condition(NamedTuple):
    """A split condition: ``statistic > threshold`` if ``above``, otherwise ``<= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of arrays keyed by statistic."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @property
    def statistics(self) -> list[str]:
        """The sorted names of the statistics that the rules use."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def compile(self, statistics: Column) -> tuple[Column, Column]:
        """Build the probability and matched-rule description columns from a statistics struct."""
        margin, reasons = lit(self.intercept), []
        for rule, weight in self.weights.items():
            matches = _evaluate_rule(rule, statistics)
            margin += when(matches, weight).otherwise(0.0)
            reasons.append(
                when(matches, f"{weight:+.2f} if {' and '.join(map(str, rule))}")
            )
        return probability(margin), array_compact(array(*reasons).cast("array<string>"))


def fit_rule_ensemble(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit boosted trees, extract each node's path as a rule, and select rules with the lasso.

    Each tree uses a random subsample of the rows and statistics to diversify the rules. Rules that
    split the examples identically are deduplicated before the lasso, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    margin = np.full(len(labels), np.log(base_rate / (1 - base_rate)))
    paths: list[Rule] = []
    for _ in range(num_trees):
        predicted = sigmoid(margin)
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        names = rng.permutation(sorted(statistics))[
            : (len(statistics) + 1) // 2
        ].tolist()
        for path, is_leaf in _grow_tree(
            statistics, names, labels - predicted, rows, max_depth, ()
        ):
            paths.append(path)
            if is_leaf:
                mask = _evaluate_rule(path, statistics)
                hessian = (predicted * (1 - predicted))[mask].sum() + 1
                step = np.clip((labels - predicted)[mask].sum() / hessian, -2, 2)
                margin[mask] += _LEARNING_RATE * step

    rules: dict[bytes, Rule] = {}
    for path in sorted(paths, key=len):
        mask = _evaluate_rule(path, statistics)
        rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), path)
    design = np.array([_evaluate_rule(rule, statistics) for rule in rules.values()])
    intercept, weights = fit_lasso(
        design.reshape(len(rules), len(labels)).T, labels, penalty
    )
    ranked = sorted(
        zip(rules.values(), weights.tolist()), key=lambda pair: -abs(pair[1])
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in ranked if abs(w) > _MIN_RULE_WEIGHT}
    )


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _grow_tree(
    statistics: dict[str, np.ndarray],
    names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
    max_depth: int,
    path: Rule,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a least-squares regression tree, yielding ``(path, is_leaf)`` for each non-root node."""
    gain = 0.0
    if len(path) < max_depth and len(rows) >= 2 * _MIN_SAMPLES_LEAF:
        splits = (
            (*_find_best_split(statistics[name][rows], residuals[rows]), name)
            for name in names
        )
        gain, threshold, name = max(splits)
    is_leaf = gain < 1e-9
    if path:
        yield path, is_leaf
    for above in () if is_leaf else (True, False):
        condition = Condition(name, above, threshold)
        child_rows = rows[condition.holds(statistics)[rows]]
        yield from _grow_tree(
            statistics, names, residuals, child_rows, max_depth, (*path, condition)
        )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest squared-error reduction and its threshold, midway between two values."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    gains = np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2 * (
        1 / n_left + 1 / n_right
    )
    gains[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < _MIN_SAMPLES_LEAF)
    ] = 0
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2
