"""Learn interpretable quality rules from labelled documents.

The rules form a decision list, found by sequential covering with reduced-error pruning (Cohen,
"Fast Effective Rule Induction", 1995). Spark applies the list as one ``CASE WHEN`` expression.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.statistics import COUNTS, FEATURES, labelled_features, text_statistics
from daybook.llm.texts import with_struct_fields

# Every third example is held out while growing a rule and then used to prune it.
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "always"

    def covers(self, features: np.ndarray) -> np.ndarray:
        masks = (
            c.holds(features[:, FEATURES.index(c.feature)]) for c in self.conditions
        )
        return reduce(operator.and_, masks, np.ones(len(features), bool))

    def as_column(self) -> Column:
        predicates = (c.holds(F.col(c.feature)) for c in self.conditions)
        return reduce(operator.and_, predicates, F.lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A document that matches none of them is kept."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {rule}" for rule in self.rules), "otherwise keep"]
        )

    def first_match(self) -> Column:
        """Return the description of the first rule matching a row's feature columns, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.as_column(), str(rule))
        return case_expr


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules from at most ``max_examples`` documents; see ``labelled_features``.

    Returns an empty decision list if no examples are labelled bad.
    """
    features, is_good = labelled_features(docs, labels, max_examples)
    return fit_decision_list(features, ~is_good, min_precision)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add each text's statistics, ``base_failed``, ``rule`` and ``kept``. Requires no shuffle.

    ``base_failed`` flags texts that are too short or repetitive regardless of the learned rules,
    including all null and empty texts. ``rule`` is the first learned rule that rejects the text.
    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    Existing columns with the added names are overwritten; all others pass through.
    """
    with_stats = with_struct_fields(
        docs, text_statistics(F.col("text")), COUNTS + FEATURES
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    evaluated = with_stats.withColumns(
        {"base_failed": base_failed, "rule": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def fit_decision_list(
    features: np.ndarray, is_bad: np.ndarray, min_precision: float = 0.7
) -> DecisionList:
    """Greedily add rules that cover the remaining bad examples, stopping when precision is too low."""
    rules = []
    while is_bad.any():
        holdout = np.zeros(len(is_bad), bool)
        for class_indices in (np.flatnonzero(is_bad), np.flatnonzero(~is_bad)):
            holdout[class_indices[_PRUNING_STRIDE - 1 :: _PRUNING_STRIDE]] = True
        rule = _prune_rule(
            _grow_rule(features[~holdout], is_bad[~holdout]),
            features[holdout],
            is_bad[holdout],
        )
        is_covered = rule.covers(features)
        holdout_labels = is_bad[is_covered & holdout]
        # Laplace smoothing prevents a single example from producing a rule.
        precision = (is_bad[is_covered].sum() + 1) / (is_covered.sum() + 2)
        if precision < min_precision or 2 * holdout_labels.sum() <= len(holdout_labels):
            break
        rules.append(rule)
        features = features[~is_covered]
        is_bad = is_bad[~is_covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Add the highest-gain condition until no good example is covered or there is no further gain."""
    conditions = []
    while not is_bad.all():
        splits = [
            _best_split(name, features[:, column], is_bad)
            for column, name in enumerate(FEATURES)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 1e-9:
            break
        conditions.append(condition)
        is_covered = Rule((condition,)).covers(features)
        features, is_bad = features[is_covered], is_bad[is_covered]
    return Rule(tuple(conditions))


def _best_split(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Return a feature's highest FOIL gain and its condition, splitting midway between two values."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_below = np.cumsum(np.bincount(value_indices))[:-1]
    n_bad_below = np.cumsum(np.bincount(value_indices, weights=is_bad))[:-1]
    n_covered = np.stack([n_below, len(is_bad) - n_below])
    true_positives = np.stack([n_bad_below, is_bad.sum() - n_bad_below])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_bad.mean()
    )
    side, split_index = np.unravel_index(gains.argmax(), gains.shape)
    midpoint = (unique_values[split_index] + unique_values[split_index + 1]) / 2
    threshold = (
        midpoint
        if midpoint < unique_values[split_index + 1]
        else unique_values[split_index]
    )
    return float(gains[side, split_index]), Condition(
        feature, bool(side), float(threshold)
    )


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Drop trailing conditions that don't improve the rule's score on held-out examples."""

    def score_rule(candidate: Rule) -> int:
        covered_labels = is_bad[candidate.covers(features)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    prefixes = [Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions))]
    return max(prefixes, key=score_rule, default=rule)
