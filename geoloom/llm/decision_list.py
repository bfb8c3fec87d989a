"""Decision lists learned by sequential covering, based on IREP* (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from geoloom.functions.expressions import literal
from geoloom.functions.sampling import DEFAULT_SEED

# Stop training after this many consecutive candidate rules are rejected following pruning.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of covered and correctly classified examples."""

    conditions: tuple[Condition, ...]
    covered: int
    correct: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that flag rows. Rows that match no rule are not flagged."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> str:
        """Build a Spark SQL expression giving the text of the first matching rule, or null."""
        cases = " ".join(
            f"WHEN {rule} THEN {literal(str(rule))}" for rule in self.rules
        )
        return f"CASE {cases} END" if cases else "string(NULL)"


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label_expr: str,
    *,
    max_conditions: int = 4,
    min_covered: int = 2,
    seed: int = DEFAULT_SEED,
) -> DecisionList:
    """Learn rules over ``features`` that predict the rows where ``label_expr`` is true.

    ``examples`` is collected to the driver, so it must be a bounded sample. Rows with a null or NaN
    are ignored. Each rule is grown on two thirds of the rows not covered by earlier rules, adding
    the threshold with the best FOIL gain, then pruned to the prefix that scores best on the
    held-out third. Empty or single-class input gives an empty list.
    """
    select_exprs = (
        f"double({expr}) AS value_{index}"
        for index, expr in enumerate([*features, label_expr])
    )
    collected = sorted(examples.selectExpr(*select_exprs).dropna().collect())
    matrix = np.array(collected, np.float64).reshape(-1, len(features) + 1)
    rows = np.rec.fromarrays(matrix.T[:-1], names=list(features))
    labels = matrix[:, -1] > 0

    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while labels.sum() >= min_covered and failures < _MAX_ATTEMPTS:
        is_holdout = _sample_pruning_set(labels, rng)
        unpruned = _grow_rule(rows[~is_holdout], labels[~is_holdout], max_conditions)
        conditions = _drop_redundant_conditions(
            _prune_rule(unpruned, rows[is_holdout], labels[is_holdout])
        )
        is_covered = _evaluate_conditions(conditions, rows)
        rule = Rule(conditions, int(is_covered.sum()), int(labels[is_covered].sum()))
        if (
            conditions
            and rule.correct >= min_covered
            and 2 * rule.correct > rule.covered
        ):
            rules.append(rule)
            rows = rows[~is_covered]
            labels = labels[~is_covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _evaluate_conditions(
    conditions: Sequence[Condition], rows: np.ndarray
) -> np.ndarray:
    is_covered = np.ones(len(rows), bool)
    for condition in conditions:
        is_covered &= (
            rows[condition.statistic] > condition.threshold
        ) == condition.above
    return is_covered


def _drop_redundant_conditions(
    conditions: tuple[Condition, ...],
) -> tuple[Condition, ...]:
    """Keep the last condition per statistic and direction, since it subsumes earlier ones."""
    return tuple({(cond.statistic, cond.above): cond for cond in conditions}.values())


def _sample_pruning_set(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a mask that holds out a third of the rows, stratified by label."""
    is_holdout = np.zeros(len(labels), bool)
    for class_mask in (labels, ~labels):
        is_holdout[rng.permutation(np.flatnonzero(class_mask))[1::3]] = True
    return is_holdout


def _grow_rule(
    rows: np.ndarray, labels: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    conditions = []
    while labels.any() and not labels.all() and len(conditions) < max_conditions:
        splits = [
            split
            for name in rows.dtype.names
            for split in _find_best_splits(name, rows, labels)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[0])[1])
        is_covered = _evaluate_conditions(conditions[-1:], rows)
        rows, labels = rows[is_covered], labels[is_covered]
    return tuple(conditions)


def _find_best_splits(
    feature: str, rows: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple, Condition]]:
    """Return the best positive-gain split in each direction, scored by gain and then gap width."""
    values, value_indices = np.unique(rows[feature], return_inverse=True)
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    sides = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(rows) - rows_below),
    }
    splits = []
    for above, (positives, covered) in sides.items():
        gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
        if gains.max(initial=0) > 1e-9:
            low, high = values[gains.argmax() :][:2].tolist()
            score = (round(gains.max(), 9), (high - low) / rows[feature].std())
            splits.append(
                (score, Condition(feature, above, _round_midpoint(low, high)))
            )
    return splits


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint of an interval to few significant digits to keep rules readable."""
    midpoint = low / 2 + high / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 8), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...], rows: np.ndarray, labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest best-scoring prefix, or an empty tuple if none exceeds 50% precision."""
    best_prefix, best_score = (), 0.0
    for length in range(1, len(conditions) + 1):
        covered_labels = labels[_evaluate_conditions(conditions[:length], rows)]
        score = (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )
        if score > best_score:
            best_prefix = conditions[:length]
            best_score = score
    return best_prefix
