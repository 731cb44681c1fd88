"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tellerline.functions.rules import all_of


@dataclass(frozen=True)
class Threshold:
    """The test whether a statistic lies above a limit or, without `above`, does not."""

    statistic: str
    above: bool
    limit: float

    def holds[Values: (np.ndarray, Column)](
        self, statistics: Mapping[str, Values]
    ) -> Values:
        """The outcome, for arrays and for columns alike."""
        values = statistics[self.statistic]
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Threshold, ...]


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """The rules as one ordered CASE expression that gives the wording of the first to hold, or null."""
    decision = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        decision = decision.when(
            all_of(test.holds(statistics) for test in rule),
            " AND ".join(map(str, rule)),
        )
    return decision


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    positive: np.ndarray,
    min_support: float = 0.001,
) -> list[Rule]:
    """Rules that pick out the `positive` examples, which must come in random order.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and cut back to the shortest start
    that errs least on the other third. Learning ends with the first rule that is wrong more often than right on that
    third, or gains too little: its positives must exceed its negatives by two, and by the share `min_support` of all
    examples.
    """
    rules = []
    uncovered = np.ones(len(positive), bool)
    for_pruning = np.arange(len(positive)) % 3 == 2
    while rule := _grow_rule(statistics, positive, uncovered & ~for_pruning):
        covers = (
            np.logical_and.accumulate([test.holds(statistics) for test in rule])
            & uncovered
        )
        right, wrong = (
            (covers & for_pruning & side).sum(axis=1) for side in (positive, ~positive)
        )
        best = int(np.argmax(right - wrong))
        gain = (covers[best] & positive).sum() - (covers[best] & ~positive).sum()
        if wrong[best] > right[best] or gain < max(2, min_support * len(positive)):
            break
        # A later test of the same statistic in the same direction is stricter, and replaces the earlier one.
        rules.append(
            tuple(
                {
                    (test.statistic, test.above): test for test in rule[: best + 1]
                }.values()
            )
        )
        uncovered &= ~covers[best]
    return rules


def _grow_rule(
    statistics: Mapping[str, np.ndarray], positive: np.ndarray, covered: np.ndarray
) -> Rule:
    """Add the most informative test until no negative example is covered or no test helps."""
    rule = ()
    while (covered & positive).any() and (covered & ~positive).any():
        candidates = (
            _find_best_threshold(name, above, values[covered], positive[covered])
            for name, values in statistics.items()
            for above in (True, False)
        )
        (gain, _), test = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule, covered = (*rule, test), covered & test.holds(statistics)
    return rule


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, positive: np.ndarray
) -> tuple[tuple[float, float], Threshold | None]:
    """The greatest information gain with, to settle ties, the clearance around its limit; and that test."""
    order = np.argsort(-values if above else values)
    values = values[order]
    found = np.cumsum(positive[order])
    cuts = np.flatnonzero((values[1:] != values[:-1]) & (found[:-1] > 0))
    if not len(cuts):
        return (0.0, 0.0), None
    gains = found[cuts] * (
        np.log2(found[cuts] / (cuts + 1)) - np.log2(found[-1] / len(values))
    )
    inside, outside = values[cuts[gains.argmax()] + np.arange(2)]
    return (gains.max(), abs(inside - outside) / values.std()), Threshold(
        name, above, float(inside + outside) / 2
    )
