"""Helpers that build column expressions from threshold and label mappings.

A threshold map (the `ladder` argument) maps thresholds to results. Thresholds are evaluated in insertion order and
the first match is used. A null value matches no threshold, so it falls back to `otherwise`.
"""

from collections.abc import Iterable, Mapping
from dataclasses import field
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when

ThresholdMap = Mapping[float, Any]


def threshold_map_field(thresholds: ThresholdMap) -> ThresholdMap:
    """Return a dataclass field that defaults to a copy of `thresholds`."""
    return field(default_factory=lambda: dict(thresholds))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        otherwise
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: Any = None
) -> Column:
    """Return the label of the first true condition."""
    return case_when(
        ((condition, label) for label, condition in conditions.items()), otherwise
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions, in insertion order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def at_least(value: Column, ladder: ThresholdMap, otherwise: Any = None) -> Column:
    """Return the result for the first threshold where `value >= threshold`."""
    return case_when(
        ((value >= threshold, result) for threshold, result in ladder.items()),
        otherwise,
    )


def above(value: Column, ladder: ThresholdMap, otherwise: Any = None) -> Column:
    """Return the result for the first threshold where `value > threshold`."""
    return case_when(
        ((value > threshold, result) for threshold, result in ladder.items()), otherwise
    )


def at_most(value: Column, ladder: ThresholdMap, otherwise: Any = None) -> Column:
    """Return the result for the first threshold where `value <= threshold`."""
    return case_when(
        ((value <= threshold, result) for threshold, result in ladder.items()),
        otherwise,
    )


def bucket_by_upper_bound(
    value: Column, ladder: ThresholdMap, otherwise: Any = None
) -> Column:
    """Return the result for the first threshold where `value < threshold`."""
    return case_when(
        ((value < threshold, result) for threshold, result in ladder.items()), otherwise
    )


def map_values(
    value: Column, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up `value` in `mapping`, falling back to `otherwise`."""
    return case_when(
        ((value == key, label) for key, label in mapping.items()), otherwise
    )


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp `value` to the given range, preserving nulls."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(lambda left, right: left | right, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(lambda left, right: left & right, conditions)
