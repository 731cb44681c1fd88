"""Means, standard deviations and ratios computed from exact decimal sums.

Floating-point aggregates depend on the order in which partitions are merged, so a standard deviation of exactly 100
could fall on either side of a threshold from one run to the next. Exact sums are deterministic regardless of
partitioning, and partial aggregates can be stored and merged later.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    zeroifnull,
)

from tellerline.schemas import MONEY_TOTAL


class Moments(NamedTuple):
    """The count, sum and sum of squares of a decimal column."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, value: Column) -> "Moments":
        """Build aggregate expressions over the non-null values of a group."""
        return cls(F.count(value), F.sum(value), F.sum(value * value))

    @classmethod
    def of_subtotals(cls) -> "Moments":
        """Build aggregate expressions that merge the partial aggregates produced by `as_columns`."""
        return cls(*(F.sum(f"_{name}") for name in cls._fields))

    def as_columns(self) -> list[Column]:
        """Return the three moments, aliased to the column names that `of_subtotals` expects."""
        return [moment.alias(f"_{name}") for name, moment in self._asdict().items()]

    @property
    def mean(self) -> Column:
        """The mean as the nearest double, or null if there are no values."""
        return try_divide((self.total * 100).cast("double"), self.count * 100)

    @property
    def stddev(self) -> Column:
        """The sample standard deviation: null for fewer than two values, exactly 0 if all values are equal."""
        count, total, squares = (moment.cast("double") for moment in self)
        exact_numerator = try_subtract(
            try_multiply(self.squares, self.count), try_multiply(self.total, self.total)
        )
        overflow_fallback = greatest(squares * count - total * total, lit(0.0))
        return sqrt(
            try_divide(
                coalesce(exact_numerator.cast("double"), overflow_fallback),
                count * (count - 1),
            )
        )


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integers using decimal arithmetic and round half up. Return null on division by zero."""
    return F.round(
        try_divide(numerator.cast("decimal(22,0)"), denominator.cast("decimal(20,0)")),
        scale,
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimal places, or null if `total` is 0."""
    return rounded_ratio(part * 100, total).cast("decimal(5,2)")


def single_bit(place: Column) -> Column:
    """Return a long bitmask with only the bit at index `place` (0 to 63) set, or null if `place` is null."""
    return call_function("shiftleft", lit(1).cast("long"), place)
