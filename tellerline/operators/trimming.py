"""Spending baselines that are robust to fraudulent outliers, computed by iterative sigma clipping.

Each customer's retained amounts always form a contiguous range. Its bounds are computed in cents with exact integer
arithmetic, so an amount exactly on a bound is retained regardless of how the data is partitioned.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from datetime import datetime
from fractions import Fraction
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    udf,
)

from tellerline.functions.statistics import Moments
from tellerline.operators.baselines import MIN_TRANSACTIONS, get_baseline_transactions
from tellerline.operators.reshaping import drop_null_rows, union_by_name
from tellerline.operators.skew import (
    broadcast_if_small,
    apply_with_skew_split,
    skew_aware_join,
)
from tellerline.sources.scratch import materialize, materialize_with_count

# Maximum number of distinct amounts per customer to clip within a single task.
MAX_AMOUNTS_IN_TASK = 250_000
# Cents are split into high and low limbs in this base before squaring, so sums of squares cannot overflow a decimal.
_LIMB_BASE = 10**8

# Maps a count, a sum and a sum of squares to the inclusive lower and upper clipping bounds.
ClipBoundsFn = Callable[[int, int, int], tuple[int, int]]


def trimmed_baselines(
    transactions_df: DataFrame,
    as_of: datetime,
    num_stddevs: float = 3.0,
    busy_above: int = MAX_AMOUNTS_IN_TASK,
) -> DataFrame:
    """Compute sigma-clipped amount statistics over the last 90 days for customers with enough transactions.

    Each iteration removes all amounts more than `num_stddevs` sample standard deviations from the mean of the remaining
    amounts. Clipping stops when an iteration removes nothing; `rounds` counts the iterations before that one.
    """
    if num_stddevs < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every amount"
        )
    amounts_df = drop_null_rows(
        get_baseline_transactions(transactions_df, as_of), "amount"
    )
    histogram_df = materialize(
        amounts_df.groupBy("customer_id", "amount").count(), "amount-histogram"
    )
    untrimmed_df = (
        histogram_df.groupBy("customer_id")
        .agg(*_baseline_aggregates())
        .filter(col("kept_count") >= MIN_TRANSACTIONS)
    )
    untrimmed_df = materialize(
        untrimmed_df.withColumns({"all_count": col("kept_count"), "rounds": lit(0)}),
        "untrimmed",
    )

    # Floating-point fast path: skip customers whose min and max are well within bounds and whose sums fit a decimal.
    mean = col("avg_amount")
    min_amount = col("min_amount")
    max_amount = col("max_amount")
    well_within_bounds = greatest(
        max_amount - mean, mean - min_amount
    ) + 0.01 < 0.999 * num_stddevs * col("stddev_amount")
    can_skip_clipping = well_within_bounds & (
        greatest(max_amount, -min_amount) * col("all_count") < 1e16
    )
    candidates_df = untrimmed_df.filter(~can_skip_clipping).select(
        "customer_id", "all_count"
    )
    bins_df = skew_aware_join(histogram_df, candidates_df, ["customer_id"], "inner")
    bins_df = materialize(
        bins_df.withColumn("cents", (col("amount") * 100).cast("long")),
        "doubtful-amounts",
    )

    def clip(df: DataFrame, is_hot: bool) -> DataFrame:
        return (_clip_across_tasks if is_hot else _clip_within_tasks)(
            df, _make_exact_bounds_fn(num_stddevs)
        )

    bounds_df = apply_with_skew_split(
        bins_df.select("customer_id", "cents", "count"), "customer_id", clip, busy_above
    )
    inliers_df = skew_aware_join(bins_df, bounds_df, ["customer_id"], "inner").filter(
        "cents BETWEEN lowest AND highest"
    )
    trimmed_df = inliers_df.groupBy("customer_id", "all_count", "rounds").agg(
        *_baseline_aggregates()
    )
    return union_by_name(untrimmed_df.filter(can_skip_clipping), trimmed_df).select(
        "customer_id",
        "rounds",
        "kept_count",
        (col("all_count") - col("kept_count")).alias("removed_count"),
        "avg_amount",
        "stddev_amount",
        "min_amount",
        "max_amount",
    )


def _baseline_aggregates() -> list[Column]:
    amount, count = col("amount"), col("count")
    moments = Moments(
        F.sum(count), F.sum(amount * count), F.sum(amount * amount * count)
    )
    return [
        moments.count.alias("kept_count"),
        moments.mean.alias("avg_amount"),
        moments.stddev.alias("stddev_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    ]


def _make_exact_bounds_fn(num_stddevs: float) -> ClipBoundsFn:
    num_stddevs_sq = Fraction(str(num_stddevs)) ** 2

    def compute_bounds(count: int, total: int, sum_sq: int) -> tuple[int, int]:
        # Retain x if (count * x - total)^2 * (count - 1) <= num_stddevs^2 * count * (count * sum_sq - total^2).
        scaled_margin = isqrt(
            num_stddevs_sq
            * count
            * (count * sum_sq - total * total)
            // max(count - 1, 1)
        )
        return -((scaled_margin - total) // count), (total + scaled_margin) // count

    return compute_bounds


def _clip_within_tasks(bars: DataFrame, limits: ClipBoundsFn) -> DataFrame:
    """Run all clipping iterations in one UDF call per customer, using prefix sums over the sorted histogram."""

    @udf("rounds int, lowest long, highest long", useArrow=True)
    def clip_histogram(cents: list[int], counts: list[int]) -> tuple[int, int, int]:
        cents, counts = list(map(int, cents)), list(map(int, counts))
        prefix_sums = [
            [
                0,
                *accumulate(
                    count * value**power for value, count in zip(cents, counts)
                ),
            ]
            for power in range(3)
        ]
        rounds, start, end = 0, 0, len(cents)
        while True:
            lower_bound, upper_bound = limits(
                *(prefix_sum[end] - prefix_sum[start] for prefix_sum in prefix_sums)
            )
            if lower_bound <= cents[start] and cents[end - 1] <= upper_bound:
                return rounds, cents[start], cents[end - 1]
            start, end = bisect_left(cents, lower_bound, start, end), bisect_right(
                cents, upper_bound, start, end
            )
            rounds += 1

    histograms_df = bars.groupBy("customer_id").agg(
        sort_array(collect_list(struct("cents", "count"))).alias("bars")
    )
    return histograms_df.withColumn(
        "kept", clip_histogram("bars.cents", "bars.count")
    ).select("customer_id", "kept.*")


def _clip_across_tasks(bars: DataFrame, limits: ClipBoundsFn) -> DataFrame:
    """Run one distributed aggregation per clipping iteration, keeping a single row of state per customer."""

    @udf("lowest long, highest long", useArrow=True)
    def compute_next_bounds(
        count: int, total: int, high_sq_sum: int, cross_sum: int, low_sq_sum: int
    ) -> tuple[int, int]:
        return limits(
            int(count),
            int(total),
            int(high_sq_sum) * _LIMB_BASE**2
            + 2 * int(cross_sum) * _LIMB_BASE
            + int(low_sq_sum),
        )

    high_limb = expr(f"cents DIV {_LIMB_BASE}")
    low_limb = col("cents") % _LIMB_BASE
    terms = (
        lit(1),
        col("cents"),
        high_limb * high_limb,
        high_limb * low_limb,
        low_limb * low_limb,
    )
    sums = [F.sum(term.cast("decimal(18,0)") * col("count")) for term in terms]
    min_max_aggs = [F.min("cents").alias("lowest"), F.max("cents").alias("highest")]

    converged_dfs, remaining_df = [], bars
    while True:
        state_df = remaining_df.groupBy("customer_id").agg(
            *min_max_aggs, compute_next_bounds(*sums).alias("next")
        )
        state_df = state_df.withColumn(
            "shrinking", expr("lowest < next.lowest OR next.highest < highest")
        )
        state_df, unconverged_count = materialize_with_count(
            state_df, "clipping", flag="shrinking"
        )
        newly_converged_df = state_df.filter(~col("shrinking"))
        converged_dfs.append(
            newly_converged_df.select(
                "customer_id",
                lit(len(converged_dfs)).alias("rounds"),
                "lowest",
                "highest",
            )
        )
        if not unconverged_count:
            return union_by_name(*converged_dfs)
        remaining_df = (
            skew_aware_join(
                bars,
                broadcast_if_small(state_df.filter("shrinking"), unconverged_count),
                ["customer_id"],
                "inner",
            )
            .filter(
                "cents BETWEEN greatest(lowest, next.lowest) AND least(highest, next.highest)"
            )
            .select(*bars.columns)
        )
