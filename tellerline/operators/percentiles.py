"""Exact percentiles of decimal values, interpolated linearly between the two nearest ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    log1p,
    signum,
    size,
    when,
)

from tellerline.operators.skew import broadcast_if_small, skew_aware_join
from tellerline.sources.scratch import materialize_with_count

# Log-scale buckets grow by about 1/32 each, so the full range of a money column needs fewer than 2,000 buckets.
BUCKETS_PER_LOG_UNIT = 32


def percentile_of_sorted(values: Column, percent: int) -> Column:
    """Return the percentile of a sorted array, or null if it is empty. Use only for groups known to be small."""
    rank, weight = _percentile_rank_and_weight(size(values).cast("long"), percent)
    return _interpolate(
        get(values, rank.cast("int")), get(values, rank.cast("int") + 1), weight
    )


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percent: int,
    output_column: str,
    frequency_column: str | None = None,
) -> DataFrame:
    """Return `keys` and the exact percentile, as `output_column`, for each group that has a non-null value.

    Spark's `percentile` collects all of a group's distinct values in one task. This function instead uses a coarse
    histogram to locate the buckets containing the two target ranks, then sorts only the distinct values in those buckets.
    If given, `frequency_column` holds the number of times each row is counted.
    """
    value = col(column)
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.filter(value.isNotNull()).withColumn("_bucket", bucket)
    count = (F.sum(frequency_column) if frequency_column else F.count("*")).alias(
        "count"
    )

    group_window = Window.partitionBy(*keys)
    rank, weight = _percentile_rank_and_weight(
        F.sum("count").over(group_window), percent
    )
    histogram = bucketed_df.groupBy(*keys, "_bucket").agg(count)
    target_buckets = (
        histogram.withColumns(
            {
                "_before": _preceding_row_count(group_window, "_bucket"),
                "_rank": rank,
                "_weight": weight,
            }
        )
        .filter(_contains_rank(col("_rank")) | _contains_rank(col("_rank") + 1))
        .drop("count")
    )
    # At most two rows per group. With few groups, a broadcast join filters the values without a shuffle.
    target_buckets = broadcast_if_small(
        *materialize_with_count(target_buckets, "wanted-buckets")
    )

    candidates = (
        skew_aware_join(bucketed_df, target_buckets, [*keys, "_bucket"], "inner")
        .groupBy(*target_buckets.columns, column)
        .agg(count)
    )
    offset_in_bucket = _preceding_row_count(
        Window.partitionBy(*keys, "_bucket"), column
    )
    ranked_df = candidates.withColumn("_before", col("_before") + offset_in_bucket)
    lower, upper = (
        F.max(when(_contains_rank(col("_rank") + offset), value)) for offset in (0, 1)
    )
    return ranked_df.groupBy(*keys).agg(
        _interpolate(lower, upper, F.max("_weight")).alias(output_column)
    )


def _percentile_rank_and_weight(count: Column, percent: int) -> tuple[Column, Column]:
    """Return the zero-based lower rank and the upper rank's interpolation weight in hundredths."""
    scaled_rank = (count - 1) * percent
    return call_function("div", scaled_rank, lit(100)), (scaled_rank % 100).cast("int")


def _interpolate(lower: Column, upper: Column, weight: Column) -> Column:
    return ((lower * (100 - weight) + coalesce(upper, lower) * weight) / 100).cast(
        "double"
    )


def _preceding_row_count(window: WindowSpec, order: str) -> Column:
    return F.sum("count").over(window.orderBy(order)) - col("count")


def _contains_rank(rank: Column) -> Column:
    return (col("_before") <= rank) & (rank < col("_before") + col("count"))
