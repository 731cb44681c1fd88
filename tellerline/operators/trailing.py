"""Per-row sums and distinct counts over a trailing time window.

A row's window covers the rows with the same key from `span` before its timestamp up to that timestamp, including both
bounds and all ties. A sliding window frame would re-aggregate the whole window for each row, which is quadratic
for a hot key. Both implementations here instead use running totals of the values entering and leaving the window.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    stack,
    when,
    zeroifnull,
)

from tellerline.functions.clock import MICROSECOND, epoch_micros
from tellerline.operators.reshaping import union_by_name
from tellerline.operators.skew import salted_join

# Time slices vary in size, so use several per shuffle partition to balance the load across tasks.
SLICES_PER_PARTITION = 4


class TrailingMeasure(NamedTuple):
    """Specification of an output column `name` that aggregates `value` over a trailing window of length `span`."""

    name: str
    value: Column
    span: timedelta

    @property
    def lifetime(self) -> int:
        """Microseconds from a row's timestamp to the first instant at which it falls outside the window."""
        return self.span // MICROSECOND + 1


def with_trailing_measures(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Sequence[TrailingMeasure],
    distinct_counts: Sequence[TrailingMeasure] = (),
    busy: bool = False,
) -> DataFrame:
    """Add the trailing measures. Null values are ignored, an empty window gives 0, and `time_col` must not be null.

    Regular keys need one shuffle. Set `busy` for hot keys: rows are pre-aggregated per timestamp and bucketed into time
    slices; each slice computes its own running totals and adds the totals carried over from preceding slices.
    """
    timestamped_df = rows.withColumn("_at", epoch_micros(col(time_col)))
    result_df = (_aggregate_with_time_slices if busy else _aggregate_with_window)(
        timestamped_df, keys, sums, distinct_counts
    )
    return result_df.select(
        *rows.columns, *(measure.name for measure in (*sums, *distinct_counts))
    )


def _aggregate_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[TrailingMeasure],
    distinct_counts: Sequence[TrailingMeasure],
) -> DataFrame:
    event_time = col("_at")
    key_window = Window.partitionBy(*keys).orderBy(event_time)

    def trailing_sum(
        entry_value: Column, exit_value: Column, measure: TrailingMeasure
    ) -> Column:
        running_total = F.sum(entry_value).over(
            key_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_total = F.sum(exit_value).over(
            key_window.rangeBetween(Window.unboundedPreceding, -measure.lifetime)
        )
        return zeroifnull(running_total) - zeroifnull(expired_total)

    totals = {
        measure.name: trailing_sum(measure.value, measure.value, measure)
        for measure in sums
    }
    for measure in distinct_counts:
        # Sessionize each value with `span` as the gap: it enters with a session's first row and expires with its last.
        value_window = Window.partitionBy(*keys, measure.value).orderBy(event_time)
        gaps = {
            f"_enters_{measure.name}": event_time - lag(event_time).over(value_window),
            f"_leaves_{measure.name}": lead(event_time).over(value_window) - event_time,
        }
        non_null_flag = measure.value.isNotNull().cast("int")
        rows = rows.repartition(*keys).withColumns(
            {
                name: when(gap < measure.lifetime, 0).otherwise(non_null_flag)
                for name, gap in gaps.items()
            }
        )
        totals[measure.name] = trailing_sum(*map(col, gaps), measure)
    return rows.withColumns(totals)


def _aggregate_with_time_slices(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[TrailingMeasure],
    distinct_counts: Sequence[TrailingMeasure],
) -> DataFrame:
    measure_names = [measure.name for measure in (*sums, *distinct_counts)]
    deltas_df = union_by_name(
        _compute_sum_deltas(rows, keys, sums),
        *(_compute_distinct_deltas(rows, keys, measure) for measure in distinct_counts),
    )
    deltas_df = _build_time_bucketizer(
        rows, _delta_offsets([*sums, *distinct_counts])
    ).transform(deltas_df)

    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices_df = deltas_df.groupBy(*keys, "_slice").agg(
        F.sum("_rows").alias("_slice_rows"),
        *(
            F.sum(F.sum(name)).over(preceding_slices_window).alias(f"_carried_{name}")
            for name in measure_names
        ),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    totals_df = (
        deltas_df.withColumns(
            {name: F.sum(name).over(slice_window) for name in measure_names}
        )
        .filter(col("_rows") > 0)
        .join(slices_df.filter(col("_slice_rows") > 0), [*keys, "_slice"])
        .withColumns(
            {
                name: zeroifnull(name) + zeroifnull(f"_carried_{name}")
                for name in measure_names
            }
        )
    )
    return salted_join(
        rows,
        totals_df.select(*keys, "_at", "_rows", *measure_names),
        [*keys, "_at"],
        size="_rows",
    )


def _build_time_bucketizer(rows: DataFrame, offsets: Sequence[int]) -> Bucketizer:
    """Build a bucketizer that splits on randomly sampled timestamps, so slices are shorter where rows are dense.

    Rows expire from a window at the same density as they entered it, so each split point is repeated at every offset.
    The split points affect only load balancing, never the result.
    """
    sample_size = SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_rows = (
        rows.select("_at")
        .sample(sample_size / max(rows.count(), sample_size), seed=0)
        .collect()
    )
    split_points = {
        float(timestamp + offset) for (timestamp,) in sampled_rows for offset in offsets
    } or {0.0}
    return Bucketizer(
        splits=[-math.inf, *sorted(split_points), math.inf],
        inputCol="_at",
        outputCol="_slice",
    )


def _delta_offsets(measures: Sequence[TrailingMeasure]) -> list[int]:
    """Return the offsets from a row's timestamp at which it changes a total: 0 on entry, and each window's expiry."""
    return sorted({0, *(measure.lifetime for measure in measures)})


def _compute_sum_deltas(
    rows: DataFrame, keys: Sequence[str], sums: Sequence[TrailingMeasure]
) -> DataFrame:
    """Emit each timestamp's subtotals as deltas: added at that timestamp and subtracted when they expire."""
    subtotals = (F.sum(measure.value).alias(measure.name) for measure in sums)
    subtotals_df = rows.groupBy(*keys, "_at").agg(count("*").alias("_rows"), *subtotals)
    offset = col("_delay")
    return subtotals_df.withColumn("_delay", explode(lit(_delta_offsets(sums)))).select(
        *keys,
        (col("_at") + offset).alias("_at"),
        when(offset == 0, col("_rows")).alias("_rows"),
        *(
            when(offset == 0, col(m.name))
            .when(offset == m.lifetime, -col(m.name))
            .alias(m.name)
            for m in sums
        ),
    )


def _compute_distinct_deltas(
    rows: DataFrame, keys: Sequence[str], measure: TrailingMeasure
) -> DataFrame:
    """Emit distinct count deltas: +1 when a value enters the window and -1 when it expires.

    A value cannot expire within a time bucket as long as the window, so only its first and last timestamps there matter.
    """
    bucket_start = col("_at") - pmod("_at", lit(measure.lifetime))
    buckets_df = rows.groupBy(*keys, measure.value.alias("_value"), bucket_start).agg(
        F.min("_at").alias("_first"), (F.max("_at") + measure.lifetime).alias("_end")
    )
    previous_end = lag("_end").over(
        Window.partitionBy(*keys, "_value").orderBy("_first")
    )
    intervals_df = buckets_df.filter(col("_value").isNotNull()).withColumn(
        "_start", greatest("_first", previous_end)
    )
    deltas = stack(lit(2), "_start", lit(1), "_end", lit(-1)).alias("_at", "_step")
    return (
        intervals_df.select(*keys, deltas)
        .groupBy(*keys, "_at")
        .agg(F.sum("_step").alias(measure.name))
    )
