"""Compute warehouse utilization, calculated with a sweep-line algorithm over query start and end events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lead,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from tellerline.functions.clock import (
    EPOCH,
    HOUR,
    MICROSECOND,
    epoch_micros,
    hour_start,
    timestamp_literal,
)
from tellerline.operators.reshaping import drop_null_rows, union_by_name
from tellerline.operators.skew import skew_aware_join
from tellerline.sources.scratch import materialize

SUSPEND_DELAY = timedelta(minutes=5)

# Timestamps and durations are integer microseconds in this module, so all sums are exact.
_SECOND, _MINUTE, _HOUR = (
    duration // MICROSECOND for duration in (HOUR / 3600, HOUR / 60, HOUR)
)
_RUNNING_TOTAL_COLUMNS = ("running", "waking")


def warehouse_utilization(
    query_log_df: DataFrame,
    metering_df: DataFrame,
    as_of: datetime,
    suspend_delay: timedelta = SUSPEND_DELAY,
) -> DataFrame:
    """Compute load and credits for each warehouse and clock hour before `as_of` in which it was awake or metered.

    A warehouse is busy while any query runs, and awake (not suspended) until `suspend_delay` after the last one ends.
    Each query produces three event rows, regardless of its duration.
    """
    as_of_micros = (as_of - EPOCH) // MICROSECOND
    hour_keys = ["warehouse_name", "hour_start"]
    deltas_df = materialize(
        _compute_load_deltas(query_log_df, as_of_micros, suspend_delay // MICROSECOND),
        "load-changes",
    )
    events_df = _with_running_totals(
        union_by_name(deltas_df, _generate_hour_boundaries(deltas_df, as_of_micros))
    )

    event_time = col("moment")
    concurrency = col("running_level")
    hour = _floor_to_interval(event_time, _HOUR)
    is_hour_start = event_time == hour
    remaining_micros = least(hour + _HOUR, lit(as_of_micros)) - event_time

    def integrate_seconds(counter: str, cap_at_one: bool) -> Column:
        """Integrate a running total over the hour, in seconds, by weighting each delta by the time remaining."""
        after = col(f"{counter}_level")
        before = when(is_hour_start, 0).otherwise(
            col(f"{counter}_level") - col(counter)
        )
        delta = (
            least(after, lit(1)) - least(before, lit(1))
            if cap_at_one
            else after - before
        )
        return F.sum(delta * remaining_micros) / _SECOND

    hour_start_ts = timestamp_literal(EPOCH) + make_dt_interval(
        hours=(hour / _HOUR).cast("int")
    )
    measures = {
        "running_queries": F.sum(
            when(is_hour_start, concurrency).otherwise(col("started"))
        ),
        "peak_concurrency": F.max(concurrency),
        "query_seconds": integrate_seconds("running", cap_at_one=False),
        "busy_seconds": integrate_seconds("running", cap_at_one=True),
        "awake_seconds": integrate_seconds("waking", cap_at_one=True),
    }
    load_df = (
        events_df.withColumn("hour_start", hour_start_ts)
        .groupBy(*hour_keys)
        .agg(*(m.alias(name) for name, m in measures.items()))
    )
    metered_df = metering_df.withColumn("hour_start", hour_start("start_time")).filter(
        col("hour_start") < timestamp_literal(as_of)
    )
    credits_df = metered_df.groupBy(*hour_keys).agg(
        F.sum("credits_used").alias("credits")
    )
    hourly_df = (
        load_df.filter(col("awake_seconds") > 0)
        .join(credits_df, hour_keys, "full")
        .fillna(0, list(measures))
    )
    utilization = try_divide(100 * col("busy_seconds"), "awake_seconds").alias(
        "utilization_pct"
    )
    return hourly_df.select(*hour_keys, *measures, utilization, "credits")


def _compute_load_deltas(
    query_log_df: DataFrame, as_of_micros: int, suspend_delay_micros: int
) -> DataFrame:
    """Emit start, end and suspend events per query, with deltas for the `started`, `running` and `waking` counts."""
    queries_df = drop_null_rows(query_log_df, "warehouse_name").withColumn(
        "start", epoch_micros(col("start_time"))
    )
    start = col("start")
    # Events after `as_of_micros` are ignored anyway, so cap the duration to keep extreme values from overflowing.
    end = start + least("execution_time", ceil((as_of_micros - start) / 1000)) * 1000
    events = ((start, 1, 1, 1), (end, 0, -1, 0), (end + suspend_delay_micros, 0, 0, -1))
    deltas = stack(
        lit(len(events)), *(lit(value) for event in events for value in event)
    )
    executed_df = queries_df.filter(
        (col("execution_time") > 0) & (start < as_of_micros)
    )
    return executed_df.select(
        "warehouse_name", deltas.alias("moment", "started", *_RUNNING_TOTAL_COLUMNS)
    ).filter(col("moment") < as_of_micros)


def _generate_hour_boundaries(deltas_df: DataFrame, as_of_micros: int) -> DataFrame:
    """Generate a row at the start of every hour that contains an event or begins with the warehouse awake."""
    hour = col("hour")
    warehouse_window = Window.partitionBy("warehouse_name").orderBy("hour")
    bucketed_df = deltas_df.withColumn("hour", _floor_to_interval(col("moment"), _HOUR))
    hourly_df = bucketed_df.groupBy("warehouse_name", hour).agg(
        F.sum("waking").alias("net")
    )
    awake_until = when(
        F.sum("net").over(warehouse_window) > 0,
        lead(hour, 1, as_of_micros).over(warehouse_window) - 1,
    ).otherwise(hour)
    intervals_df = hourly_df.withColumn("awake_until", awake_until)
    return intervals_df.select(
        "warehouse_name",
        explode(sequence(hour, "awake_until", lit(_HOUR))).alias("moment"),
    )


def _with_running_totals(deltas_df: DataFrame) -> DataFrame:
    """Return running totals per warehouse and timestamp. Partitioning by minute spreads a hot warehouse across tasks."""

    def sum_deltas(*names: str) -> list[Column]:
        return [zeroifnull(F.sum(name)).alias(name) for name in names]

    minute_keys = ["warehouse_name", "minute"]
    bucketed_df = deltas_df.withColumn(
        "minute", _floor_to_interval(col("moment"), _MINUTE)
    )
    warehouse_window = Window.partitionBy("warehouse_name").orderBy("minute")
    carried_totals = {
        f"{name}_carried": F.sum(name).over(warehouse_window) - col(name)
        for name in _RUNNING_TOTAL_COLUMNS
    }
    minutes_df = (
        bucketed_df.groupBy(*minute_keys)
        .agg(*sum_deltas(*_RUNNING_TOTAL_COLUMNS))
        .withColumns(carried_totals)
        .drop(*_RUNNING_TOTAL_COLUMNS)
    )
    events_df = skew_aware_join(
        bucketed_df.groupBy(*minute_keys, "moment").agg(
            *sum_deltas("started", *_RUNNING_TOTAL_COLUMNS)
        ),
        minutes_df,
        minute_keys,
        "inner",
    )
    minute_window = Window.partitionBy(*minute_keys).orderBy("moment")
    running_totals = {
        f"{name}_level": col(f"{name}_carried") + F.sum(name).over(minute_window)
        for name in _RUNNING_TOTAL_COLUMNS
    }
    return events_df.withColumns(running_totals)


def _floor_to_interval(timestamp_micros: Column, interval_micros: int) -> Column:
    return timestamp_micros - pmod(timestamp_micros, lit(interval_micros))
