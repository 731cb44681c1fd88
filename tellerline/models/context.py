"""Features that compare a transaction with the customer's history, shared by both fraud models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, unix_date, zeroifnull

from tellerline.functions.clock import DAY, HOUR, timestamp_literal
from tellerline.operators.skew import apply_with_skew_split, skew_aware_join
from tellerline.operators.trailing import TrailingMeasure, with_trailing_measures

# A customer's daily transaction rate is averaged over this many days before the transaction date.
ACTIVITY_RATE_DAYS = 14
# Log amounts are summed as integer multiples of 1 / LOG_SCALE_FACTOR, so the sums do not depend on row order.
LOG_SCALE_FACTOR = 1000


def log1p_abs(amount_col: str) -> Column:
    """Return the natural logarithm of one plus the absolute amount."""
    return log1p(F.abs(amount_col))


def with_customer_context(
    facts_df: DataFrame, condition: Column, since: datetime | None = None
) -> DataFrame:
    """Return the facts matching `condition` with point-in-time customer features. Scans `facts_df` several times.

    If no matching fact is older than `since`, pass it to skip the trailing counts for older rows. Adds these columns:

    - `size_surprise`: the log amount minus its mean over previous days, shrunk towards 0 for short histories;
    - `last_hour`, `last_day`: the customer's transaction count in that trailing window, including the current row;
    - `daily_pace`: the customer's transactions per day over the previous two weeks.
    """
    count_measures = [
        TrailingMeasure("last_hour", lit(1), HOUR),
        TrailingMeasure("last_day", lit(1), DAY),
    ]

    def add_trailing_counts(df: DataFrame, is_hot_key: bool) -> DataFrame:
        return with_trailing_measures(
            df,
            ["customer_id"],
            "transaction_timestamp",
            count_measures,
            busy=is_hot_key,
        )

    lookback_df = (
        facts_df.filter(col("transaction_timestamp") >= timestamp_literal(since - DAY))
        if since
        else facts_df
    )
    counts_df = apply_with_skew_split(
        lookback_df, "customer_id", add_trailing_counts
    ).filter(condition)

    date_window = Window.partitionBy("customer_id").orderBy(
        unix_date("transaction_date")
    )
    history_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    scaled_log_amount = floor(log1p_abs("transaction_amount") * LOG_SCALE_FACTOR)
    history_df = facts_df.groupBy("customer_id", "transaction_date").agg(
        zeroifnull(F.sum(count("*")).over(history_window)).alias("earlier_count"),
        zeroifnull(F.sum(F.sum(scaled_log_amount)).over(history_window)).alias(
            "earlier_steps"
        ),
        (
            zeroifnull(
                F.sum(count("*")).over(
                    date_window.rangeBetween(-ACTIVITY_RATE_DAYS, -1)
                )
            )
            / ACTIVITY_RATE_DAYS
        ).alias("daily_pace"),
    )
    history_count = col("earlier_count")
    amount_deviation = (scaled_log_amount * history_count - col("earlier_steps")) / (
        (history_count + 1) * LOG_SCALE_FACTOR
    )
    joined_df = skew_aware_join(
        counts_df, history_df, ["customer_id", "transaction_date"]
    )
    return joined_df.withColumn("size_surprise", amount_deviation).drop(
        "earlier_count", "earlier_steps"
    )
