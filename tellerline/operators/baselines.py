"""Per-customer spending baselines, used as the reference for fraud scoring."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    hour,
    mode,
    percentile_approx,
    size,
    sort_array,
    when,
)

from tellerline.functions.clock import in_time_range, start_of_day
from tellerline.functions.statistics import Moments
from tellerline.operators.percentiles import exact_percentile, percentile_of_sorted
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.skew import HOT_KEY_THRESHOLD, apply_with_skew_split

BASELINE_WINDOW = timedelta(days=90)
# Customers with fewer transactions in the baseline window have no baseline.
MIN_TRANSACTIONS = 5
# The approximate percentile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def in_baseline_window(as_of: datetime) -> Column:
    """Return a predicate matching transactions from the previous 90 days and the current day up to `as_of`."""
    return in_time_range(
        "transaction_date", start_of_day(as_of) - BASELINE_WINDOW, as_of
    )


def get_baseline_transactions(transactions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the transactions in the baseline window that have a non-null `customer_id`."""
    return drop_null_rows(transactions_df, "customer_id").filter(
        in_baseline_window(as_of)
    )


def compute_scoring_baselines(
    history_df: DataFrame, keys: Sequence[str], is_hot_key: bool, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean, stddev, exact 95th percentile and most frequent hour of each group with enough transactions.

    `extra_aggs` are additional aggregates to compute in the same pass.
    """
    typical_hour = mode(hour("transaction_date"), deterministic=True).alias(
        "typical_hour"
    )
    aggs = [*_count_mean_stddev_aggs(), typical_hour, *extra_aggs]
    if is_hot_key:
        percentiles_df = exact_percentile(
            history_df, keys, "amount", 95, "pct_95_amount"
        )
        return _filter_min_transactions(
            history_df.groupBy(*keys)
            .agg(*aggs)
            .join(percentiles_df, list(keys), "left")
        )
    # A non-hot key's few amounts must end up in one partition anyway, and rows shuffle more cheaply than partial lists.
    grouped = history_df.repartition("customer_id").groupBy(*keys)
    aggregated_df = _filter_min_transactions(
        grouped.agg(*aggs, sort_array(collect_list("amount")).alias("amounts"))
    )
    return aggregated_df.withColumn(
        "pct_95_amount", percentile_of_sorted(col("amounts"), 95)
    ).drop("amounts")


def compute_spending_baselines(
    transactions_df: DataFrame,
    as_of: datetime,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute nine statistics per customer over the last 90 days. Amounts are signed, and null amounts are ignored."""
    amount = col("amount")
    avg_amount_aggs = [
        Moments.of(when(amount > 0, amount)).mean.alias("avg_credit_amount"),
        Moments.of(when(amount < 0, -amount)).mean.alias("avg_debit_amount"),
    ]
    diversity_cols = {
        "typical_merchant_diversity": "merchant_category",
        "typical_channel_diversity": "channel",
    }

    def aggregate_history(history_df: DataFrame, is_hot_key: bool) -> DataFrame:
        if not is_hot_key:
            distinct_count_aggs = (
                size(collect_set(column)).cast("long").alias(name)
                for name, column in diversity_cols.items()
            )
            return compute_scoring_baselines(
                history_df,
                ["customer_id"],
                is_hot_key,
                *avg_amount_aggs,
                *distinct_count_aggs,
            )
        distinct_counts_df = history_df.groupBy("customer_id").agg(
            *(count_distinct(c).alias(name) for name, c in diversity_cols.items())
        )
        return compute_scoring_baselines(
            history_df, ["customer_id"], is_hot_key, *avg_amount_aggs
        ).join(distinct_counts_df, "customer_id")

    projected_df = transactions_df.select(
        "customer_id", "transaction_date", "amount", *diversity_cols.values()
    )
    return apply_with_skew_split(
        get_baseline_transactions(projected_df, as_of),
        "customer_id",
        aggregate_history,
        hot_key_threshold,
    ).select(
        "customer_id",
        "avg_amount",
        "stddev_amount",
        "pct_95_amount",
        "baseline_transaction_count",
        "avg_credit_amount",
        "avg_debit_amount",
        "typical_hour",
        *diversity_cols,
    )


def compute_approximate_baselines(
    transactions_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the exact mean and stddev and an approximate 95th percentile in one pass, with low memory per customer."""
    percentile = percentile_approx(
        col("amount").cast("double"), 0.95, SKETCH_ACCURACY
    ).alias("pct_95_amount")
    grouped = get_baseline_transactions(transactions_df, as_of).groupBy("customer_id")
    return _filter_min_transactions(grouped.agg(*_count_mean_stddev_aggs(), percentile))


def _count_mean_stddev_aggs() -> list[Column]:
    moments = Moments.of(col("amount"))
    return [
        count("*").alias("baseline_transaction_count"),
        moments.mean.alias("avg_amount"),
        moments.stddev.alias("stddev_amount"),
    ]


def _filter_min_transactions(baselines_df: DataFrame) -> DataFrame:
    return baselines_df.filter(col("baseline_transaction_count") >= MIN_TRANSACTIONS)
