"""Rule-based fraud scoring that compares each transaction with the customer's recent velocity and 90-day baseline.

Functions with an `is_skewed` argument run through `apply_with_skew_split` and use it to choose between two equivalent strategies.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from tellerline.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    day_of_week,
    in_time_range,
    is_weekend,
    start_of_day,
    timestamp_literal,
)
from tellerline.functions.rules import (
    ThresholdMap,
    above,
    all_matching_labels,
    at_least,
    threshold_map_field,
)
from tellerline.operators.baselines import (
    BASELINE_WINDOW,
    get_baseline_transactions,
    compute_scoring_baselines,
)
from tellerline.operators.reshaping import drop_null_rows, with_columns_once
from tellerline.operators.skew import (
    HOT_KEY_THRESHOLD,
    broadcast_if_small,
    apply_with_skew_split,
    skew_aware_join,
)
from tellerline.operators.trailing import TrailingMeasure, with_trailing_measures
from tellerline.schemas import MONEY_TOTAL
from tellerline.sources.scratch import materialize_with_count

HIGH_RISK = "HIGH_RISK"
MEDIUM_RISK = "MEDIUM_RISK"
LOW_RISK = "LOW_RISK"
MAX_ANOMALY_SCORE = 11

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "merchant_category",
    "channel",
    "description",
)
ALERT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "description",
)
VELOCITY_COLUMNS = (
    "transactions_last_hour",
    "transactions_last_24h",
    "amount_last_24h",
)
ANOMALY_RESULT_COLUMNS = ("composite_anomaly_score", "fraud_risk_level", "alert_flags")


@dataclass(frozen=True)
class FraudRules:
    """Thresholds and points for each fraud signal in a transaction's anomaly score."""

    z_score_above: ThresholdMap = threshold_map_field({3: 3, 2: 2, 1.5: 1})
    small_hours: tuple[int, int] = (2, 5)
    small_hours_points: int = 3
    hours_from_typical_above: ThresholdMap = threshold_map_field({6: 2})
    last_hour_count_from: ThresholdMap = threshold_map_field({5: 3, 3: 2})
    last_day_count_from: ThresholdMap = threshold_map_field({20: 2, 15: 1})
    # An absolute amount scores one point above this multiple of the 95th percentile,
    # and one point above this multiple of the mean on weekends.
    large_multiple: float = 2
    level_from: ThresholdMap = threshold_map_field({5: HIGH_RISK, 3: MEDIUM_RISK})


def is_suspicious() -> Column:
    """Return whether an anomaly is severe enough to raise an alert."""
    return col("fraud_risk_level").isin(HIGH_RISK, MEDIUM_RISK)


def get_last_week_transactions(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the customer transactions to score: those from today and the previous seven days."""
    return drop_null_rows(transactions, "customer_id").filter(
        in_time_range("transaction_date", start_of_day(as_of) - WEEK, as_of)
    )


def with_velocity(
    transactions: DataFrame,
    keys: Sequence[str],
    is_skewed: bool,
    *distinct_counts: TrailingMeasure
) -> DataFrame:
    """Add trailing 1-hour and 24-hour transaction counts and the trailing 24-hour sum of absolute amounts per key."""
    amount = col("amount")
    sum_measures = [
        TrailingMeasure("transactions_last_hour", lit(1), HOUR),
        TrailingMeasure("transactions_last_24h", lit(1), DAY),
        TrailingMeasure("amount_last_24h", F.abs(amount), DAY),
        TrailingMeasure("amounts_known", amount.isNotNull().cast("int"), DAY),
    ]
    total_amount = when(col("amounts_known") > 0, col("amount_last_24h")).cast(
        MONEY_TOTAL
    )
    velocity_df = with_trailing_measures(
        transactions, keys, "transaction_date", sum_measures, distinct_counts, is_skewed
    )
    return velocity_df.withColumn("amount_last_24h", total_amount).drop("amounts_known")


def compute_velocity_features(
    transactions: DataFrame, as_of: datetime, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Compute customer velocity features for last week's transactions. Older transactions are excluded from the windows."""
    merchant_diversity = TrailingMeasure(
        "merchant_diversity_24h", col("merchant_category"), DAY
    )

    def add_velocity(df: DataFrame, is_skewed: bool) -> DataFrame:
        return with_velocity(df, ["customer_id"], is_skewed, merchant_diversity)

    last_week_df = get_last_week_transactions(transactions, as_of).select(
        *TRANSACTION_COLUMNS
    )
    return apply_with_skew_split(
        last_week_df, "customer_id", add_velocity, hot_key_threshold
    ).select(
        *TRANSACTION_COLUMNS,
        F.hour("transaction_date").alias("transaction_hour"),
        day_of_week("transaction_date").alias("day_of_week"),
        *VELOCITY_COLUMNS,
        merchant_diversity.name,
    )


def detect_transaction_anomalies(
    transactions: DataFrame,
    as_of: datetime,
    rules: FraudRules = FraudRules(),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return last week's transactions that score above 0 against the customer's 90-day baseline, with a score breakdown.

    The baseline includes the transactions being scored. Customers without a baseline are not scored. To save a scan,
    pass the per-customer `count` of `get_baseline_transactions` as `sizes` if it is already available.
    """

    def score_transactions(history: DataFrame, is_skewed: bool) -> DataFrame:
        return _detect_anomalies(
            get_last_week_transactions(history, as_of),
            history,
            ["customer_id"],
            is_skewed,
            rules,
        )

    recent_df = get_baseline_transactions(transactions, as_of).select(
        *TRANSACTION_COLUMNS
    )
    return apply_with_skew_split(
        recent_df, "customer_id", score_transactions, hot_key_threshold, sizes
    ).select(
        *TRANSACTION_COLUMNS,
        F.hour("transaction_date").alias("transaction_hour"),
        F.round("z_score", 2).alias("amount_z_score"),
        "time_anomaly_score",
        "velocity_anomaly_score",
        "large_transaction_flag",
        "weekend_anomaly_flag",
        *ANOMALY_RESULT_COLUMNS,
        *VELOCITY_COLUMNS,
    )


def get_active_customer_history(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the transactions in the baseline window for customers who transacted in the last hour."""
    active_ids = (
        transactions.filter(in_time_range("transaction_date", as_of - HOUR, as_of))
        .select("customer_id")
        .distinct()
    )
    recent_df = get_baseline_transactions(transactions, as_of).select(*ALERT_COLUMNS)
    return skew_aware_join(
        recent_df, broadcast_if_small(active_ids), ["customer_id"], "left_semi"
    )


def detect_last_hour_anomalies(
    history: DataFrame,
    as_of: datetime,
    rules: FraudRules = FraudRules(),
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Score the last hour as `detect_transaction_anomalies` does, using the output of `get_active_customer_history`.

    Velocity is computed only over the lookback its windows require. If `baselines` is provided, older rows are not needed.
    """

    def score_transactions(df: DataFrame, is_skewed: bool) -> DataFrame:
        lookback_df = df.filter(
            col("transaction_date") >= timestamp_literal(as_of - HOUR - DAY)
        )
        if baselines is None:
            return _detect_anomalies(lookback_df, df, ["customer_id"], is_skewed, rules)
        velocity_df = with_velocity(lookback_df, ["customer_id"], is_skewed)
        return _score_and_filter_anomalies(
            skew_aware_join(velocity_df, baselines, ["customer_id"], "inner"), rules
        )

    scored_df = apply_with_skew_split(history, "customer_id", score_transactions)
    return scored_df.filter(
        in_time_range("transaction_date", as_of - HOUR, as_of)
    ).select(*ALERT_COLUMNS, *ANOMALY_RESULT_COLUMNS)


def detect_weekly_anomalies(
    transactions: DataFrame,
    as_of: datetime,
    rules: FraudRules = FraudRules(),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Detect anomalies over the full history, scoring each week against the 90 days ending on its Sunday."""
    columns = ["transaction_id", "customer_id", "transaction_date", "amount"]
    history = (
        drop_null_rows(transactions, "customer_id")
        .filter(col("transaction_date") <= timestamp_literal(as_of))
        .select(*columns)
    )

    def score_transactions(df: DataFrame, is_skewed: bool) -> DataFrame:
        weekly_df = df.withColumn("week_start", trunc("transaction_date", "week"))
        return _detect_anomalies(
            weekly_df,
            _explode_baseline_weeks(weekly_df, as_of, is_skewed),
            ["customer_id", "week_start"],
            is_skewed,
            rules,
        )

    return apply_with_skew_split(
        history, "customer_id", score_transactions, hot_key_threshold
    ).select(*columns, "week_start", *ANOMALY_RESULT_COLUMNS)


def _explode_baseline_weeks(
    weekly_df: DataFrame, as_of: datetime, is_skewed: bool
) -> DataFrame:
    """Explode each transaction into one row per `week_start` whose baseline includes it, up to 13 weeks."""
    last_week_bound = least(
        date_add("transaction_date", (BASELINE_WINDOW - WEEK).days), lit(as_of.date())
    )
    week_starts = sequence(
        unix_date("week_start"), unix_date(last_week_bound), lit(WEEK.days)
    )
    if not is_skewed:
        # Skip inactive weeks, which are the majority for most customers. The window also moves the shuffle before the explode.
        active_weeks = collect_set(unix_date("week_start")).over(
            Window.partitionBy("customer_id")
        )
        week_starts = array_intersect(active_weeks, week_starts)
    exploded_df = weekly_df.withColumn("monday", week_starts).withColumn(
        "monday", explode("monday")
    )
    return exploded_df.withColumn("week_start", date_from_unix_date("monday"))


def _detect_anomalies(
    transactions: DataFrame,
    history: DataFrame,
    keys: list[str],
    is_skewed: bool,
    rules: FraudRules,
) -> DataFrame:
    velocity_df = with_velocity(transactions, keys, is_skewed)
    baselines = compute_scoring_baselines(history, keys, is_skewed)
    if is_skewed:
        features_df = skew_aware_join(
            velocity_df,
            broadcast_if_small(*materialize_with_count(baselines, "baselines")),
            keys,
            "inner",
        )
    else:
        # Both sides are already partitioned by the join keys, so a plain join reuses that partitioning.
        features_df = velocity_df.join(baselines, keys)
    return _score_and_filter_anomalies(features_df, rules)


def _score_and_filter_anomalies(features_df: DataFrame, rules: FraudRules) -> DataFrame:
    amount = col("amount").cast("double")
    hour = F.hour("transaction_date")
    mean = col("avg_amount")
    stddev = col("stddev_amount")
    is_overnight = hour.between(*rules.small_hours)
    unusual_hour_score = above(
        F.abs(hour - col("typical_hour")), rules.hours_from_typical_above, 0
    )
    daily_velocity_score = at_least(
        col("transactions_last_24h"), rules.last_day_count_from, 0
    )
    is_large = F.abs(amount) > rules.large_multiple * col("pct_95_amount")
    is_weekend_anomaly = is_weekend("transaction_date") & (
        F.abs(amount) > rules.large_multiple * mean
    )
    signals = {
        "z_score": when(stddev > 0, F.abs(amount - mean) / stddev).otherwise(0.0),
        "time_anomaly_score": when(is_overnight, rules.small_hours_points).otherwise(
            unusual_hour_score
        ),
        "velocity_anomaly_score": at_least(
            col("transactions_last_hour"),
            rules.last_hour_count_from,
            daily_velocity_score,
        ),
        "large_transaction_flag": when(is_large, 1).otherwise(0),
        "weekend_anomaly_flag": when(is_weekend_anomaly, 1).otherwise(0),
    }
    z_score, time_score, velocity_score, large_flag, weekend_flag = map(col, signals)
    alert_conditions = {
        "AMOUNT_OUTLIER": z_score > max(rules.z_score_above),
        "TIME_ANOMALY": time_score >= 2,
        "VELOCITY_ALERT": velocity_score >= 2,
        "LARGE_TRANSACTION": large_flag == 1,
        "WEEKEND_ANOMALY": weekend_flag == 1,
    }
    composite_score = (
        above(z_score, rules.z_score_above, 0)
        + time_score
        + velocity_score
        + large_flag
        + weekend_flag
    )
    return (
        with_columns_once(features_df, signals)
        .withColumns(
            {
                "composite_anomaly_score": composite_score,
                "alert_flags": all_matching_labels(alert_conditions),
            }
        )
        .withColumn(
            "fraud_risk_level",
            at_least(col("composite_anomaly_score"), rules.level_from, LOW_RISK),
        )
        .filter(col("composite_anomaly_score") > 0)
    )
