"""Customer risk profiles based on bureau score, tenure and a year of behaviour, with a monthly historical backfill."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    hour,
    isnull,
    lag,
    last,
    least,
    lit,
    make_ym_interval,
    max_by,
    sequence,
    trunc,
    when,
    year,
    zeroifnull,
)

from tellerline.functions.clock import (
    add_months,
    in_time_range,
    start_of_day,
    timestamp_literal,
)
from tellerline.functions.rules import (
    ThresholdMap,
    all_matching_labels,
    at_least,
    at_most,
    threshold_map_field,
)
from tellerline.functions.statistics import Moments, money_sum
from tellerline.operators.credit import get_current_scores, get_score_history
from tellerline.operators.customer_dimension import with_age_and_tenure
from tellerline.operators.fixed_dimensions import MAIN_CHANNELS
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.staging import is_active, is_valid

BEHAVIOR_MONTHS = 12
RECENT_ACTIVITY_WINDOW = timedelta(days=30)
# Absolute amount above which a transaction counts as large, in both the risk profile and the fact tables.
LARGE_AMOUNT = 10_000
# Inclusive range of daytime hours. Anything outside it counts as after hours.
DAYTIME_HOURS = (6, 21)
USAGE_COLUMNS = {f"{channel.lower()}_usage": channel for channel in MAIN_CHANNELS}
# Behaviour features required to compute the risk tiers, followed by those included in a full profile.
SCORING_FEATURE_COLUMNS = (
    "transaction_volatility",
    "recent_transactions",
    *USAGE_COLUMNS,
)
PROFILE_FEATURE_COLUMNS = (
    "total_transactions",
    "avg_transaction_amount",
    *SCORING_FEATURE_COLUMNS,
    "large_transactions",
    "last_transaction_date",
)
# Maps each risk factor label to its tier column and the minimum tier that triggers it.
RISK_FACTORS = {
    "LOW_CREDIT_SCORE": ("credit_risk_tier", 5),
    "NEW_CUSTOMER": ("tenure_risk_tier", 4),
    "VOLATILE_TRANSACTIONS": ("behavior_risk_tier", 4),
    "LOW_ACTIVITY": ("activity_risk_tier", 4),
    "LIMITED_CHANNEL_USAGE": ("channel_risk_tier", 4),
}


@dataclass(frozen=True)
class RiskRules:
    """Risk scoring thresholds. Tier 1 is the lowest risk; a value matching no threshold gets the last tier plus one."""

    credit_score_from: ThresholdMap = threshold_map_field(
        {800: 1, 750: 2, 700: 3, 650: 4, 600: 5, 550: 6}
    )
    tenure_years_from: ThresholdMap = threshold_map_field({10: 1, 5: 2, 2: 3, 1: 4})
    volatility_up_to: ThresholdMap = threshold_map_field(
        {100: 1, 500: 2, 1000: 3, 2000: 4}
    )
    recent_transactions_from: ThresholdMap = threshold_map_field(
        {20: 1, 10: 2, 5: 3, 1: 4}
    )
    main_channels_from: ThresholdMap = threshold_map_field({3: 1, 2: 2, 0: 3})
    idle_channel_tier: int = 5
    category_up_to: ThresholdMap = threshold_map_field(
        {8: "LOW", 15: "MEDIUM", 22: "HIGH"}
    )


def risk_customer_base(
    staged_df: DataFrame, scores_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the valid, active customers, each joined to their current bureau score."""
    eligible_df = with_age_and_tenure(staged_df.filter(is_valid() & is_active()), as_of)
    return eligible_df.join(
        get_current_scores(scores_df), "customer_id", "left"
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        "customer_since",
        "account_status",
        "customer_segment",
        "customer_tenure_years",
        "customer_age",
        "credit_score",
        col("risk_category").alias("bureau_risk_category"),
    )


def behavior_period(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the start and end timestamps of the twelve-month lookback period for behaviour features."""
    return start_of_day(add_months(as_of, -BEHAVIOR_MONTHS)), as_of


def transaction_behavior(
    transactions_df: DataFrame, as_of: datetime, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate each customer's volume, volatility, channel usage and recent activity over the last twelve months.

    Any `extra_aggregates` are computed in the same pass.
    """
    transaction_ts = col("transaction_date")
    amount = col("amount")
    is_recent = transaction_ts >= timestamp_literal(
        start_of_day(as_of) - RECENT_ACTIVITY_WINDOW
    )
    moments = Moments.of(amount)
    lookback_df = drop_null_rows(transactions_df, "customer_id").filter(
        in_time_range("transaction_date", *behavior_period(as_of))
    )
    return lookback_df.groupBy("customer_id").agg(
        count("*").alias("total_transactions"),
        money_sum(when(amount > 0, amount)).alias("total_credits"),
        money_sum(when(amount < 0, -amount)).alias("total_debits"),
        moments.mean.alias("avg_transaction_amount"),
        moments.stddev.alias("transaction_volatility"),
        *_channel_usage_aggregates(),
        count_if(~hour(transaction_ts).between(*DAYTIME_HOURS)).alias(
            "after_hours_transactions"
        ),
        count_if(is_recent).alias("recent_transactions"),
        money_sum(when(is_recent & (amount > 0), amount)).alias("recent_credits"),
        count_if(F.abs(amount) > LARGE_AMOUNT).alias("large_transactions"),
        F.max(F.abs(amount)).alias("largest_transaction"),
        F.max(transaction_ts).alias("last_transaction_date"),
        *extra_aggregates,
    )


def with_risk_tiers(
    features_df: DataFrame, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Add the five risk tiers, composite score, risk category and risk factors. A null feature gets the worst tier."""

    def assign_tier(
        threshold_fn: Callable, feature: str, thresholds: ThresholdMap
    ) -> Column:
        return threshold_fn(
            col(feature), thresholds, otherwise=max(thresholds.values()) + 1
        )

    channels_used = sum((col(name) > 0).cast("int") for name in USAGE_COLUMNS)
    tiers = {
        "credit_risk_tier": assign_tier(
            at_least, "credit_score", rules.credit_score_from
        ),
        "tenure_risk_tier": assign_tier(
            at_least, "customer_tenure_years", rules.tenure_years_from
        ),
        "behavior_risk_tier": assign_tier(
            at_most, "transaction_volatility", rules.volatility_up_to
        ),
        "activity_risk_tier": assign_tier(
            at_least, "recent_transactions", rules.recent_transactions_from
        ),
        "channel_risk_tier": at_least(
            channels_used, rules.main_channels_from, rules.idle_channel_tier
        ),
    }
    composite_score = sum(map(col, tiers))
    return features_df.withColumns(tiers).withColumns(
        {
            "composite_risk_score": composite_score,
            "final_risk_category": at_most(
                composite_score, rules.category_up_to, "VERY_HIGH"
            ),
            "risk_factors": all_matching_labels(
                {
                    label: col(tier_col) >= min_tier
                    for label, (tier_col, min_tier) in RISK_FACTORS.items()
                }
            ),
        }
    )


def customer_risk_profile(
    staged_df: DataFrame,
    scores_df: DataFrame,
    transactions_df: DataFrame,
    as_of: datetime,
    rules: RiskRules = RiskRules(),
    behavior: DataFrame | None = None,
) -> DataFrame:
    """Score every valid, active customer from 5 to 27 on credit, tenure, volatility, activity and channels.

    Pass a precomputed `transaction_behavior` result as `behavior` to avoid rescanning the transactions. Only the
    features in `SCORING_FEATURE_COLUMNS` are required; any other columns are passed through to the profile.
    """
    if behavior is None:
        behavior = transaction_behavior(transactions_df, as_of).select(
            "customer_id", *PROFILE_FEATURE_COLUMNS
        )
    customers_df = risk_customer_base(staged_df, scores_df, as_of).select(
        "customer_id",
        "first_name",
        "last_name",
        "customer_since",
        "account_status",
        "customer_age",
        "customer_tenure_years",
        "customer_segment",
        "credit_score",
        "bureau_risk_category",
    )
    features_df = customers_df.join(behavior, "customer_id", "left")
    return (
        with_risk_tiers(features_df, rules)
        .drop(*USAGE_COLUMNS)
        .withColumn("scored_at", timestamp_literal(as_of))
    )


def monthly_risk_profiles(
    staged_df: DataFrame,
    scores_df: DataFrame,
    transactions_df: DataFrame,
    first_month: date,
    last_month: date,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Compute point-in-time profiles of currently valid, active customers at each month start since they joined."""
    months = sequence(
        lit(first_month), lit(last_month), make_ym_interval(months=lit(1))
    )
    score_month = col("score_month")
    customer_months_df = staged_df.filter(is_valid() & is_active()).select(
        "customer_id", "customer_since", explode(months).alias("score_month")
    )
    effective_month = greatest(
        F.add_months(trunc(date_sub("score_date", 1), "month"), 1), lit(first_month)
    )
    score_updates_df = (
        get_score_history(scores_df.filter(col("score_date") <= lit(last_month)))
        .groupBy("customer_id", effective_month.alias("score_month"))
        .agg(max_by("credit_score", "score_date").alias("credit_score"))
    )
    join_keys = ["customer_id", "score_month"]
    forward_fill_window = Window.partitionBy("customer_id").orderBy(score_month)
    features_df = (
        customer_months_df.join(score_updates_df, join_keys, "left")
        .join(
            _aggregate_monthly_behavior(transactions_df, first_month, last_month),
            join_keys,
            "left",
        )
        .withColumn(
            "credit_score",
            last("credit_score", ignorenulls=True).over(forward_fill_window),
        )
        .withColumn("customer_tenure_years", year(score_month) - year("customer_since"))
        .filter(isnull("customer_since") | (col("customer_since") <= score_month))
    )
    return with_risk_tiers(features_df, rules)


def risk_migration(monthly_profiles_df: DataFrame) -> DataFrame:
    """Count the customers transitioning between each pair of risk categories, per month."""
    previous_category = lag("final_risk_category", default="NONE").over(
        Window.partitionBy("customer_id").orderBy("score_month")
    )
    transitions_df = monthly_profiles_df.withColumns(
        {"from_category": previous_category, "to_category": col("final_risk_category")}
    )
    return transitions_df.groupBy("score_month", "from_category", "to_category").agg(
        count("*").alias("customer_count"),
        avg("composite_risk_score").alias("avg_composite_score"),
    )


def _aggregate_monthly_behavior(
    transactions_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the behaviour features as of the start of each month in a single scan.

    Transactions that contribute to the same months are pre-aggregated. The subtotals are repartitioned by customer
    before being exploded to one row per month, so the exploded rows are never shuffled.
    """
    transaction_ts = col("transaction_date")
    transaction_month = trunc(transaction_ts, "month")
    effective_month = when(
        transaction_ts == transaction_month.cast("timestamp_ntz"), transaction_month
    ).otherwise(F.add_months(transaction_month, 1))
    in_period = in_time_range(
        "transaction_date",
        start_of_day(add_months(first_month, -BEHAVIOR_MONTHS)),
        start_of_day(last_month),
    )
    subtotals_df = (
        drop_null_rows(transactions_df, "customer_id")
        .filter(in_period)
        .groupBy(
            "customer_id",
            greatest(effective_month, lit(first_month)).alias("counts_from"),
            least(
                F.add_months(transaction_month, BEHAVIOR_MONTHS), lit(last_month)
            ).alias("counts_until"),
            trunc(date_add(transaction_ts, RECENT_ACTIVITY_WINDOW.days), "month").alias(
                "recent_until"
            ),
        )
        .agg(
            count("*").alias("rows"),
            *Moments.of(col("amount")).as_columns(),
            *_channel_usage_aggregates(),
        )
    )
    months = sequence("counts_from", "counts_until", make_ym_interval(months=lit(1)))
    recent_count = when(col("score_month") <= col("recent_until"), col("rows"))
    return (
        subtotals_df.repartition("customer_id")
        .withColumn("score_month", explode(months))
        .groupBy("customer_id", "score_month")
        .agg(
            Moments.of_subtotals().stddev.alias("transaction_volatility"),
            zeroifnull(F.sum(recent_count)).alias("recent_transactions"),
            *(F.sum(name).alias(name) for name in USAGE_COLUMNS),
        )
    )


def _channel_usage_aggregates() -> list[Column]:
    return [
        count_if(col("channel") == channel).alias(name)
        for name, channel in USAGE_COLUMNS.items()
    ]
