"""Live customer risk scoring from 0 to 100, based on the credit bureau score and the last 24 hours of activity."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tellerline.functions.clock import DAY, in_time_range, timestamp_literal
from tellerline.functions.rules import (
    ThresholdMap,
    above,
    all_matching_labels,
    at_least,
    bucket_by_upper_bound,
    threshold_map_field,
)
from tellerline.functions.statistics import Moments
from tellerline.operators.credit import get_current_scores
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.staging import is_active

# Absolute amount above which a transaction counts as large in the 24-hour window.
LIVE_LARGE_AMOUNT = 5_000


@dataclass(frozen=True)
class LiveRiskRules:
    """Thresholds and points for the live risk score. Nulls and values that match no threshold add no points."""

    credit_score_below: ThresholdMap = threshold_map_field({600: 40, 700: 20})
    large_transactions_above: ThresholdMap = threshold_map_field({3: 30, 1: 15})
    volatility_above: ThresholdMap = threshold_map_field({2000: 20, 1000: 10})
    transactions_above: ThresholdMap = threshold_map_field({20: 10})
    idle_points: int = 0
    category_from: ThresholdMap = threshold_map_field(
        {70: "CRITICAL", 50: "HIGH", 30: "MEDIUM"}
    )


def recent_activity(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate each customer's transactions over the last 24 hours."""
    amount = col("amount")
    last_24h_df = drop_null_rows(transactions, "customer_id").filter(
        in_time_range("transaction_date", as_of - DAY, as_of)
    )
    return last_24h_df.groupBy("customer_id").agg(
        count("*").alias("transaction_count_24h"),
        count_if(F.abs(amount) > LIVE_LARGE_AMOUNT).alias("large_transactions"),
        F.max("transaction_date").alias("last_transaction_date"),
        count_distinct("merchant_category").alias("merchant_diversity"),
        Moments.of(amount).stddev.alias("amount_volatility"),
    )


def customer_risk_live(
    staged_customers: DataFrame,
    credit_scores: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    rules: LiveRiskRules = LiveRiskRules(),
) -> DataFrame:
    """Score every active customer from 0 to 100, regardless of data quality flag."""
    return score_live_risk(
        select_live_risk_customers(staged_customers, credit_scores),
        transactions,
        as_of,
        rules,
    )


def select_live_risk_customers(
    staged_customers: DataFrame, credit_scores: DataFrame
) -> DataFrame:
    """Return active customers with their bureau scores, the slowly changing input to the live score."""
    active_ids = staged_customers.filter(is_active()).select("customer_id")
    return active_ids.join(
        get_current_scores(credit_scores), "customer_id", "left"
    ).select("customer_id", "credit_score")


def score_live_risk(
    customers: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    rules: LiveRiskRules = LiveRiskRules(),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Score the output of `select_live_risk_customers` on bureau score and the last 24 hours of activity.

    Any `passthrough_columns` appear before the score columns in the result.
    """
    credit_score = col("credit_score")
    transaction_count = col("transaction_count_24h")
    large_count = col("large_transactions")
    volatility = col("amount_volatility")
    points = (
        bucket_by_upper_bound(credit_score, rules.credit_score_below, 0)
        + above(large_count, rules.large_transactions_above, 0)
        + above(volatility, rules.volatility_above, 0)
        + when(transaction_count.isNull(), rules.idle_points).otherwise(
            above(transaction_count, rules.transactions_above, 0)
        )
    )
    risk_score = col("risk_score")
    risk_factors = {
        # Applies once the total reaches the points for a poor bureau score, even if they came from other rules.
        "LOW_CREDIT_SCORE": risk_score >= 40,
        "LARGE_TRANSACTIONS": large_count > 1,
        "HIGH_VOLATILITY": volatility > 1000,
        "HIGH_FREQUENCY": transaction_count > 15,
    }
    features_df = customers.join(
        recent_activity(transactions, as_of), "customer_id", "left"
    )
    return features_df.withColumn("risk_score", points).select(
        "customer_id",
        *passthrough_columns,
        risk_score,
        at_least(risk_score, rules.category_from, "LOW").alias("risk_category"),
        "last_transaction_date",
        large_count.alias("suspicious_activity_count"),
        when(credit_score > 0, F.round(volatility / credit_score * 100, 2)).alias(
            "credit_utilization"
        ),
        all_matching_labels(risk_factors).alias("risk_factors"),
        timestamp_literal(as_of).alias("scored_at"),
    )
