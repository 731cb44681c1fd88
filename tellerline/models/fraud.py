"""Supervised fraud model trained on labels from investigator reviews."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, log1p, when

from tellerline.functions.clock import in_time_range, timestamp_literal
from tellerline.functions.rules import any_of, clamp
from tellerline.models.context import log1p_abs, with_customer_context
from tellerline.models.regression import LinearModel, report_model_metrics
from tellerline.operators.fixed_dimensions import HIGH_RISK_CATEGORIES, MAIN_CHANNELS
from tellerline.sources.scratch import materialize
from tellerline.sources.warehouse import Warehouse

MODEL_NAME = "fraud"
REGULARIZATION_STRENGTH = 2.0
PRIOR_FRAUD_RATE = 0.2
# Merchant categories for payments that involve no in-store purchase.
REMOTE_CATEGORIES = ("Online", "Transfer")


def fraud_features() -> dict[str, Column]:
    """Return the features over `with_customer_context` output. An unknown category or channel sets no flag."""
    amount_deviation = col("size_surprise")
    daily_rate = col("daily_pace")
    category = col("merchant_category")
    hour = F.hour("transaction_timestamp")
    flags = {
        "at_night": hour < 6,
        "at_dead_of_night": hour.between(1, 4),
        "money_in": col("is_credit"),
        "high_risk_merchant": category.isin(*HIGH_RISK_CATEGORIES),
        **{f"category_{name.lower()}": category == name for name in REMOTE_CATEGORIES},
        **{f"channel_{name.lower()}": col("channel") == name for name in MAIN_CHANNELS},
    }
    return {
        "log_size": log1p_abs("transaction_amount"),
        "larger_than_usual": clamp(amount_deviation, 0, 4),
        "smaller_than_usual": clamp(-amount_deviation, 0, 4),
        # Normalize by the daily rate, since bursts are a weak signal for high-volume customers.
        "hourly_burst": log("last_hour") / (1 + daily_rate),
        "daily_burst": log("last_day") / (1 + daily_rate),
        "log_pace": log1p(daily_rate),
        **{
            name: when(condition, 1.0).otherwise(0.0)
            for name, condition in flags.items()
        },
    }


def train_and_score(
    warehouse: Warehouse,
    facts_df: DataFrame,
    reviews_df: DataFrame,
    since: datetime,
    as_of: datetime,
) -> DataFrame:
    """Train on reviews made before `since` and return the facts from `since` to `as_of` with a `fraud_probability`.

    The model is saved and then reloaded for scoring. Later reviews are used only to record evaluation metrics.
    """
    features = fraud_features()
    input_cols = (
        "transaction_timestamp",
        "transaction_date",
        "is_credit",
        "merchant_category",
        "channel",
    )
    output_cols = ("transaction_id", "customer_id", "transaction_amount")
    split_flags = {
        "is_example": col("reviewed_at") < timestamp_literal(since),
        "is_scored": in_time_range("transaction_timestamp", since, as_of),
    }
    labeled_df = materialize(
        facts_df.select(*output_cols, *input_cols).join(
            reviews_df, "transaction_id", "left"
        ),
        "facts",
    )
    features_df = materialize(
        with_customer_context(labeled_df, any_of(split_flags.values())), "context"
    ).withColumns(features | split_flags)

    model_table = warehouse.model(MODEL_NAME)
    LinearModel.fit(
        features_df.filter("is_example"),
        list(features),
        "is_fraud",
        REGULARIZATION_STRENGTH,
        PRIOR_FRAUD_RATE,
    ).save(model_table)
    scored_df = features_df.filter("is_scored").withColumn(
        "fraud_probability", LinearModel.load(model_table).probability()
    )
    holdout_df = scored_df.filter(~col("is_example"))
    report_model_metrics(
        warehouse.model_quality(MODEL_NAME), holdout_df, "fraud_probability", "is_fraud"
    )
    return scored_df.select(*output_cols, "fraud_probability")
