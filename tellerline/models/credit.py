"""Credit risk models: missed payment prediction and bureau score estimation."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tellerline.functions.clock import (
    DAY,
    add_months,
    in_date_range,
    calendar_years_since,
)
from tellerline.functions.customers import HIGHEST_SCORE, LOWEST_SCORE
from tellerline.functions.rules import clamp, map_values
from tellerline.models.regression import LinearModel, report_model_metrics
from tellerline.operators.credit import get_current_scores, filter_valid_scores
from tellerline.operators.fixed_dimensions import HIGH_RISK_CATEGORIES
from tellerline.operators.staging import is_valid
from tellerline.sources.scratch import materialize
from tellerline.sources.warehouse import Warehouse

MISSED_PAYMENT_MODEL = "missed_payment"
HORIZON_MONTHS = 6
# Training and scoring use the same lookback window, so that their counts are comparable.
LOOKBACK_MONTHS = 12
PRIOR_MISS_RATE = 0.15

# Imputation defaults and smoothing priors for customers with missing or sparse data.
TYPICAL_AGE = 45
TYPICAL_TENURE = 5
TYPICAL_SCORE = 690
TYPICAL_RISKY_SHARE, PRIOR_TRANSACTIONS = 0.05, 10

# Credit bureaus keep a missed payment on file for six years.
BUREAU_LOOKBACK_MONTHS = 72
NUM_FOLDS = 5
REGULARIZATION_STRENGTH = 1.0


def get_valid_profiles(staged_df: DataFrame) -> DataFrame:
    """Return the valid customers with the date columns that both models use."""
    return staged_df.filter(is_valid()).select(
        "customer_id", "date_of_birth", "customer_since"
    )


def with_credit_behavior(
    profiles_df: DataFrame,
    events_df: DataFrame,
    transactions_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Add per-customer counts of missed payments, transactions and high-risk transactions in the date range."""
    spending_df = (
        transactions_df.filter(in_date_range("transaction_date", start_date, end_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            count_if(col("merchant_category").isin(*HIGH_RISK_CATEGORIES)).alias(
                "risky_transactions"
            ),
        )
    )
    missed_df = _count_missed_payments(events_df, start_date, end_date)
    return (
        profiles_df.join(missed_df, "customer_id", "left")
        .join(spending_df, "customer_id", "left")
        .fillna(0)
    )


def credit_behavior_features(as_of: date) -> dict[str, Column]:
    """Return similarly scaled features over `with_credit_behavior` output, with age and tenure at `as_of`."""
    age = coalesce(calendar_years_since("date_of_birth", as_of), lit(TYPICAL_AGE))
    tenure = coalesce(
        calendar_years_since("customer_since", as_of), lit(TYPICAL_TENURE)
    )
    smoothed_risky_count = (
        col("risky_transactions") + TYPICAL_RISKY_SHARE * PRIOR_TRANSACTIONS
    )
    return {
        "decades_of_age": (clamp(age, 18, 90) - TYPICAL_AGE) / 10,
        "decades_of_tenure": clamp(tenure, 0, 50) / 10,
        "log_missed_payments": log1p(clamp(col("missed_payments"), 0, 24)),
        "risky_spending": smoothed_risky_count
        / (col("transactions") + PRIOR_TRANSACTIONS)
        / TYPICAL_RISKY_SHARE,
    }


def forecast_missed_payments(
    warehouse: Warehouse,
    staged_df: DataFrame,
    scores_df: DataFrame,
    events_df: DataFrame,
    transactions_df: DataFrame,
    start_date: date,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return each valid customer's `miss_probability` and actual outcome for the six months from `start_date`.

    The model is trained on the preceding six months, and no data from `start_date` onwards leaks into the forecast.
    The model and its evaluation metrics for the forecast period are saved.
    """
    input_dfs = (
        materialize(get_valid_profiles(staged_df), "profiles"),
        scores_df,
        events_df,
        transactions_df,
    )
    train_df, feature_cols = _build_labeled_examples(
        add_months(start_date, -HORIZON_MONTHS), lookback_months, *input_dfs
    )
    model = LinearModel.fit(
        train_df,
        feature_cols,
        "missed_payment",
        REGULARIZATION_STRENGTH,
        PRIOR_MISS_RATE,
    )
    model.save(warehouse.model(MISSED_PAYMENT_MODEL))

    holdout_df, _ = _build_labeled_examples(start_date, lookback_months, *input_dfs)
    predictions_df = holdout_df.select(
        "customer_id", "missed_payment", model.probability().alias("miss_probability")
    )
    predictions_df = materialize(predictions_df, "forecasts")
    report_model_metrics(
        warehouse.model_quality(MISSED_PAYMENT_MODEL),
        predictions_df,
        "miss_probability",
        "missed_payment",
    )
    return predictions_df


def _build_labeled_examples(
    start_date: date,
    lookback_months: int,
    profiles_df: DataFrame,
    scores_df: DataFrame,
    events_df: DataFrame,
    transactions_df: DataFrame,
) -> tuple[DataFrame, list[str]]:
    """Return labeled examples and feature names. Features precede `start_date`; labels cover the six months from it."""
    lookback_range = add_months(start_date, -lookback_months), start_date - DAY
    recent_scores_df = filter_valid_scores(scores_df).filter(
        col("score_date").between(*lookback_range)
    )
    mean_scores_df = recent_scores_df.groupBy("customer_id").agg(
        avg("credit_score").alias("mean_score")
    )
    outcomes_df = _count_missed_payments(
        events_df, start_date, add_months(start_date, HORIZON_MONTHS) - DAY
    )

    features = credit_behavior_features(start_date)
    features["score_above_typical"] = zeroifnull(
        (col("mean_score") - TYPICAL_SCORE) / 100
    )
    # Scores rise with age for reasons unrelated to credit risk, so age is only used as a control when a score exists.
    features["decades_of_age"] = when(isnull("mean_score"), 0.0).otherwise(
        features["decades_of_age"]
    )
    examples_df = (
        with_credit_behavior(profiles_df, events_df, transactions_df, *lookback_range)
        .join(mean_scores_df, "customer_id", "left")
        .join(
            outcomes_df.withColumnRenamed("missed_payments", "later_misses"),
            "customer_id",
            "left",
        )
        .withColumns({**features, "missed_payment": col("later_misses").isNotNull()})
    )
    return examples_df, list(features)


def estimate_credit_scores(
    staged_df: DataFrame,
    scores_df: DataFrame,
    events_df: DataFrame,
    transactions_df: DataFrame,
    as_of: datetime,
    lookback_months: int = BUREAU_LOOKBACK_MONTHS,
) -> DataFrame:
    """Return each valid customer's `bureau_score`, if any, and an `estimated_score` based on the bank's other data.

    Estimates are out-of-fold: customers are hashed into folds by id, and each fold is scored by a model trained on the
    other folds, so a customer's own score never leaks into their estimate.
    """
    features = credit_behavior_features(as_of)
    lookback_range = (add_months(as_of, -lookback_months), as_of.date())
    labels_df = filter_valid_scores(get_current_scores(scores_df)).select(
        "customer_id", col("credit_score").alias("bureau_score")
    )
    customers_df = (
        with_credit_behavior(
            get_valid_profiles(staged_df), events_df, transactions_df, *lookback_range
        )
        .join(labels_df, "customer_id", "left")
        .withColumns(
            {**features, "fold": pmod(xxhash64("customer_id"), lit(NUM_FOLDS))}
        )
    )
    customers_df = materialize(
        customers_df.select("customer_id", "bureau_score", "fold", *features),
        "credit-features",
    )

    def predict_out_of_fold(fold: int) -> Column:
        train_df = customers_df.filter(
            col("bureau_score").isNotNull() & (col("fold") != fold)
        )
        return LinearModel.fit(
            train_df,
            list(features),
            "bureau_score",
            REGULARIZATION_STRENGTH,
            TYPICAL_SCORE,
        ).estimate()

    estimate = map_values(
        col("fold"), {fold: predict_out_of_fold(fold) for fold in range(NUM_FOLDS)}
    )
    return customers_df.select(
        "customer_id",
        "bureau_score",
        clamp(estimate, LOWEST_SCORE, HIGHEST_SCORE).alias("estimated_score"),
    )


def _count_missed_payments(
    events_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count each customer's distinct missed payment dates in the date range. Customers with none are omitted."""
    missed_df = events_df.filter(
        (col("event_type") == "MISSED_PAYMENT")
        & col("event_date").between(start_date, end_date)
    )
    return missed_df.groupBy("customer_id").agg(
        count_distinct("event_date").alias("missed_payments")
    )
