"""ML scoring and segmentation queries. These have no SQL equivalent, so tests evaluate them on held-out data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.clock import add_months, start_of_day
from tellerline.models.credit import (
    HORIZON_MONTHS,
    estimate_credit_scores,
    forecast_missed_payments,
)
from tellerline.models.fraud import train_and_score
from tellerline.models.outliers import rank_outliers
from tellerline.models.segments import segment_customers
from tellerline.operators.baselines import BASELINE_WINDOW
from tellerline.operators.risk import transaction_behavior
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot


def fraud_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train a fraud classifier on review labels from prior months and score the current month's transactions."""
    snapshot = Snapshot(spark, data_dir, as_of)
    facts_df = snapshot.facts("merchant_category", "channel")
    return train_and_score(
        snapshot.warehouse,
        facts_df,
        snapshot.fraud_reviews,
        start_of_day(as_of.replace(day=1)),
        as_of,
    )


def unlabelled_anomaly_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fit an unsupervised anomaly model and flag the most anomalous 1% of transactions in the last 90 days."""
    facts_df = Snapshot(spark, data_dir, as_of).facts("merchant_category")
    return rank_outliers(facts_df, start_of_day(as_of) - BASELINE_WINDOW, as_of)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Cluster customers into five behavioural segments by activity, transaction size, channel mix and night usage."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return segment_customers(
        snapshot.warehouse, transaction_behavior(snapshot.transactions, as_of)
    )


def missed_payment_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast missed-payment risk for the six months ending with the current month, as of the start of that period."""
    snapshot = Snapshot(spark, data_dir, as_of)
    forecast_start = add_months(as_of.date().replace(day=1), 1 - HORIZON_MONTHS)
    return forecast_missed_payments(
        snapshot.warehouse,
        snapshot.staged,
        snapshot.credit_scores,
        snapshot.credit_events,
        snapshot.transactions,
        forecast_start,
    )


def credit_score_estimate(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate each valid customer's credit score with a model trained on other customers' bureau scores."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return estimate_credit_scores(
        snapshot.staged,
        snapshot.credit_scores,
        snapshot.credit_events,
        snapshot.transactions,
        as_of,
    )
