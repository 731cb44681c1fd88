"""Rule-based fraud detection queries: baselines, velocity features, anomalies, alerts and cases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tellerline.functions.clock import WEEK, start_of_day
from tellerline.operators import alerts, baselines, fraud, networks
from tellerline.operators.trimming import trimmed_baselines
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot


def spending_baselines(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each customer's 90-day spending baseline with an exact 95th percentile."""
    return baselines.compute_spending_baselines(
        Snapshot(spark, data_dir).transactions, as_of
    )


def spending_baselines_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the baseline mean and standard deviation with an approximate 95th percentile."""
    return baselines.compute_approximate_baselines(
        Snapshot(spark, data_dir).transactions, as_of
    )


def trimmed_spending_baselines(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute spending baselines, iteratively removing outlier amounts until none remain."""
    return trimmed_baselines(Snapshot(spark, data_dir).transactions, as_of)


def velocity_features(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the customer's trailing one-hour and one-day velocity for each transaction in the last week."""
    return fraud.compute_velocity_features(
        Snapshot(spark, data_dir).transactions, as_of
    )


def transaction_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last week's transactions that are anomalous against the customer's baseline, with the reasons."""
    return Snapshot(spark, data_dir, as_of).anomalies


def fraud_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write alerts for the last hour's suspicious transactions and return them with their details flattened."""
    snapshot = Snapshot(spark, data_dir, as_of)
    snapshot.warehouse.fraud_alerts.replace(
        alerts.current_fraud_alerts(snapshot.transactions, as_of)
    )
    return alerts.flatten_alerts(snapshot.warehouse.fraud_alerts.read())


def fraud_case_grouping(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sessionize each customer's suspicious transactions into fraud cases by time gap."""
    return alerts.fraud_cases(Snapshot(spark, data_dir, as_of).anomalies)


def anomaly_history_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill anomaly scores for all historical transactions, week by week, using point-in-time baselines."""
    snapshot = Snapshot(spark, data_dir, as_of)
    scores_df = fraud.detect_weekly_anomalies(snapshot.transactions, as_of)
    snapshot.warehouse.anomaly_history.replace(
        scores_df.withColumn("score_month", trunc("week_start", "month"))
    )
    return snapshot.warehouse.anomaly_history.read().drop("score_month")


def fraud_rule_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the fraud rules' precision and recall against investigator labels at each score threshold."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return alerts.backtest_rules(
        snapshot.transactions, snapshot.anomalies, snapshot.fraud_reviews, as_of
    )


def shared_account_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each customer's distance, in shared-account hops, from fraud confirmed in the last week."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return networks.shared_account_exposure(
        snapshot.transactions, snapshot.fraud_reviews, start_of_day(as_of) - WEEK
    )
