"""Customer risk queries: the 12-month risk profile, its history and the live score."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.clock import add_months
from tellerline.operators import live_risk, risk
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot


def risk_customer_base(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the customers eligible for risk profiling, with age, tenure, segment and one bureau score each."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return risk.risk_customer_base(snapshot.staged, snapshot.credit_scores, as_of)


def transaction_behavior(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each customer's behavioral features over the last 12 months."""
    return risk.transaction_behavior(Snapshot(spark, data_dir).transactions, as_of)


def customer_risk_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the five risk tiers, composite score, category and reasons for each valid, active customer."""
    return Snapshot(spark, data_dir, as_of).risk_profile


def monthly_risk_migration(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Recompute risk profiles as of the start of each of the last 12 months and count category transitions."""
    snapshot = Snapshot(spark, data_dir, as_of)
    current_month = as_of.date().replace(day=1)
    profiles_df = risk.monthly_risk_profiles(
        snapshot.staged,
        snapshot.credit_scores,
        snapshot.transactions,
        add_months(current_month, -11),
        current_month,
    )
    return risk.risk_migration(profiles_df)


def recent_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each customer's activity features over the last 24 hours."""
    return live_risk.recent_activity(Snapshot(spark, data_dir).transactions, as_of)


def customer_risk_live(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return each active customer's 0-100 risk score, based on bureau score and 24-hour activity."""
    snapshot = Snapshot(spark, data_dir, as_of)
    risk_table = snapshot.warehouse.live_risk
    risk_table.replace(
        live_risk.customer_risk_live(
            snapshot.staged, snapshot.credit_scores, snapshot.transactions, as_of
        )
    )
    return risk_table.read()
